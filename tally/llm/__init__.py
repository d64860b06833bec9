"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames and a job of
``(spark, data_dir)`` that applies it to a stored table.  Nothing else in the library imports
this subpackage.
"""
