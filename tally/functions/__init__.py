"""Column expressions built only from Spark's built-in functions."""

from tally.functions.collections import (
    array_cell,
    checked_sequence,
    sequence_is_valid,
    struct_cell,
)
from tally.functions.numbers import (
    checked_add,
    checked_multiply,
    exact_sum,
    is_non_numeric,
    lenient_add,
    lenient_multiply,
    lenient_number,
    seconds_between,
    strict_long,
)
from tally.functions.text import clean_code, concat_strict, format_label, split_literal

__all__ = [
    "array_cell",
    "checked_add",
    "checked_multiply",
    "checked_sequence",
    "clean_code",
    "concat_strict",
    "exact_sum",
    "format_label",
    "is_non_numeric",
    "lenient_add",
    "lenient_multiply",
    "lenient_number",
    "seconds_between",
    "sequence_is_valid",
    "split_literal",
    "strict_long",
    "struct_cell",
]
