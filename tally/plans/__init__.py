"""Named jobs.  Jobs over stored tables take ``(spark, data_dir)`` where ``data_dir`` holds one
``<table>.parquet`` per table; jobs over exported files take the files' path."""
