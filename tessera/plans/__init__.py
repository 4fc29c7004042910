"""End-to-end jobs. Each public job is a function of ``(spark, source_dir, ...)`` that reads
the named tables from ``source_dir`` and returns its result as a DataFrame."""
