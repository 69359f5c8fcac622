"""Jobs over a dataset folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
