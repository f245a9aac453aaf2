"""Jobs over a data set folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
