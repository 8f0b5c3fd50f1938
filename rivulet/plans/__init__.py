"""Named jobs.  Each is a function of ``(spark, data_dir)`` that reads the input
tables under ``data_dir`` and returns its result as a DataFrame."""
