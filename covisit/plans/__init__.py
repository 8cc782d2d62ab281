"""Complete batch jobs over a folder of the engine's Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
persist state take the folder to write to from the session's checkpoint
directory.
"""
