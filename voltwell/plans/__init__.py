"""Jobs that bind operators to a folder of tables.

Every public job takes ``(spark, folder)`` where ``folder`` holds one Parquet
file per table (``<folder>/<table>.parquet``) and returns a DataFrame.
"""
