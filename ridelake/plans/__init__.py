"""Jobs: pure transforms plus small runners that read a folder of tables.

Each runner takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as ``<name>.parquet``, and returns the job's result as a DataFrame.
"""
