"""End-to-end jobs.

Each job takes a SparkSession, the folder that holds the input tables
(``<data_dir>/<table>.parquet``) and keyword parameters with the defaults
the job was designed around, and returns a DataFrame.
"""
