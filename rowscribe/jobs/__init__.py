"""Export jobs over the application's tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the rendered records as a
DataFrame; jobs that deliver a document also write it.
"""
