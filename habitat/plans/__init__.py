"""End-to-end jobs and one callable per published query.

Every query callable takes ``(spark, folder)``, where ``folder`` holds the
stored tables (``<name>.parquet``), and returns a DataFrame.  Jobs that write
datasets take explicit output folders; their ``(spark, folder)`` forms write
under the shared folder named by ``spark.checkpoint.dir``.
"""
