"""vigil: payment and order risk analytics on Spark SQL and Structured Streaming.

Operators are plain ``DataFrame -> DataFrame`` functions with thresholds as keyword
arguments.  Jobs (``*_job(spark, tables_dir)``) load the raw tables from a folder of
parquet files and compose the operators into the named results.
"""

__version__ = "0.1.0"
