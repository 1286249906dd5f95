"""Named results: detectors, scores, alerts, summaries and metrics built from the raw tables.

Each module holds ``DataFrame -> DataFrame`` operators and ``*_job(spark, tables_dir)``
entry points that load the raw tables and compose them.
"""
