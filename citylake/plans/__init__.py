"""The lake's jobs: bronze ingestion, silver flattening, staging models, the mart,
quality checks, publishing and reports. Each job is a DataFrame -> DataFrame function;
the ``*_job(spark, data_dir)`` entry points read the raw tables and run it.
"""
