"""Review analytics on PySpark: clean, enrich, store and report on app-store reviews.

``functions``  column expressions for text, numbers, dates, ratings and themes
``operators``  DataFrame transformations
``models``     sentiment and language model backends, and models trained on reviews
``sources``    readers and writers for JSON Lines, CSV, Parquet and JDBC
``plans``      batch jobs that chain operators and write their results
``streaming``  Structured Streaming equivalents of the batch jobs
``queries``    single-call entry points for every job and report over a directory of Parquet tables
"""

__version__ = "0.2.0"
