"""kassaflow: retail till-feed ingestion and sales reporting on Apache Spark.

The library turns landed CSV sales feeds into two stored tables
(transactions and their detail lines), loads only transactions that were
not stored before so that reruns are safe, and computes the sales reports
(per store, per day, amount distribution, activity by time, basket size)
as Spark DataFrames.

Subpackages:

* ``functions``  column expressions (null tokens, white space, numbers, dates)
* ``sources``    CSV feed reader and writer, stored Parquet tables
* ``operators``  feed checks, normalisation, reports and statistics
* ``plans``      composite jobs: the incremental load and its audit views
* ``streaming``  the landing-folder stream and running aggregates
* ``jobs``       one callable per report or job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
