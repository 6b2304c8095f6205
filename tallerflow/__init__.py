"""tallerflow: Spark-native analytics for bus-fleet work orders.

The library turns raw maintenance work orders (preventive and corrective) into
a cleaned base table, one technical event per bus and day, per-event history
features with future-failure targets, fleet reports and boosted-tree failure
classifiers.  Every step is a DataFrame / Spark SQL / Spark ML job so that it
runs unchanged from a laptop to a large cluster.

Layout:

* ``sources``   - declared-schema readers, the raw dump-line parser, writers.
* ``functions`` - Column -> Column expressions (text, numbers, lists, hashing).
* ``operators`` - DataFrame -> DataFrame building blocks (union, enrichment,
  events, window features, reports, evaluation, learning).
* ``plans``     - named jobs over a data folder: each takes ``(spark, data_dir)``
  and returns the resulting DataFrame; the ``run_*`` jobs also write tables.
* ``streaming`` - Structured Streaming versions of the dump ingest.
"""

__version__ = "0.1.0"
