"""streamward: Spark-native scoring and monitoring of event data.

The package turns raw broker messages, review files, camera frames, metric
samples and container logs into scored, labelled and aggregated tables. Every
operator takes and returns a DataFrame, so the same code runs in batch jobs and
inside Structured Streaming micro-batches.

Layout:

* ``sources``   readers and writers: message topics, rule files, models, CSV, JDBC
* ``functions`` column-level helpers: strict JSON typing, time buckets, labels
* ``operators`` DataFrame transforms per domain (transactions, reviews, ...)
* ``streaming`` the long-running stream jobs and incremental counters
* ``plans``     ready-made jobs of ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
