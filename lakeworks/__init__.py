"""lakeworks: Spark-native analytics jobs.

Sensor lakehouse zones, a star-schema warehouse load, clickstream analysis,
nested-document flattening, profiling and cleaning, dashboard aggregates,
hypothesis tests, regression, PCA, clustering and market-basket mining, all
expressed as DataFrame plans that Spark optimizes and distributes.

Layout:

* ``sources``   -- declared schemas, table readers, file sinks and publishing.
* ``functions`` -- scalar column expressions (text, time, keys, numbers).
* ``operators`` -- reusable DataFrame -> DataFrame operators and statistics.
* ``plans``     -- the jobs: each builds a domain's results from raw tables.
* ``streaming`` -- incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
