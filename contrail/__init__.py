"""contrail: flight on-time analytics and related data jobs on Apache Spark.

Every job is a plain function over DataFrames. Planning and execution are left
to Spark (Catalyst, adaptive execution, whole-stage code generation); Python
runs inside tasks only where no built-in expression can state the work.

Subpackages:

* ``sources``   -- readers and writers: raw CSV lines, message feeds, fixed-width
  text, partitioned tables, published result tables.
* ``functions`` -- reusable column expressions (delay policies, tokenisers,
  size labels, CSV field splitting).
* ``operators`` -- the analytics themselves: rankings, itineraries, keyed
  table updates, telemetry, text, graph, statistics and machine learning.
* ``streaming`` -- Structured Streaming jobs sharing the batch operators.
* ``plans``     -- end-to-end jobs ``job(spark, base_dir)`` that read the named
  tables under ``base_dir`` and return the result DataFrame.
"""

__version__ = "0.1.0"
