"""donata: donation analytics on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so the same code runs on a laptop or a cluster and
Catalyst is free to push filters into scans, prune columns and pick join and
aggregation strategies.

Subpackages:

* ``sources``   - declared schemas, table readers, strict JSON Lines parsing.
* ``functions`` - column expressions: wall-clock time parsing, exact money sums.
* ``operators`` - grouped totals, rankings, windows, sketches, data quality.
* ``plans``     - whole jobs over a folder of tables, and jobs that write.
* ``streaming`` - Structured Streaming jobs over the landing log.

``donata/cli.py`` runs any report or job with ``spark-submit``.
"""

__version__ = "0.1.0"
