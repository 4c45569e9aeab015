"""ferrite: Spark DataFrame jobs for web logs, text, quote feeds, traffic streams,
joins and table layout.

Every operator is a plain function over DataFrames built from Spark's own
column expressions, so Catalyst can prune, push down and plan the work and
the same code runs on a laptop or on a cluster.

Subpackages:

* ``functions`` - column expressions: text cleanup, strict time and number parsing.
* ``sources``   - batch readers, stream readers and stream sinks.
* ``operators`` - DataFrame -> DataFrame transforms for each workload.
* ``streaming`` - Structured Streaming jobs built from the operators.
* ``plans``     - ready-made jobs that read the raw tables and return results.
"""

__version__ = "0.1.0"
