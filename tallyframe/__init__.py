"""tallyframe: Spark DataFrame jobs for film ratings, dispatch trip reports,
crawled video records and the raw text files they arrive in.

Subpackages:

* ``functions`` - column expressions (splitting, tokenizing, parsing, labels).
* ``sources``   - readers for the Parquet tables and the delimited text files.
* ``sinks``     - text and table writers, keyed tables and the output guard.
* ``operators`` - reusable DataFrame operators (aggregates, top-k, dedup,
  sessions, graph iterations, sketches, models).
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
