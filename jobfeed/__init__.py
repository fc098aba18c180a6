"""jobfeed: job-vacancy analytics on Spark.

The library turns crawled vacancy search results into clean tables and
reporting marts.  Every job is a composition of DataFrame operations so that
Catalyst plans it and the work spreads over the cluster:

* ``functions`` - column expressions (id casting, salary midpoints, labels,
  calendar parts).
* ``sources`` - readers for landed tables, snapshot files, rate documents and
  the paged search API.
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, cleanse,
  rate lookup, marts, graph components, sampling).
* ``sinks`` - dated CSV, snapshot landing and JDBC publishing.
* ``plans`` - complete jobs and reports that take ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the cleanse, counts and
  current-state upsert.
"""

__version__ = "0.1.0"
