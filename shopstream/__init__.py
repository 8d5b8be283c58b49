"""shopstream: visitor, advertisement and order analytics on Spark.

The package turns camera sightings, advertisement plays, order feeds and keyed
counter ticks into reports, in batch and as Structured Streaming jobs.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions so that Catalyst can push filters into the scan, prune columns and
plan partial aggregation before each shuffle.

Sub-packages:

* ``sources``   -- reading tables, raw JSON log lines and generated key feeds
* ``functions`` -- column expressions (record text, hours, report days, documents)
* ``operators`` -- aggregates, windows, unions, changelogs and report shaping
* ``sinks``     -- text folders, JDBC tables and search-index bulk delivery
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- the same jobs as restartable streaming queries
"""

__all__ = ["session"]
