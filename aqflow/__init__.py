"""aqflow: an air-quality ingest and reporting engine built on Spark.

Sensor readings arrive as tab-separated wire lines from a broker topic, from
text files in a landing folder, from push notifications and from pages of a
measurements API.  aqflow parses and judges those lines, keys each reading by
place and second, keeps the last write per key in a day-partitioned Parquet
table, and answers reports, dashboard series and data-quality questions on
that table, in batch or as Structured Streaming queries.

Packages:

* ``functions``  column expressions shared by every job (parsing, keys, bands)
* ``sources``    readers for the raw feeds and for the keyed table
* ``sinks``      the keyed-table upsert, text landing and topic encoding
* ``operators``  DataFrame-to-DataFrame transformations and reports
* ``plans``      whole jobs that wire sources, operators and sinks together
* ``streaming``  the same jobs as checkpointed streaming queries
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
