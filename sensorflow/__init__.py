"""sensorflow: keyed sensor-reading and text-line processing on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``. The same functions serve bounded tables and
Structured Streaming where the semantics allow; order-dependent operators use
bucketed window scans in batch and stateful processors in streams.

Sub-packages:

* ``functions`` - column expressions: parsing, rendering, tokenising.
* ``sources`` - table, text-file, topic and replay sources.
* ``operators`` - routing, aggregates, windows, watermarks, alerts, scans.
* ``sinks`` - console, topic, hash, search-index, SQL-table and snapshot sinks.
* ``streaming`` - stateful processors and end-to-end stream jobs.
* ``plans`` - the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
