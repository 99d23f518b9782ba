"""creditgraph: dynamic co-credit graphs from bibliographic catalogues, on Apache Spark.

Packages: `sources` (tables, XML export and file sinks), `functions` (column
expressions), `operators` (DataFrame-to-DataFrame steps), `plans` (jobs over
a data folder) and `streaming` (jobs over an arriving export feed).
"""
