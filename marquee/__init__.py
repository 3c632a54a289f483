"""marquee: Spark-native analytics for a ticketing back office.

The package flattens the normalised ticketing database into ticket marts,
types and cleans revenue workbooks, turns raw web-tracking hits into daily
visit reports, and publishes results through appends, staged full refreshes
and delimited exports.  Everything is a lazy DataFrame transformation, so
Catalyst decides join strategies, pushes filters into the Parquet scans and
prunes columns.

Layout:
    sources    readers with declared schemas (Parquet, JDBC, workbooks, bodies)
    sinks      table loads, staged publishing and text exports
    functions  Column builders (text, numbers, dates, money)
    operators  DataFrame -> DataFrame building blocks (flags, joins, grouping,
               reshaping, sessions, data quality)
    plans      end-to-end jobs over the tables, each a function (spark, base_dir)
    streaming  Structured Streaming jobs with checkpointed, exactly-once sinks
"""

__version__ = "0.1.0"
