"""End-to-end jobs over the landed tables.

Every job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns a lazy result.  Jobs that also
write (loads, exports, publishing) do so under the session's shared folder.
Module-level ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; the test-suite compares both.
"""
