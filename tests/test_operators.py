"""Operators on rows built here, including NULLs and repeated keys."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import filters, flags, grouping, quality, schema


def test_not_in_is_null_safe(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert sorted(r.x for r in df.where(filters.not_in("x", [1])).collect() if r.x is not None) == [2]
    assert df.where(filters.not_in("x", [1])).count() == 2
    assert [r.x for r in df.where(filters.not_in("x", [1, None])).collect()] == [2]


def test_anti_join_null_matches_null(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    right = spark.createDataFrame([(1,), (None,)], "y int")
    assert [r.x for r in filters.anti_join(left, right, "x", "y").collect()] == [2]


def test_since_keeps_midnight(spark):
    import datetime
    df = spark.createDataFrame([(datetime.datetime(2021, 7, 1),), (datetime.datetime(2021, 6, 30, 23, 59, 59),),
                                (None,)], "d timestamp_ntz")
    assert filters.since(df, "d", "2021-07-01 00:00:00").count() == 1


def test_status_flags_null_and_variants(spark):
    df = spark.createDataFrame([("assigned",), ("Assigned",), (None,), ("reserved",), ("shipped",)], "s string")
    rows = df.select(*[c.alias(n) for n, c in flags.status_flags("s").items()]).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0),
                                        (1, 0, 1, 0, 0)]


def test_section_flags(spark):
    df = spark.createDataFrame([("VIP Parkplatz", "shipped"), ("VIP Parkplatz", "available"), (None, None)],
                               "t string, s string")
    rows = df.select(*flags.section_status_flags("t", "s").values()).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 0, 0)]


def test_keep_first_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "k string, pos int")
    rows = grouping.keep_first(df, ["k"], ["pos"]).orderBy("pos").collect()
    assert [r.pos for r in rows] == [1, 3]


def test_keep_first_is_idempotent(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, None)], "k string, pos int, v string")
    once = grouping.keep_first(df, ["k"], ["pos"])
    twice = grouping.keep_first(once, ["k"], ["pos"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("a", 1, "y"), ("b", 5, None)]


def test_sorted_concat_keeps_repeats_and_gives_null(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (1, None), (2, None)], "k int, v string")
    rows = grouping.concat_names(df, "k", "v").orderBy("k").collect()
    assert [(r.names, r.n) for r in rows] == [("a,a,b", 4), (None, 1)]


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2)], "`VIP Parkplatz verfügbar` int, `Ärger groß` int")
    assert schema.normalize_column_names(df).columns == ["VIP_Parkplatz_verfuegbar", "Ärger_gross"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        schema.normalize_column_names(clash)


def test_organizer_zip_keeps_leading_zero(spark):
    df = spark.createDataFrame([(" 01067 ", "\u3000Max\t")], "organizerZip string, adviser string")
    out = schema.apply_rules(df, {"organizerZip": "text", "adviser": "lower"}, trim=True).first()
    assert tuple(out) == ("01067", "max")


def test_encoding_profile(spark):
    df = spark.createDataFrame([("Zü",), ("ab",), (None,)], "x string")
    rows = {r["class"]: tuple(r)[1:] for r in quality.encoding_profile(df, "x").collect()}
    assert rows == {"utf8": (1, 3, 2, "5ac3bc"), "ascii": (1, 2, 2, "6162"), "null": (1, 0, 0, None)}


def test_charset_audit(spark):
    df = spark.createDataFrame([("a",), ("é",), ("€",), (None,)], "x string")
    rows = {r.charset: (r.rows, r.total) for r in quality.charset_audit(df, "x").collect()}
    assert rows == {"US-ASCII": (1, 3), "ISO-8859-1": (2, 3), "UTF-8": (3, 3)}


def test_foreign_key_report(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "fk int")
    parent = spark.createDataFrame([(1,), (1,)], "id int")
    row = quality.foreign_key_report([("c", child, "fk", "p", parent, "id")]).first()
    assert tuple(row) == ("c.fk->p.id", 4, 1, 2)


def test_sorted_concat_distinct(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (1, None)], "k int, v string")
    assert df.groupBy("k").agg(grouping.sorted_concat(F.col("v"), ",", distinct=True)).first()[1] == "a,b"
