"""Edge cases of the column builders on rows built here."""

import datetime

from pyspark.sql import functions as F

from marquee.functions import dates, money, numbers, text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_read_int_truncates_and_rejects(spark):
    got = _one(spark, numbers.read_int, [" 12.7 ", "1e3", "1,5", "abc", "3000000000", "12.0", "\t-3.9", "", None,
                                           "\u00a012", "0x1A", "1f", "-2147483648", "2147483647.9"])
    assert got == [12, 1000, None, None, None, 12, -3, None, None, None, None, None, -2147483648, 2147483647]


def test_read_double(spark):
    got = _one(spark, numbers.read_double, ["2.28", " .5", "12.", "-1E-2", "n/a", "#WERT!", "-", "1,5"])
    assert got == [2.28, 0.5, 12.0, -0.01, None, None, None, None]


def test_berlin_timestamps(spark):
    utc = datetime.timezone.utc
    got = _one(spark, dates.parse_local_timestamp,
               ["2021-07-01 12:00:00", "2021-03-28 02:30:00", "2021-10-31 02:30:00", "2022/07/01 12:00",
                "2022/07/01 12:00:30", "44743.5", "junk", None, "2022-02-30 10:00:00", "2022-07-01"])
    as_utc = [None if v is None else v.astimezone(utc).replace(tzinfo=None) for v in got]
    assert as_utc == [
        datetime.datetime(2021, 7, 1, 10, 0), datetime.datetime(2021, 3, 28, 1, 30),
        datetime.datetime(2021, 10, 31, 0, 30), datetime.datetime(2022, 7, 1, 10, 0),
        datetime.datetime(2022, 7, 1, 10, 0, 30), datetime.datetime(2022, 7, 1, 10, 0), None, None, None, None]


def test_trim_unicode(spark):
    got = _one(spark, text.trim_unicode, ["\u3000 a b\t", "\u00a0x\u00a0", "   ", None, "\u200bz"])
    assert got == ["a b", "x", "", None, "\u200bz"]


def test_transliterate(spark):
    got = _one(spark, text.transliterate_ascii, ["Größe Ärger", "café", "Çelik", None, "plain"])
    assert got == ["Groesse Aerger", None, None, None, "plain"]


def test_protect_first_blank(spark):
    got = _one(spark, text.protect_first_blank, ["a b c", "abc", None, " lead"])
    assert got == ["a\u00a0b c", "abc", None, "\u00a0lead"]


def test_word_counts(spark):
    assert _one(spark, text.count_words, ["Zürich 2021 a-b-c", None, ""]) == [4, None, 0]
    assert _one(spark, text.count_pseudo_words, ["Zürich 2021 a-b-c", "a\u00a0b", None]) == [3, 2, None]


def test_digit_runs(spark):
    assert _one(spark, text.digit_runs, ["a-1.50 b007", "none", None]) == [["1", "50", "007"], [], None]


def test_split_fixed(spark):
    df = spark.createDataFrame([("/a/b/c",), ("/a",), (None,)], "p string")
    rows = df.select(*text.split_fixed("p", "/", 3)).collect()
    assert [tuple(r) for r in rows] == [("", "a", "b/c"), ("", "a", ""), ("", "", "")]


def test_money(spark):
    got = _one(spark, money.cents_to_units, [1999, -1999, None], "bigint")
    assert [None if v is None else str(v) for v in got] == ["19.99", "-19.99", None]
    whole = spark.createDataFrame([(1999,), (-1999,), (None,)], "x bigint").select(
        money.whole_units(money.cents_to_units("x"))).collect()
    assert [r[0] for r in whole] == [19, -19, 0]


def test_encoding_class_and_charsets(spark):
    assert _one(spark, text.encoding_class, ["Zü", "abc", None]) == ["utf8", "ascii", "null"]
    fits = spark.createDataFrame([("a",), ("é",), ("€",)], "x string").select(
        *[text.fits_charset("x", b).alias(str(i)) for i, b in enumerate([0x80, 0x100, None])]).collect()
    assert [tuple(r) for r in fits] == [(True, True, True), (False, True, True), (False, False, True)]


def test_export_label(spark):
    df = spark.createDataFrame([(datetime.date(2022, 6, 1), datetime.date(2022, 6, 30))], "s date, e date")
    assert df.select(dates.export_label("web", "s", "e")).first()[0] == "visits_web_20220601_20220630.csv"


def test_shift_date(spark):
    df = spark.createDataFrame([(datetime.datetime(2022, 8, 31, 23, 59),)], "ts timestamp_ntz")
    assert df.select(dates.shift_date("ts", 1)).first()[0] == datetime.date(2022, 9, 1)


def test_local_day(spark):
    got = _one(spark, dates.local_day, ["2021-03-28 02:30:00", "2022/07/01 23:59", "44743.99", "junk", None])
    assert got == [datetime.date(2021, 3, 28), datetime.date(2022, 7, 1), datetime.date(2022, 7, 1), None, None]


def test_transliterate_null_as_text(spark):
    got = _one(spark, lambda c: text.transliterate_ascii(c, null_as="NA"), [None, "Müller", "café"])
    assert got == ["NA", "Mueller", None]


def test_whole_units_keeping_cents(spark):
    rows = spark.createDataFrame([(1999,), (None,)], "x bigint").select(
        money.whole_units(money.cents_to_units("x"), keep_cents=True)).collect()
    assert [str(r[0]) for r in rows] == ["19.99", "0.00"]
