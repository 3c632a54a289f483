"""Table loads, staged publishing and text exports, each in a fresh folder."""

import uuid

import pytest
from pyspark.sql import functions as F
from marquee.sinks.text import read_tsv_fields, write_tsv


def _name():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_tsv_round_trip(spark, scratch_dir):
    rows = [(1, "plain", None), (2, "tab\there", ""), (3, 'say "hi"', " padded "), (4, "NA", "x")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    path = write_tsv(df, f"{scratch_dir}/out")
    back = sorted(tuple(r) for r in read_tsv_fields(spark, path, df.columns).collect())
    assert back == [("1", "plain", "NA"), ("2", "tab\there", ""), ("3", 'say "hi"', " padded "), ("4", "NA", "x")]
    header = spark.read.text(path).where(F.col("value").startswith("id\t")).first()[0]
    assert header == "id\ta\tb"
