"""Invalid bytes and malformed bodies, built here from raw bytes."""

import pathlib

import pytest
from pyspark.sql import functions as F

from marquee.plans.text_jobs import scrub_invalid_text
from marquee.sources.bodies import json_members, utf8_bodies
from marquee.sources.text_files import clean_lines, clean_text_folder


def _texts(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "id int, raw binary")
    return df.select("id", F.col("raw").cast("string").alias("value"))


def test_clean_lines_drops_nul_and_marks_invalid(spark):
    df = _texts(spark, [b"a\x00b", b"c\xffd", b"", "Zürich".encode()])
    got = [r.value for r in clean_lines(df).orderBy("id").collect()]
    assert got == ["ab", "NA", "", "Zürich"]


def test_clean_text_folder(spark, scratch_dir):
    src = f"{scratch_dir}/src/doc_id=1"
    import os
    os.makedirs(src)
    with open(f"{src}/part-0.txt", "wb") as f:
        f.write(b"a\x00b\nc\xffd\n\nlast")
    out = clean_text_folder(spark, f"{scratch_dir}/src", f"{scratch_dir}/dst", "doc_id")
    assert sorted(r.line for r in out.collect()) == ["", "NA", "ab", "last"]
    assert [n for n in os.listdir(f"{scratch_dir}/dst") if not n.startswith((".", "_"))] == ["doc_id=1"]


@pytest.mark.parametrize("keys", [["007", "7"], ["a b+c", "50%/é", None]])
def test_clean_text_folder_keeps_every_key(spark, scratch_dir, keys):
    source = spark.createDataFrame([(key, f"line of {key}") for key in keys], "name string, value string")
    source.write.partitionBy("name").text(f"{scratch_dir}/named")
    out = clean_text_folder(spark, f"{scratch_dir}/named", f"{scratch_dir}/named-clean", "name")
    assert {(row["name"], row["line"]) for row in out.collect()} == {(key, f"line of {key}") for key in keys}


def test_cleaned_copies_lie_where_their_files_lie(spark, scratch_dir):
    source, cleaned = pathlib.Path(scratch_dir, "deep"), pathlib.Path(scratch_dir, "deep-clean")
    for k in range(40):
        folder = source / str(k % 3) / f"doc_id={k % 20}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{k}.txt").write_bytes(b"one\x00\n\n%d\n" % k)
    out = clean_text_folder(spark, str(source), str(cleaned), "doc_id")
    assert sorted(map(tuple, out.collect())) == sorted((str(k % 20), line) for k in range(40) for line in ("one", "", str(k)))
    assert {(p.relative_to(cleaned), p.read_bytes()) for p in cleaned.rglob("*.txt")} == {
        (p.relative_to(source), p.read_bytes().replace(b"\x00", b"")) for p in source.rglob("*.txt")}


def test_scrub_invalid_text_only_touches_strings(spark):
    df = _texts(spark, [b"ok", b"bad\xc3"]).withColumn("n", F.lit(5))
    rows = scrub_invalid_text(df).orderBy("id").collect()
    assert [(r.value, r.n) for r in rows] == [("ok", 5), (None, 5)]


def test_utf8_bodies_from_binary(spark):
    df = spark.createDataFrame([(1, bytearray(b"<p>hi</p>")), (2, bytearray(b"\xfe\xff"))], "id int, body binary")
    rows = utf8_bodies(df, "body").orderBy("id").collect()
    assert [r.body for r in rows] == ["<p>hi</p>", None]


def test_json_members(spark):
    bodies = ['{"k": 69}', '{"k": 1.5}', '{"k": "5"}', '[1, 2]', 'not json', None, '{"j": 1}', '{"k": -3, "x": [1]}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, props string")
    rows = json_members(df, "props", {"k": "bigint"}).orderBy("id").collect()
    assert [(r.k, r.valid) for r in rows] == [(69, True), (None, True), (None, True), (None, False),
                                              (None, False), (None, False), (None, True), (-3, True)]
