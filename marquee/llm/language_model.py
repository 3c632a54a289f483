"""Fluency of documents under a word model with interpolated modified Kneser-Ney smoothing.

The model counts pairs of words in trusted text.  Under interpolation the log probability of a document is a sum
over its words and pairs: each word has a value for its own frequency and for what may follow it, and a pair that
the model knows adds a value of its own.  So scoring is a join of the words and pairs of documents with one table
of values, which may be as long as the corpus makes it.

Most words of a text are frequent ones, so the values of words and pairs that make up a certain share of the trusted
text go to every task.  There are never more than a fixed number of them, and they cover about the same part of a text
however long the corpus is.  Only the other words and pairs that the model has are joined, packed by blocks of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.llm.common import Presence, WordHashes, crc32_of_id, each_text, in_use, map_batches, saved

#: The hash of the boundary before and after a text.
BOUNDARY = 0
#: Values sent to every task at most, and words counted at a time.
FREQUENT, BLOCK = 1_500_000, 1_000_000
PAIRS = "first bigint, second bigint, n bigint"
SUMS = pa.schema({"doc_id": pa.int64(), "lang": pa.string(), "n_words": pa.int64(), "known": pa.float64()})
#: Places of values in a block of documents, by part of the range of codes; a row with a negative part has the documents.
PLACES = pa.schema({"part": pa.int64(), "block": pa.int64(), "codes": pa.binary(), "others": pa.binary(), "rows": pa.list_(pa.struct(SUMS))})
_HASHES = WordHashes()


def word_codes(text: str) -> np.ndarray:
    """A hash of each lower-case word between two boundaries."""
    words = text.lower().split()
    codes = np.full(len(words) + 2, BOUNDARY, np.uint64)
    codes[1:-1] = np.fromiter(map(in_use(_HASHES).__getitem__, words), np.uint64, len(words))
    return codes


def pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each pair, in the same space as those of words."""
    mixed = (first ^ first >> np.uint64(29)) * np.uint64(0x9FB21C651E98DF25) + second
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def count_pairs(documents: DataFrame, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """(first, second, n) of the texts, counted in blocks before they are moved; ``wanted`` tells from ids which texts count.

    Pairs with one second word follow each other, so that they take less room when they are moved.
    """
    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first, second = (np.concatenate([codes[part] for codes in held]) for part in (slice(None, -1), slice(1, None)))
        _, at, n = np.unique(pair_codes(first, second), return_index=True, return_counts=True)
        order = np.argsort(second[at])
        at, n = at[order], n[order]
        for k in range(0, len(at), 50_000):
            own = at[k:k + 50_000]
            yield pa.record_batch([pa.array(first[own].view(np.int64)), pa.array(second[own].view(np.int64)), pa.array(n[k:k + 50_000])],
                                  names=["first", "second", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if wanted:
                batch = batch.filter(pa.array(wanted(batch.column("doc_id").to_numpy(zero_copy_only=False).view(np.uint64))))
            for text in each_text(batch):
                held.append(word_codes(text))
                size += len(held[-1])
                if size >= BLOCK:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    return documents.select("doc_id", "text").mapInArrow(run, PAIRS)


def count_pairs_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Counts over the documents with these ids, without moving their texts; a pair has a row for each block it is in.

    Two tables of bits tell the ids apart: one of the wanted ids, and one of the others that the first lets through.  A
    document in the first alone is wanted.  Only the few in both are joined.
    """
    documents = documents.where("doc_id IS NOT NULL")
    inside = Presence(ids)
    passed = map_batches(documents.select("doc_id"), lambda batch: {"doc_id": batch.column("doc_id").filter(
        pa.array(inside.find(batch.column("doc_id").to_numpy().view(np.uint64))))}, "doc_id bigint")
    outside = Presence(passed.join(ids, "doc_id", "left_anti"))
    both = documents.sparkSession.sparkContext.broadcast((inside, outside))

    def sure(found: np.ndarray) -> np.ndarray:
        return both.value[0].find(found) & ~both.value[1].find(found)

    def unsure(batch: pa.RecordBatch) -> dict:
        found = batch.column("doc_id").to_numpy().view(np.uint64)
        batch = batch.filter(pa.array(both.value[0].find(found) & both.value[1].find(found)))
        return {name: batch.column(name) for name in ("doc_id", "text")}

    rest = map_batches(documents.select("doc_id", "text"), unsure, "doc_id bigint, text string").join(ids, "doc_id", "left_semi")
    return count_pairs(documents, sure).unionByName(count_pairs(rest))


def sum_pairs(counts: DataFrame, least_count: int) -> DataFrame:
    """(first, second, n, pairs) over all blocks; of pairs rarer than ``least_count`` only their number by second word and n.

    Most pairs of a text are that rare, so they are summed up where they are counted and neither stored nor moved
    again.  The pairs of one second word are spread over a few tasks, since some words follow almost any other.
    """
    part = F.pmod("first", F.lit(8))
    whole = (counts.repartition("second", part).select("second", part.alias("part"), "first", "n")
             .groupBy("second", "part", "first").agg(F.sum("n").alias("n")))
    return (whole.select("second", "part", F.when(F.col("n") >= least_count, F.col("first")).alias("first"), "n")
            .groupBy("second", "part", "first", "n").agg(F.count("*").alias("pairs")).drop("part"))


def _discounts(counts: DataFrame, n: str, rows: Column) -> Column:
    """The modified Kneser-Ney discount by the count in column ``n``: one for 1, one for 2, one for 3 and more."""
    found = {row[n]: row["rows"] for row in counts.where(F.col(n).between(1, 4)).groupBy(n).agg(rows.alias("rows")).collect()}
    t = [found.get(k, 0) for k in range(1, 5)]
    y = t[0] / (t[0] + 2 * t[1]) if t[0] and t[1] else 0.5
    d = [min(max(k - (k + 1) * y * t[k] / t[k - 1], 0.05), k - 0.05) if t[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return F.when(F.col(n) == 1, d[0]).when(F.col(n) == 2, d[1]).otherwise(d[2])


def train(pairs: DataFrame, least_count: int = 2) -> tuple[DataFrame, float]:
    """The value of each word and pair, (code, value, n), and the log probability of a word that the model lacks.

    pairs: (first, second, n), in any number of rows for a pair.  A word's probability follows from the number of
    different words before it.  Pairs rarer than ``least_count`` shape these and the discounts but get no value of their own.
    """
    pairs = saved(sum_pairs(pairs, least_count), "word-pairs", free_disk=True)
    kept = pairs.where("first IS NOT NULL").select("first", "second", "n", (F.col("n") - _discounts(pairs, "n", F.sum("pairs"))).alias("own"))
    # a word is as often the first of a pair as the second, since a text begins and ends with the same boundary
    words = saved(
        pairs.select(F.col("second").alias("word"), (F.col("n") * F.col("pairs")).alias("n"), F.col("pairs").alias("before"), F.lit(0.0).alias("own"))
        .unionByName(kept.select(F.col("first").alias("word"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("before"), "own"))
        .groupBy("word").agg(F.sum("n").alias("total"), F.sum("before").alias("before"), (1 - F.sum("own") / F.sum("n")).alias("rest")),
        "words", free_disk=True)
    discount = _discounts(words, "before", F.count("*"))
    size, total, discounted = words.agg(F.count("*"), F.sum("before"), F.sum(discount)).first()
    if not size:
        return words.select(F.col("word").alias("code"), F.lit(0.0).alias("value"), F.col("total").alias("n")), 0.0
    unknown = discounted / total / (size + 1)
    p = (F.col("before") - discount) / total + unknown
    known = (kept.join(words.select(F.col("word").alias("first"), "total", "rest"), "first")
             .select("first", "second", "n", (F.col("own") / F.col("total") / F.col("rest")).alias("share"))
             .join(words.select(F.col("word").alias("second"), "before"), "second"))

    def code(batch: pa.RecordBatch) -> dict:
        first, second = (batch.column(name).to_numpy().view(np.uint64) for name in ("first", "second"))
        return {"code": pair_codes(first, second).view(np.int64), "value": batch.column("value"), "n": batch.column("n")}

    of_pairs = map_batches(known.select("first", "second", F.log1p(F.col("share") / p).alias("value"), "n"),
                           code, "code bigint, value double, n bigint")
    of_words = words.select(F.col("word").alias("code"), (F.log(p) + F.log("rest") - math.log(unknown)).alias("value"), F.col("total").alias("n"))
    return saved(of_words.unionByName(of_pairs), "model-values", free_disk=True), math.log(unknown)


def _in_planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the zeros of small numbers lie together, which packs well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def dealt(codes: np.ndarray, others: np.ndarray, parts: int) -> Iterator[dict]:
    """Codes, each with another number, as one row for each part of the range of codes; in order, by their differences."""
    order = np.argsort(codes)
    codes, others = codes[order], others[order]
    part = (codes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    ends = np.flatnonzero(np.diff(part, append=np.uint64(parts))) + 1
    for start, end in zip([0, *ends], ends):
        yield {"part": int(part[start]), "codes": _in_planes(np.diff(codes[start:end], prepend=np.uint64(0))), "others": _in_planes(others[start:end])}


def _dealt_values(values: DataFrame, parts: int) -> DataFrame:
    """(code, value) rows as ``PLACES`` without a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append((batch.column("code").to_numpy().view(np.uint64), batch.column("value").to_numpy().astype(np.float32)))
                size += batch.num_rows
            if size >= BLOCK or size and batch is None:
                yield pa.RecordBatch.from_pylist(list(dealt(*map(np.concatenate, zip(*held)), parts)), schema=PLACES)
                held, size = [], 0

    return values.mapInArrow(run, from_arrow_schema(PLACES))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the places of each block add to its documents; the values of a part come before the places in it."""
    part, held, codes, values = None, [], None, None
    for batch in batches:
        found = []
        for k, (own, block) in enumerate(zip(batch.column("part").to_pylist(), batch.column("block").to_pylist())):
            if own < 0:  # the documents of a block
                found.append({"block": block, "part": own, "rows": batch.column("rows")[k].as_py()})
                continue
            if own != part:
                part, held, codes = own, [], None
            asked = np.cumsum(_from_planes(batch.column("codes")[k].as_py(), np.uint64), dtype=np.uint64)
            others = batch.column("others")[k].as_py()
            if block is None:
                held.append((asked, _from_planes(others, np.float32)))
                continue
            if codes is None:
                codes, values = map(np.concatenate, zip(*held)) if held else (np.zeros(0, np.uint64), np.zeros(0, np.float32))
                order = np.argsort(codes)
                codes, values = codes[order], values[order]
            if len(codes):
                at = np.minimum(np.searchsorted(codes, asked), len(codes) - 1)
                hit = codes[at] == asked
                rows = _from_planes(others, np.uint32)[hit]
                sums = np.bincount(rows, values[at[hit]])
                rows = np.unique(rows)
                found.append({"block": block, "part": own, "codes": _in_planes(np.diff(rows, prepend=np.uint32(0))), "others": _in_planes(sums[rows].astype(np.float32))})
        yield pa.RecordBatch.from_pylist(found, schema=PLACES)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block with all that was found for them; they come before what was found."""
    rows, more = [], None

    def summed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([row | {"known": row["known"] + x} for row, x in zip(rows, more.tolist())], schema=SUMS)

    for batch in batches:
        for k, part in enumerate(batch.column("part").to_pylist()):
            if part < 0:
                if rows:
                    yield summed()
                rows = batch.column("rows")[k].as_py()
                more = np.zeros(len(rows))
            else:
                at = np.cumsum(_from_planes(batch.column("codes")[k].as_py(), np.uint32))
                more[at] += _from_planes(batch.column("others")[k].as_py(), np.float32)
    if rows:
        yield summed()


def least_frequent(values: DataFrame) -> float:
    """The count from which a value goes to every task: a fixed share of all counts, which at most FREQUENT values can have."""
    return (values.agg(F.sum("n")).first()[0] or 0) / FREQUENT


def perplexities(documents: DataFrame, values: DataFrame, unknown: float) -> DataFrame:
    """doc_id, lang, n_words and perplexity of each document, whole texts; no word, no perplexity."""
    spark = documents.sparkSession
    least = least_frequent(values)
    frequent = values.where(F.col("n") >= least).select("code", "value").toArrow()
    codes = frequent["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    rare = values.where(F.col("n") < least).select("code", "value")
    shared = spark.sparkContext.broadcast(
        (codes[order], frequent["value"].to_numpy()[order].astype(np.float32), Presence(rare.select("code"), rare.count())))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value, others = shared.value
        block, rows, asked, size = TaskContext.get().partitionId() << 32, [], [], 0

        def places() -> pa.RecordBatch:
            at = np.repeat(np.arange(len(asked), dtype=np.uint32), [len(x) for x in asked])
            found = dealt(np.concatenate(asked), at, parts) if len(at) else ()
            return pa.RecordBatch.from_pylist([{"part": -1 - block, "block": block, "rows": rows}, *({"block": block} | x for x in found)],
                                              schema=PLACES)

        for batch in batches:
            for doc_id, lang, text in zip(batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist(), each_text(batch)):
                words = word_codes(text)
                found = np.concatenate((words[1:], pair_codes(words[:-1], words[1:])))
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                hit = known[at] == found if len(known) else np.zeros(len(found), bool)
                missed = found[~hit]
                asked.append(missed[others.find(missed)])
                rows.append({"doc_id": doc_id, "lang": lang, "n_words": len(words) - 2,
                             "known": float(value[at[hit]].sum(dtype=np.float64)) + unknown * (len(words) - 1)})
                size += len(words)
                if size >= BLOCK or len(rows) == 20_000:
                    yield places()
                    block, rows, asked, size = block + 1, [], [], 0
        if rows:
            yield places()

    asked = documents.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text").mapInArrow(run, from_arrow_schema(PLACES))
    found = (asked.unionByName(_dealt_values(rare, parts)).repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first())
             .mapInArrow(_look_up, from_arrow_schema(PLACES)))
    sums = found.repartition("block").sortWithinPartitions("block", "part").mapInArrow(_add_up, from_arrow_schema(SUMS))
    return sums.select("doc_id", "lang", "n_words",
                       F.when(F.col("n_words") > 0, F.exp(-F.col("known") / (F.col("n_words") + 1))).alias("perplexity"))


def judge_fluency(documents: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.25) -> DataFrame:
    """Perplexity of each document and whether its language's trusted text is read with as much ease.

    documents: ``doc_id``, ``lang``, ``text``; trusted: ``doc_id`` of trusted documents; other columns are ignored.
    The model is trained on four fifths of the trusted documents.  The limit of a language is the given quantile of the
    remaining ones, which the model has not seen, times ``slack``; a language without any has the limit of all
    together.  A missing language is a language of its own, apart from an empty one.  Empty and missing texts have no
    perplexity and are not kept; without trusted text to learn from and to compare with nothing is kept.  Repeated
    rows are judged each on their own.
    """
    ids = trusted.select(F.col("doc_id").cast("bigint")).where("doc_id IS NOT NULL").distinct()
    held_out = crc32_of_id() % 5 == 0
    text = documents.select(F.col("doc_id").cast("bigint"), "lang", "text")
    scores = saved(perplexities(text, *train(count_pairs_of(text, ids.where(~held_out)))), "perplexities", free_disk=True)
    known = scores.where(held_out & F.col("perplexity").isNotNull()).join(ids, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 100_000) * slack
    by_language = saved(known.groupBy(F.col("lang").alias("language")).agg(limit.alias("own_limit")), "language-limits")
    if by_language.count() <= 10_000:
        by_language = F.broadcast(by_language)
    general = known.agg(limit).first()[0]
    return (scores.join(by_language, F.col("lang").eqNullSafe(F.col("language")), "left")
            .withColumn("limit", F.coalesce("own_limit", F.lit(general).cast("double")))
            .select("doc_id", "lang", "n_words", "perplexity", "limit",
                    F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept")))
