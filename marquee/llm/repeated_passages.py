"""Removal of passages that stand in an earlier document, by suffix arrays.

A suffix array over a whole corpus would have to move every suffix between machines.  Instead, places are
chosen in each text by its content alone, so that every string of the wanted length holds one, and equal
strings hold the same.  Only the surroundings of places that two texts have in common can repeat; these go to
shards, each of which sorts the suffixes of its surroundings and finds the common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import Presence, map_batches, saved
from marquee.llm.suffix_array import shares_prefix, suffix_array

#: Bytes of a string that repeats, and of the short string at a chosen place.
LENGTH, CORE = 50, 20
#: Bytes before a place that a string through it can reach, and all bytes around it.
BEFORE = LENGTH - CORE
AROUND = BEFORE + LENGTH
#: A byte that UTF-8 never uses stands between texts.
GAP = b"\xff" * LENGTH
#: The bytes around a place that lie in the first and in the second half of a string through it.
HALVES = slice(BEFORE // 2, LENGTH), slice(BEFORE, LENGTH + BEFORE // 2)
#: Bytes of text looked at together, and surroundings compared together.
CHUNK, COMPARED_TOGETHER = 4_000_000, 50_000


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each so many neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = choose(values[:-span], values[span:]), 2 * span
    rest = width - span
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def places(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen places in texts that lie between gaps, and a hash of the short string at each.

    In every string of LENGTH bytes the short string with the smallest hash is chosen.
    """
    words = np.ndarray(len(raw) - 7, "<u8", raw.data, strides=(1,))
    n, width = len(raw) - CORE + 1, LENGTH - CORE + 1
    hashes = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:8 + n] * np.uint64(0x165667B19E3779F9)
    hashes ^= words[CORE - 8:CORE - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9FB21C651E98DF25)
    order = (hashes >> np.uint64(32)).astype(np.uint32)
    gap = raw == 255
    order[gap[:n] | gap[CORE - 1:]] = 2**32 - 1
    least = _sliding(np.minimum, order, width)
    edge = np.zeros(width - 1, np.uint32)
    chosen = np.flatnonzero((_sliding(np.maximum, np.concatenate((edge, least, edge)), width) == order) & (order != 2**32 - 1))
    return chosen, hashes[chosen]


def _chunks(batch: pa.RecordBatch, wanted: Presence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined with gaps, the start of each, and its row in the batch; only rows with a wanted doc_id."""
    rows = np.flatnonzero(wanted.find(batch.column("doc_id").to_numpy(zero_copy_only=False).view(np.uint64)))
    held, numbers, size = [], [], 0
    column = batch.column("bytes")
    for k in rows.tolist():
        own = column[k].as_py()
        if len(own) >= LENGTH:
            held.append(own)
            numbers.append(k)
            size += len(own)
        if held and (size >= CHUNK or k == rows[-1]):
            raw = np.frombuffer(GAP + GAP.join(held) + GAP, np.uint8)
            yield raw, np.cumsum([LENGTH, *(len(text) + LENGTH for text in held)])[:-1], np.array(numbers)
            held, numbers, size = [], [], 0
    if held:
        raw = np.frombuffer(GAP + GAP.join(held) + GAP, np.uint8)
        yield raw, np.cumsum([LENGTH, *(len(text) + LENGTH for text in held)])[:-1], np.array(numbers)


def _shared_places(texts: DataFrame, firsts: Presence) -> DataFrame:
    """Hashes of the short strings that are chosen in two texts or more."""
    wanted = texts.sparkSession.sparkContext.broadcast(firsts)

    def run(batches):
        for batch in batches:
            for raw, starts, _ in _chunks(batch, wanted.value):
                at, cores = places(raw)
                order = np.argsort(cores, kind="stable")
                cores, owner = cores[order], np.searchsorted(starts, at, side="right")[order]
                edges = np.flatnonzero(np.concatenate(([True], cores[1:] != cores[:-1])))
                ends = np.append(edges[1:], len(cores)) - 1
                for k in range(0, len(edges), 50_000):
                    a, b = edges[k:k + 50_000], ends[k:k + 50_000]
                    yield pa.record_batch([pa.array(cores[a].view(np.int64)), pa.array(1 + (owner[a] != owner[b]).astype(np.int64))],
                                          names=["core", "n"])

    return texts.mapInArrow(run, "core bigint, n bigint").groupBy("core").agg(F.sum("n").alias("n")).where("n > 1").select("core")


def _surroundings(texts: DataFrame, firsts: Presence, shared: Presence) -> DataFrame:
    """The bytes around each shared place: (core, around, doc_id, tag, start)."""
    wanted = texts.sparkSession.sparkContext.broadcast((firsts, shared))

    def run(batches):
        for batch in batches:
            ids, tags = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "tag"))
            for raw, starts, rows in _chunks(batch, wanted.value[0]):
                at, cores = places(raw)
                common = wanted.value[1].find(cores)
                at, cores = at[common], cores[common]
                for k in range(0, len(at), 20_000):
                    own = at[k:k + 20_000]
                    text = np.searchsorted(starts, own, side="right") - 1
                    around = np.lib.stride_tricks.sliding_window_view(raw, AROUND)[own - BEFORE]
                    yield pa.record_batch([
                        pa.array(cores[k:k + 20_000].view(np.int64)),
                        pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(np.arange(len(own) + 1, dtype=np.int32) * AROUND),
                                                                      pa.py_buffer(np.ascontiguousarray(around))]),
                        pa.array(ids[rows[text]]), pa.array(tags[rows[text]]), pa.array((own - BEFORE - starts[text]).astype(np.int32)),
                    ], names=["core", "around", "doc_id", "tag", "start"])

    return texts.mapInArrow(run, "core bigint, around binary, doc_id bigint, tag int, start int")


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    hashes = np.zeros(len(rows), np.uint64)
    for k in [*range(0, rows.shape[1] - 7, 8), rows.shape[1] - 8]:
        hashes = (hashes ^ np.ascontiguousarray(rows[:, k:k + 8]).view("<u8").ravel()) * np.uint64(0x9FB21C651E98DF25)
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _alike(around: np.ndarray) -> np.ndarray:
    """Which surroundings may share a string of LENGTH bytes through their place with others.

    Such a string reaches at least half of the free bytes to one side of the short string at the place.
    """
    alike = np.zeros(len(around), bool)
    for half in HALVES:
        _, kind, n = np.unique(_row_hashes(around[:, half]), return_inverse=True, return_counts=True)
        alike |= n[kind] > 1
    return alike


def _kinds(around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different surroundings, and which of them each row has."""
    _, at, kind = np.unique(_row_hashes(around), return_index=True, return_inverse=True)
    if not np.array_equal(around[at[kind]], around):  # two of them have one hash
        _, at, kind = np.unique(np.ascontiguousarray(around).view(f"V{AROUND}").ravel(), return_index=True, return_inverse=True)
    return around[at], kind


def _repeats(around: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes around each place repeat a smaller document: (row, from, to), rows possibly more than once.

    All but the smallest document with equal surroundings repeat as a whole.  Suffixes are sorted once for equal
    surroundings, and only of those that may share a part with others.
    """
    kinds, kind = _kinds(around)
    first = np.full(len(kinds), np.iinfo(np.int64).max)
    np.minimum.at(first, kind, docs)
    whole = np.flatnonzero(docs > first[kind])
    inside = kinds != 255
    lead, size = np.argmax(inside, axis=1), inside.sum(axis=1)
    whole_ranges = whole, lead[kind[whole]], (lead + size)[kind[whole]]
    # from here on, kinds are those that may share a part, and own the rows of the smallest document with each
    alike = _alike(kinds)
    own = np.flatnonzero((docs == first[kind]) & alike[kind])
    kind = (np.cumsum(alike) - 1)[kind[own]]
    own, kind = own[np.argsort(kind, kind="stable")], np.sort(kind)
    first, lead, size = first[alike], lead[alike], size[alike]
    text = np.full((len(first), AROUND + 1), 255, np.uint8)
    text[:, :AROUND] = kinds[alike]
    if not len(text):
        return whole_ranges
    suffixes = suffix_array(text.ravel(), LENGTH)
    row, offset = np.divmod(suffixes, AROUND + 1)
    full = (offset >= lead[row]) & (offset + LENGTH <= (lead + size)[row])
    suffixes, row, offset = suffixes[full], row[full], offset[full]
    edges = np.flatnonzero(~shares_prefix(text.ravel(), suffixes, LENGTH))
    smallest = np.repeat(np.minimum.reduceat(first[row], edges), np.diff(np.append(edges, len(row)))) if len(row) else first[row]
    repeated = smallest < first[row]
    covered = np.zeros((len(text), BEFORE + 2), np.int8)  # one more on either side of the offsets
    covered[row[repeated], offset[repeated] + 1] = 1
    change = np.diff(np.pad(covered, ((0, 0), (0, 1))), axis=1)
    (row, begin), (_, end) = np.nonzero(change > 0), np.nonzero(change < 0)
    # those ranges hold for every row of the smallest document with these surroundings
    low, high = np.searchsorted(kind, row), np.searchsorted(kind, row, side="right")
    ranges = np.repeat(np.arange(len(row)), high - low)
    rows = own[np.arange(len(ranges)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[ranges]]
    return tuple(map(np.concatenate, zip(whole_ranges, (rows, begin[ranges], end[ranges] - 1 + LENGTH))))


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of documents from surroundings that come sorted by core."""
    def found(table: pa.Table) -> pa.RecordBatch:
        docs = table["doc_id"].to_numpy()
        values = np.concatenate([np.frombuffer(own.buffers()[2], np.uint8)[:(own.offset + len(own)) * AROUND][own.offset * AROUND:]
                                 for own in table["around"].chunks]).reshape(-1, AROUND)
        alike = np.flatnonzero(_alike(values))
        rows, begin, end = _repeats(values[alike], docs[alike])
        rows = alike[rows]
        long = end - begin >= LENGTH
        rows, begin, end = rows[long], begin[long], end[long]
        start = table["start"].to_numpy()[rows]
        return pa.record_batch([pa.array(docs[rows]), pa.array(table["tag"].to_numpy()[rows]),
                                pa.array((start + begin).astype(np.int32)), pa.array((start + end).astype(np.int32))],
                               names=["doc_id", "tag", "begin", "end"])

    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        held.append(batch)
        if sum(own.num_rows for own in held) >= COMPARED_TOGETHER and held[0]["core"][0] != batch["core"][-1]:
            table = pa.Table.from_batches(held)
            cores = table["core"].to_numpy()
            cut = int(np.searchsorted(cores, cores[-1]))  # the last core may go on
            if cut:
                yield found(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield found(pa.Table.from_batches(held))


def _without(text: bytes, ranges: list[dict]) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs, and what is left."""
    kept, runs, end = [], 0, None
    for span in sorted((own["begin"], own["end"]) for own in ranges):
        if end is None or span[0] > end:
            kept.append(text[end or 0:span[0]])
            runs, end = runs + 1, span[1]
        else:
            end = max(end, span[1])
    kept.append(text[end or 0:])
    left = b"".join(kept)
    return len(text) - len(left), runs, left


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes), kept_sha256: a row per row of the input.

    documents: ``doc_id`` and ``text``; other columns are ignored.  A byte goes if a string of 50 bytes that
    covers it also starts in a document with a smaller doc_id.  Empty and missing texts have no bytes; a
    document without a doc_id neither loses nor takes anything, and rows of one doc_id don't take from each
    other.  ``kept`` is missing where it equals the whole text or is empty because the text is a copy.

    A task holds one chunk of texts, or the surroundings of one place: 80 bytes for each text that has it.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select(F.col("doc_id").cast("bigint"), raw.alias("bytes"), F.unhex(F.md5(raw)).alias("node"))
    texts = texts.withColumn("tag", F.hash("node"))
    known = texts.where("doc_id IS NOT NULL")
    copies = saved(known.groupBy("node").agg(F.min("doc_id").alias("first")), "first-copies")
    firsts = Presence(copies.select("first"))
    cores = saved(_shared_places(known.select("doc_id", "bytes"), firsts), "shared-places")
    shared = Presence(cores, cores.count())
    around = _surroundings(known.select("doc_id", "bytes", "tag"), firsts, shared)
    ranges = saved(around.repartition("core").sortWithinPartitions("core")
                   .mapInArrow(_covered, "doc_id bigint, tag int, begin int, end int")
                   .groupBy("doc_id", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "repeated-ranges")

    # only texts that lose a part are moved to their ranges
    parts = documents.sparkSession.sparkContext.broadcast(Presence(ranges.select("doc_id")))

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(parts.value.find(ids)))

    def remove(batch: pa.RecordBatch) -> dict:
        found = [_without(text, own) for text, own in zip(*(batch.column(name).to_pylist() for name in ("bytes", "ranges")))]
        return {"doc_id": batch.column("doc_id"), "tag": batch.column("tag"), "removed": [n for n, _, _ in found],
                "spans": [n for _, n, _ in found], "kept": [kept for *_, kept in found],
                "sha256": [hashlib.sha256(kept).hexdigest() for *_, kept in found]}

    lost = known.select("doc_id", "tag", "bytes").mapInArrow(partly, "doc_id bigint, tag int, bytes binary")
    lost = map_batches(lost.join(ranges, ["doc_id", "tag"]), remove,
                       "doc_id bigint, tag int, removed bigint, spans bigint, kept binary, sha256 string")
    rows = texts.select("doc_id", "tag", "node", F.octet_length("bytes").cast("bigint").alias("n_bytes"), F.sha2("bytes", 256).alias("whole"))
    rows = rows.join(copies, "node", "left").join(lost.dropDuplicates(["doc_id", "tag"]), ["doc_id", "tag"], "left")
    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_bytes") >= LENGTH)
    return rows.select(
        "doc_id", "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(~F.coalesce(copy, F.lit(False)), F.col("kept")).alias("kept"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("sha256", "whole")).alias("kept_sha256"))
