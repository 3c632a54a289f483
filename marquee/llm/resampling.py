"""Drawing documents that resemble a target text, by importance weights over hashed words.

Runs of words fall into buckets by their CRC-32.  A bucket that the target text uses more than the corpus does
speaks for a document, and a random part that depends on the document alone turns the ranking into a draw.

Most of a text consists of few words.  Their checksums and those of frequent pairs go to every task in two
tables of fixed size; any other word or run gets its checksum computed on the spot, which gives the same value.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import map_batches, saved, texts

#: Digits, letters and all bytes beyond ASCII make words; A to Z are lowered, anything else is a blank.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Entries in the tables of frequent words and pairs, different features a task counts at once, bytes split at once.
FREQUENT, COUNTED, BLOCK = 30_000, 400_000, 4_000_000


def word_blocks(text: str, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in blocks of bounded size, each repeating the last ``overlap`` words before it."""
    raw, start, before = text.encode("utf-8").translate(_BYTES), 0, []
    while start < len(raw):
        end = raw.find(b" ", start + BLOCK)
        end = len(raw) if end < 0 else end
        words = before + raw[start:end].split()
        yield words
        before, start = words[max(len(words) - overlap, 0):], end


class Words(dict):
    """The checksum of each frequent word; the others are computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class Pairs(dict):
    """The checksum of each frequent pair of words; the others are computed when asked for."""

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b"%b %b" % pair)


@dataclass
class Features:
    """Buckets of the runs of 1 to ``longest`` words of a text."""

    longest: int
    buckets: int
    words: Words
    pairs: Pairs

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """The number of words and the bucket of each run, repeats included."""
        n_words, found = 0, []
        for block, words in enumerate(word_blocks(text, self.longest - 1)):
            old = min(self.longest - 1, n_words) if block else 0  # words repeated from the block before
            n_words += len(words) - old
            states = np.fromiter(map(self.words.__getitem__, words), np.uint32, len(words))
            found.append(states[old:])
            for size in range(2, min(self.longest, len(words)) + 1):
                if size == 2:
                    states = np.fromiter(map(self.pairs.__getitem__, zip(words, words[1:])), np.uint32, len(words) - 1)
                else:  # a checksum goes on from that of the run without its last word
                    states = np.fromiter((zlib.crc32(b" " + word, state) for word, state in zip(words[size - 1:], states.tolist())),
                                         np.uint32, len(words) - size + 1)
                found.append(states[max(old - size + 1, 0):])
        return n_words, np.concatenate(found or [np.zeros(0, np.uint32)]) % np.uint32(self.buckets)


def frequent_features(documents: DataFrame, longest: int) -> tuple[Words, Pairs]:
    """Checksums of the most frequent words and pairs of all texts, at most FREQUENT of each.

    A task whose count grows too long drops the rarest features; only speed depends on what is in these tables.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(min(longest, 2))]
        for batch in batches:
            for text in texts(batch):
                for words in word_blocks(text, 0):
                    counts[0].update(words)
                    if longest > 1:
                        counts[1].update(map(b" ".join, zip(words, words[1:])))
                for k, own in enumerate(counts):
                    if len(own) > COUNTED:
                        counts[k] = Counter(dict(own.most_common(COUNTED // 4)))
        for size, own in enumerate(counts, 1):
            top = own.most_common(FREQUENT)
            if top:
                yield pa.record_batch([pa.array([size] * len(top), pa.int32()), pa.array([feature for feature, _ in top], pa.binary()),
                                       pa.array([n for _, n in top], pa.int64())], names=["size", "feature", "n"])

    counts = documents.select("text").mapInArrow(run, "size int, feature binary, n bigint").groupBy("size", "feature").agg(F.sum("n").alias("n"))
    counts = saved(counts, "frequent-features")
    words, pairs = Words(), Pairs()
    for size in range(1, min(longest, 2) + 1):
        for row in counts.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(FREQUENT).collect():
            feature = bytes(row["feature"])
            if size == 1:
                words[feature] = zlib.crc32(feature)
            else:
                pairs[tuple(feature.split(b" "))] = zlib.crc32(feature)
    return words, pairs


def encoded(documents: DataFrame, features: Features) -> DataFrame:
    """doc_id, n_words, n_features and the buckets of each text as 32-bit numbers in a row."""
    shared = documents.sparkSession.sparkContext.broadcast(features)

    def run(batch: pa.RecordBatch) -> dict:
        n_words, found = zip(*map(shared.value.of, texts(batch)))
        return {"doc_id": batch.column("doc_id"), "n_words": list(n_words), "n_features": list(map(len, found)),
                "buckets": [own.astype("<u4").tobytes() for own in found]}

    return map_batches(documents, run, "doc_id bigint, n_words bigint, n_features bigint, buckets binary")


def bucket_totals(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all rows; tasks count before anything is moved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = rows.select("buckets").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share of the target and of the corpus, one added to each count."""
    n, size = len(corpus), float(corpus.sum() + len(corpus))
    target_size = float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of each document; documents without a rank are not drawn.

    documents: ``doc_id`` and ``text``; target: ``text``; other columns are ignored.  Of the documents with
    ``least_words`` words or more, ``percent`` percent are drawn, those with the highest scores; equal scores go to
    the smaller doc_id.  A document's weight is the mean gain of its features, 0 for empty and missing texts, and
    its score adds a random part made from seed and doc_id.  A row without doc_id has no score and no rank.
    Repeated rows are scored and ranked each on their own.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    features = Features(longest, buckets, *frequent_features(documents, longest))
    rows = saved(encoded(documents, features), "bucket-lists")
    target_rows = encoded(target.select(F.lit(0).cast("bigint").alias("doc_id"), "text"), features)
    gain = gains(bucket_totals(rows, buckets), bucket_totals(target_rows, buckets))

    def weigh(batch: pa.RecordBatch) -> dict:
        sums = [int(gain[np.frombuffer(own.as_buffer(), "<u4")].sum()) for own in batch.column("buckets")]
        return {name: batch.column(name) for name in ("doc_id", "n_words", "n_features")} | {"total": sums}

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296.0
    weight = F.when(F.col("n_features") > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(0)  # goes down
    scored = saved(
        map_batches(rows, weigh, "doc_id bigint, n_words bigint, n_features bigint, total bigint")
        .withColumn("weight", weight.cast("bigint"))
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("eligible", F.col("n_words") >= least_words).drop("total"), "resampling-scores")

    # Scores are whole numbers within some ten thousand, so the table of scores stays small for any corpus.
    by_score = scored.where("eligible AND score IS NOT NULL").groupBy("score").agg(F.count("*").alias("n"))
    ahead = by_score.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("ahead"))
    drawn = scored.where("eligible").count() * percent // 100
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id")) + F.col("ahead")
    return (scored.join(ahead, "score", "left").withColumn("place", F.when(F.col("eligible"), place))
            .select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("bigint").alias("rank")))
