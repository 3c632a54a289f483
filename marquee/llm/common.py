"""Helpers that the corpus operators share: reading tables, shared files and batch functions."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import run_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A landed table; a single file and a folder of files read alike."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def saved(df: DataFrame, purpose: str, free_disk: bool = False) -> DataFrame:
    """The rows written once to the shared folder and read back.

    This cuts the lineage and survives lost executors, since every executor can read the files.  With ``free_disk``
    Spark deletes what it shuffled for the rows as soon as they are written, not some time later.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, purpose)}/rows"
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    if free_disk:
        spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_disk:
            spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch | dict | None],
                schema: str) -> DataFrame:
    """Apply a function to each Arrow batch; a dict of columns is cast to the schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (columns := function(batch)) is not None:
                yield record_batch(columns, arrow)

    return df.mapInArrow(run, schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([as_array(columns[field.name], field.type) for field in schema], schema=schema)


def as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a missing text is an empty one."""
    return [text or "" for text in batch.column(column).to_pylist()]


def each_text(batch: pa.RecordBatch) -> Iterator[str]:
    """The texts of a batch one after the other, so that only one of them is held twice."""
    return (text.as_py() or "" for text in batch.column("text"))


def crc32_of_id(column: str = "doc_id") -> F.Column:
    """Checksum of an id written as text: a stable way to deal rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


_in_use = None


def in_use(words):
    """The words that a worker remembers from now on; it outlives its tasks, so those of another operator are cleared."""
    global _in_use
    if words is not _in_use:
        if _in_use is not None:
            _in_use.clear()
        _in_use = words
    return words


class WordHashes(dict):
    """64-bit hashes of words, remembered by word up to a fixed number."""

    def __missing__(self, word: str) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) >= 250_000:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found


_HASHES = WordHashes()


def shingles(text: str, size: int = 5) -> np.ndarray:
    """A hash of each window of lower-case words; a text of fewer words is one window, one without words none."""
    words = text.lower().split()
    codes = np.fromiter(map(in_use(_HASHES).__getitem__, words), np.uint64, len(words))
    return window_hashes(codes, size)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each window of codes, all of them if there are fewer."""
    size = min(size, len(codes))
    if not size:
        return np.zeros(0, np.uint64)
    last = len(codes) - size + 1
    total = np.full(last, size, np.uint64)
    for k in range(size):
        total ^= codes[k:last + k]
        total *= np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(32)
    return total


class Presence:
    """A table of bits that tells which 64-bit hashes may be in a set, small enough to go to every task.

    A hash of the set is always found; others are found now and then, the more the fuller the table, and an exact
    join has to follow.  A table has at least 2**27 bits.  For a large set, give its size: with a byte or more for
    each member, the share of others that are found stays below a twentieth.
    """

    LEAST, MOST = 27, 31

    def __init__(self, hashes: DataFrame, size: int = 0):
        """hashes: one bigint column."""
        words, places = 2**min(max(self.LEAST, (8 * size).bit_length()), self.MOST) // 64, self._places

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = np.zeros(words, np.uint64)
            for batch in batches:
                np.bitwise_or.at(table, *places(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), words))
            filled = np.flatnonzero(table)
            for k in range(0, len(filled), 100_000):
                own = filled[k:k + 100_000]
                yield pa.record_batch([pa.array(own), pa.array(table[own].view(np.int64))], names=["word", "bits"])

        found = hashes.mapInArrow(mark, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.table = np.zeros(words, np.uint64)
        self.table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def __getstate__(self) -> bytes:
        return zlib.compress(self.table, 1)  # mostly empty for a small set

    def __setstate__(self, state: bytes) -> None:
        self.table = np.frombuffer(zlib.decompress(state), np.uint64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set."""
        word, bits = self._places(hashes, len(self.table))
        return self.table[word] & bits == bits

    @staticmethod
    def _places(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The word of the table that belongs to each hash, and the three bits of it that are set for the hash."""
        mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        bits = np.zeros(len(hashes), np.uint64)
        for shift in (20, 26, 32):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return mixed >> np.uint64(65 - words.bit_length()), bits
