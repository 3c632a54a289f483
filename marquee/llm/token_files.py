"""Token ids of a corpus as flat binary files that training jobs map into memory.

A part is two files: ``.bin`` holds the ids of its documents back to back as unsigned integers (16 bits
if the vocabulary fits, else 32), ``.idx`` holds signed 64-bit integers: the document ids, then one
offset more than there are documents, counted in ids from the start of the part.  The manifest has one
row per part with its counts and its base, the number of ids in all parts before it, so the offset of a
document in the corpus is the base of its part plus its offset there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import record_batch, saved, texts
from marquee.llm.tokens import encoder

PARTS = "part int, path string, wide boolean, n_docs bigint, n_tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text, write the files in ascending order of doc_id, and return their manifest.

    documents: ``doc_id`` and ``text``; other columns are ignored.  A missing text is an empty one and
    gives the end id alone; rows that repeat a doc_id all stay, next to each other; a missing doc_id is
    stored as the smallest 64-bit integer, which sorts first.  No rows give no parts.

    Text is dealt out by ranges of doc_id, so a task holds one batch of texts at a time and its part
    comes out in order.  A task that runs again writes files of its own; the manifest names those of the
    attempt that ended well.
    """
    from pyspark import TaskContext

    smallest = -(2**63)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        wide = max(encode.size, end_id + 1) > 2**16
        end = np.array([end_id], "<u4").tobytes()
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}"
        out, ids, lengths = None, [], []
        for batch in batches:
            if out is None:
                store, inner = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(f"{inner}.bin")
            for text in texts(batch):
                found = np.frombuffer(encode.encode(text) + end, "<u4")
                out.write((found if wide else found.astype("<u2")).tobytes())
                lengths.append(len(found))
            ids.append(batch.column("doc_id").fill_null(smallest).to_numpy(zero_copy_only=False))
        if out is not None:
            out.close()
            offsets = np.concatenate(([0], np.cumsum(lengths)))
            with store.open_output_stream(f"{inner}.idx") as index:
                index.write(np.concatenate((*ids, offsets)).astype("<i8").tobytes())
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([path]), pa.array([wide]),
                                   pa.array([len(lengths)]), pa.array([int(offsets[-1])])],
                                  names=["part", "path", "wide", "n_docs", "n_tokens"])

    ordered = (documents.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = saved(ordered.mapInArrow(write, PARTS), "token-manifest")
    # one row per part, so a single window over them stays small
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Each document of the files: doc_id, start in the corpus, n_tokens, and its ids as 32-bit integers."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(DOCUMENTS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = _mapped(f"{part['path']}.bin", "<u4" if part["wide"] else "<u2")
                index = _mapped(f"{part['path']}.idx", "<i8")
                keys, offsets = index[:part["n_docs"]], index[part["n_docs"]:]
                at = 0
                while at < len(keys):  # some four million ids at a time
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 2**22)) - 1)
                    yield record_batch({
                        "doc_id": pa.array(keys[at:to], mask=keys[at:to] == -(2**63)),
                        "start": part["base"] + offsets[at:to],
                        "n_tokens": np.diff(offsets[at:to + 1]),
                        "token_ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1:to + 1])],
                    }, schema)
                    at = to

    # a part per task: the manifest is small, and its rows are what spreads the reading
    n = max(1, manifest.count())
    return manifest.repartition(n, "part").mapInArrow(read, DOCUMENTS)


def _mapped(path: str, kind: str) -> np.ndarray:
    """The numbers of a file: mapped into memory where the store is a mounted folder, else read."""
    store, inner = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, kind, "r") if store.get_file_info(inner).size else np.zeros(0, kind)
    with store.open_input_file(inner) as file:
        return np.frombuffer(file.read_buffer(), kind)
