"""Copy text files line by line without NUL bytes, marking invalidly encoded lines."""

from __future__ import annotations

import io
import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.workbooks import open_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INVALID_LINE = "NA"
#: Lines handed on at a time.
BATCH_LINES, BATCH_BYTES = 10_000, 8_000_000


def clean_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Drop NUL characters; a line whose remaining bytes are not valid UTF-8 becomes ``NA``."""
    stripped = F.replace(F.col(column), F.lit("\u0000"), F.lit(""))
    return lines.withColumn(column, F.coalesce(F.try_validate_utf8(stripped), F.lit(INVALID_LINE)))


def _visible(path: str) -> bool:
    """Whether a path below a folder belongs to its data: neither hidden nor a marker of a finished write."""
    return not any(part.startswith(".") or part.startswith("_") and "=" not in part for part in path.split("/"))


def _keyed_lines(spark: SparkSession, folder: str, file_key: str) -> DataFrame:
    """(file, file_key, value) of all lines below a folder; the lines of a file come together and in order.

    Only what lies right below the folder is listed here.  Tasks list the rest, read the files and take the keys from
    their paths, so nothing that grows with the number of files has to be gathered.
    """
    store, root = open_store(folder)
    root = root.rstrip("/")
    tops = [(info.path,) for info in store.get_file_info(fs.FileSelector(root)) if _visible(info.base_name)]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for top in store.get_file_info(batch.column("top").to_pylist()):
                found = [top] if top.is_file else store.get_file_info(fs.FileSelector(top.path, recursive=True))
                files = [info.path[len(root) + 1:] for info in found if info.is_file]
                yield pa.record_batch([pa.array([path for path in files if _visible(path)], pa.string())], names=["file"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        files, keys, lines, size = [], [], [], 0
        for path in (path for batch in batches for path in batch.column("file").to_pylist()):
            named = [part for part in path.split("/")[:-1] if part.startswith(f"{file_key}=")]
            key = unquote(named[-1][len(file_key) + 1:]) if named else ""
            with store.open_input_stream(f"{root}/{path}") as stream, io.BufferedReader(stream) as file:
                for line in file:
                    files.append(path)
                    keys.append(None if key == "__HIVE_DEFAULT_PARTITION__" else key)
                    lines.append(line.removesuffix(b"\n"))
                    size += len(line)
                    if size >= BATCH_BYTES or len(lines) >= BATCH_LINES:
                        yield pa.record_batch([pa.array(files), pa.array(keys, pa.string()), pa.array(lines)], names=["file", "key", "value"])
                        files, keys, lines, size = [], [], [], 0
        if lines:
            yield pa.record_batch([pa.array(files), pa.array(keys, pa.string()), pa.array(lines)], names=["file", "key", "value"])

    paths = spark.createDataFrame(tops, "top string").repartition(tasks, "top").mapInArrow(listed, "file string")
    lines = paths.repartition(tasks, "file").mapInArrow(read, "file string, key string, value binary")
    return lines.select("file", F.col("key").alias(file_key), F.col("value").cast("string").alias("value"))


def _write_lines(lines: DataFrame, folder: str) -> None:
    """Write (file, value) rows to files below a folder; the lines of a file come together."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        rows = (row for batch in batches for row in zip(batch.column("file").to_pylist(), batch.column("value").to_pylist()))
        for path, own in itertools.groupby(rows, key=lambda row: row[0]):
            write_file(store, f"{root.rstrip('/')}/{path}", (line.encode() + b"\n" for _, line in own))
            yield pa.record_batch([pa.array([path])], names=["file"])

    lines.select("file", "value").mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()


def write_file(store: fs.FileSystem, path: str, parts: Iterable[bytes]) -> None:
    """Write a file, with its folder if need be; it appears under its name once it is whole."""
    parent, name = posixpath.split(path)
    store.create_dir(parent, recursive=True)
    unfinished = f"{parent}/.{uuid.uuid4().hex}-{name}"
    with store.open_output_stream(unfinished) as stream, io.BufferedWriter(stream) as file:
        file.writelines(parts)
    store.move(unfinished, path)


def clean_text_folder(spark: SparkSession, source: str, destination: str, file_key: str) -> DataFrame:
    """Clean every file of a folder partitioned by ``file_key`` into ``destination``, a new folder.

    Lines are split on line feeds.  Each file has its cleaned copy at the same place below ``destination``, so it
    keeps its key.  Returns the cleaned lines as (file_key, line); keys are text.
    """
    store, new = open_store(destination)
    if store.get_file_info(new).type != fs.FileType.NotFound:
        raise FileExistsError(f"{destination} exists already")
    store.create_dir(new, recursive=True)
    _write_lines(clean_lines(_keyed_lines(spark, source, file_key)), destination)
    return _keyed_lines(spark, destination, file_key).select(F.col(file_key), F.col("value").alias("line"))
