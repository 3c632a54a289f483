"""Quality of documents: fixed base rules, then boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.boosted_trees import Trees, fit
from marquee.llm.common import map_batches, texts

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the trees see, and whether more of it may only raise (1) or only lower (-1) the quality.
FEATURES = {
    "log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "share_duplicate_lines": -1,
    "share_repeated_words": -1, "share_distinct_words": 0, "share_capitals": 0, "share_digits": 0,
    "exclamations_per_word": -1, "stops_per_word": 0, "share_non_ascii": 0, "words_per_line": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    found, end = 0, 0
    for k, window in enumerate(windows):
        if times[window] > 1:
            found += k + 3 - max(k, end)
            end = k + 3
    return found


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts that the base rules use, and the features."""
    raw = text.encode("utf-8")
    words = raw.split()  # bytes split at ASCII white space alone
    n, without = len(words), len(raw.translate(None, SYMBOLS))
    chars = len(text) - (len(raw) - len(raw.translate(None, BLANKS)))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = [n, chars, len(raw) - without, len(lines) - len(set(lines)), repeated_words(words)]
    per, length = max(n, 1), max(len(raw), 1)
    capitals = length - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = length - len(raw.translate(None, b"0123456789"))
    return counts, [
        np.log1p(n), chars / per, counts[2] / per, counts[3] / max(len(lines), 1), counts[4] / per,
        len(set(words)) / per, capitals / length, digits / length, raw.count(b"!") / per, raw.count(b".") / per,
        (len(raw) - len(text)) / length, n / max(len(lines), 1)]


def train(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Trees:
    """Fit the trees to labelled documents.

    labels: ``doc_id`` and ``quality`` (1 good, 0 bad, missing: not used).  At most ``max_examples`` labels are
    learned from, taken by a checksum of doc_id, so the examples that reach the caller have a fixed bound.
    """
    chosen = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "text", "quality"))

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "features": [statistics(text)[1] for text in texts(batch)], "quality": batch.column("quality")}

    rows = map_batches(examples, run, "doc_id bigint, features array<float>, quality int").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")  # tasks end in any order; the trees must not depend on it
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["quality"].to_numpy(dtype=float), np.array(list(FEATURES.values())))


def judge_documents(documents: DataFrame, trees: Trees, threshold: float = 0.5, least_words: int = 50,
                    most_repeated: int = 50) -> DataFrame:
    """Counts, base verdict, score and verdict of each document, one row per row of the input.

    documents: ``doc_id`` and ``text``; other columns are ignored.  A document fails the base rules with fewer
    than ``least_words`` words or more than ``most_repeated`` per cent of its words in repeated three-word
    windows; so an empty or missing text fails.  The others are kept if the trees give the threshold or more.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)  # a few thousand nodes at most

    def run(batch: pa.RecordBatch) -> dict:
        found = [statistics(text) for text in texts(batch)]
        counts = np.array([own for own, _ in found])
        score = model.value.scores(np.array([own for _, own in found], dtype=np.float32).astype(float))
        n, repeated = counts[:, 0], counts[:, 4]
        failed = (n < least_words) | (100 * repeated > most_repeated * n)
        return {"doc_id": batch.column("doc_id"), **dict(zip(COUNTS, counts.T)), "base_failed": failed,
                "kept": ~failed & (score >= threshold), "score": score}

    return map_batches(documents.select(F.col("doc_id").cast("bigint"), "text"), run,
                       "doc_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS)
                       + ", base_failed boolean, kept boolean, score double")
