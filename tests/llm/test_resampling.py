"""Weights, scores and draws against the same rules in plain Python.  All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from marquee.llm import resampling


def features(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[k:k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target, longest):
    own = {k: features(text, longest) for k, text in docs}
    corpus, wanted = Counter(), Counter()
    for _, found in own.values():
        corpus.update(found)
    for text in target:
        wanted.update(features(text, longest)[1])
    size, target_size = corpus.total(), wanted.total()
    rows = {}
    for k, (n_words, found) in own.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (target_size + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((k for k in rows if rows[k][0] >= 20), key=lambda k: (-rows[k][3], k))
    for rank, k in enumerate(eligible[:10 * len(eligible) // 100], 1):
        rows[k][4] = rank
    return {k: tuple(row) for k, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw(rows, spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "FREQUENT", 20)  # so that most words are rare ones
    rng = random.Random(2)
    words = ["Über", "the", "cat", "Cat", "42", "x1", "naïve", "日本", "a", *(f"w{k}" for k in range(80))]
    docs = [(k, rng.choice([" ", "-", "\n. "]).join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(400)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, "the cat " * 30_000)]
    target = ["the cat w1 w2 w3", None, "the cat naïve"]
    found = resampling.resample(rows(*docs), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), longest=longest)
    assert {row["doc_id"]: tuple(row)[1:] for row in found.collect()} == expected(docs, target, longest)


def test_blocks_lose_no_run(monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 7)
    text = " ".join(f"w{k}" for k in range(50)) + "  "
    own = resampling.Features(3, 10_000, resampling.Words(), resampling.Pairs())
    n_words, found = own.of(text)
    assert (n_words, sorted(found.tolist())) == (50, sorted(features(text, 3)[1]))


def test_odd_rows(rows, spark):
    target = spark.createDataFrame([("a b",)], "text string")
    long = " ".join("abcdefghijklmnopqrstuvwxyz")
    found = resampling.resample(rows((None, long), (1, long), (1, long), (2, None)), target, percent=100).collect()
    assert sorted((row["doc_id"] or 0, row["rank"] or 0) for row in found) == [(0, 0), (1, 1), (1, 2), (2, 0)]
    assert resampling.resample(rows((1, "a")).limit(0), target).count() == 0
    assert resampling.resample(rows((1, long)), target.limit(0), percent=100).first()["rank"] == 1
