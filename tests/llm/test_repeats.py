"""Repeated passages and suffix arrays against brute force."""

import hashlib
import random

import numpy as np

from marquee.llm import repeated_passages
from marquee.llm.common import Presence
from marquee.llm.repeated_passages import AROUND, BEFORE, CORE, remove_repeated_passages
from marquee.llm.suffix_array import shares_prefix, suffix_array


def test_suffix_array():
    rng = random.Random(0)
    for _ in range(400):
        text = bytes(rng.choices(range(rng.choice([1, 2, 5, 255]) + 1), k=rng.randint(0, 60)))
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_shared_prefixes():
    text = bytes(random.Random(1).choices(b"ab", k=3000))
    order = suffix_array(np.frombuffer(text, np.uint8), 12)
    order = order[order <= len(text) - 12]
    expected = [False] + [text[a:a + 12] == text[b:b + 12] for a, b in zip(order[1:], order)]
    assert shares_prefix(np.frombuffer(text, np.uint8), order, 12).tolist() == expected


def expected(rows, length=50):
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1 if doc_id is not None else 0):
            first[raw[k:k + length]] = min(first.get(raw[k:k + length], doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - length + 1 if doc_id is not None else 0):
            if first[raw[k:k + length]] < doc_id:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc_id, len(raw), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_removal(rows):
    rng = random.Random(4)
    words = ["alpha", "é", "be", "gamma delta", "x", "😀", "of the", "\n"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(12)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "ab" * 100, passages[0], passages[0], passages[0] + "!"]
    texts += ["".join(rng.choice([*passages, " ".join(rng.choices(words, k=9))])[rng.randint(0, 30):] for _ in range(rng.randint(1, 8)))
              for _ in range(150)]
    numbered = list(enumerate(texts))
    rng.shuffle(numbered)
    numbered += [(None, passages[0]), (3, passages[1]), (3, passages[1]), (20, texts[20])]
    found = remove_repeated_passages(rows(*numbered)).drop("kept").collect()
    assert sorted(map(tuple, found), key=str) == expected(numbered)
    assert remove_repeated_passages(rows().where("false")).count() == 0


def test_table_of_bits_grows_with_its_set(spark, monkeypatch):
    monkeypatch.setattr(Presence, "LEAST", 17)
    members = 200_000
    table = Presence(spark.range(members), members)
    assert table.find(np.arange(0, members, dtype=np.uint64)).all()
    assert table.find(np.arange(members, 2 * members, dtype=np.uint64)).mean() < 0.05


def test_only_surroundings_that_share_a_part_are_sorted(monkeypatch):
    rng = np.random.default_rng(2)
    around = rng.integers(97, 123, (300, AROUND), dtype=np.uint8)
    around[:, BEFORE:BEFORE + CORE] = 65  # one short string in all of them
    around[1, 10:60] = around[0, 10:60]
    sizes = []
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda text, depth: sizes.append(len(text)) or suffix_array(text, depth))
    found = [part.tolist() for part in repeated_passages._repeats(around, np.arange(300))]
    assert found == [[1], [10], [60]] and sizes == [2 * (AROUND + 1)]
