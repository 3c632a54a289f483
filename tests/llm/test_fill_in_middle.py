"""Cuts against the same rule applied with regular expressions to whole texts.  All texts are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from marquee.llm.fill_in_middle import Units, chunk_ends, rearrange, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    ends = [0, *(match.end() for match in UNIT.finditer(text))]
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    left, right = sorted((ends[h[0] % len(ends)], ends[h[1] % len(ends)]))
    prefix, middle, suffix = text[:left], text[left:right], text[right:]
    if h[3] % 100 < 80:
        return len(ends) - 1, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts():
    rng = random.Random(3)
    pieces = ["a", "word", "é😀", " ", "  ", "\n", "\t", " ", "\x1c", "<", "<P", "P>", "\r\n", "x" * 900, " \x0b\x0c"]
    shared = "".join(rng.choices(pieces, k=2000))
    return ([None, "", " ", "one", " one ", "<P> a b c", "x" * 20_000, " " * 20_000, "ab " * 40_000, shared, "new " + shared, shared + "end"]
            + ["".join(rng.choices(pieces, k=rng.randint(1, 400))) for _ in range(300)])


def test_rearranged_and_restored(rows):
    texts = dict(enumerate(made_up_texts()))
    docs = rows(*texts.items())
    found = rearrange(docs).withColumn("original", restored(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for row in found:
        assert tuple(row[1:6]) == expected(row["doc_id"], texts[row["doc_id"]]), row["doc_id"]
        assert row["original"] == (texts[row["doc_id"]] or "")
    assert {row["form"] for row in found} == {"plain", "spm", "psm"}
    assert rearrange(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(rows):
    found = rearrange(rows((None, "a b"), (7, "a b c"), (7, "a b c"))).collect()
    assert len(found) == 3 and len({tuple(row) for row in found}) == 2


def test_every_unit_is_found():
    for text in made_up_texts():
        raw = (text or "").encode()
        units, ends = Units(raw), [len((text or "")[:match.end()].encode()) for match in UNIT.finditer(text or "")][:3000]
        assert [units.end(k + 1) for k in range(0, len(ends), 7)] == ends[::7]


def test_shared_passages_give_shared_chunks():
    rng = random.Random(1)
    passage = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(20_000)).encode()
    def chunks(raw):
        ends = [0, *chunk_ends(raw)]
        assert ends[-1] == len(raw)
        return {raw[a:b] for a, b in zip(ends, ends[1:])}
    assert len(chunks(passage) & chunks(b"another beginning " + passage)) > 0.95 * len(chunks(passage))
