"""Documents rearranged for learning to fill in a missing middle.

A document is cut at two of its words and the parts change places around markers.  Its words are counted chunk
by chunk: a rolling hash ends chunks at places that depend on the text alone, so passages that documents share
give the same chunks, which a worker counts once.  Counts of chunks add up to those of documents and lead to
the chunk that holds a cut; only that one is read word by word.
"""

from __future__ import annotations

import hashlib
import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import in_use, map_batches, texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A word and a blank, among the bytes of a text.
WORD, BLANK = re.compile(rb"[^\x20\x09-\x0D]+"), re.compile(rb"[\x20\x09-\x0D]")
#: A chunk ends where this many bits of the hash of the last 16 bytes are zero: every 1024 bytes on average.
CHUNK_BITS = 10
#: Bytes hashed at a time, and bytes of chunks that a worker remembers.
BLOCK, REMEMBERED = 4_000_000, 50_000_000
_MIX = np.random.default_rng(1).integers(0, 2**32, 256, np.uint32)


class ChunkWords(dict):
    """The number of words of each chunk, remembered by the whole chunk, so that equal hashes can't be mistaken."""

    size = 0

    def __missing__(self, chunk: bytes) -> int:
        self.size += len(chunk)
        if self.size > REMEMBERED:
            self.clear()
            self.size = len(chunk)
        self[chunk] = found = len(chunk.split())  # bytes are split at the same six blanks
        return found


_CHUNKS = ChunkWords()


def chunk_ends(raw: bytes) -> list[int]:
    """Where the chunks of a text end, its own end last; a text without bytes has none."""
    ends = []
    for start in range(0, len(raw), BLOCK):
        first = max(start - 15, 0)  # the bytes before a block that its first hashes look back on
        hashes = _MIX[np.frombuffer(raw, np.uint8, min(start + BLOCK, len(raw)) - first, first)]
        for k in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes, each byte weighed by its distance
            hashes[k:] += hashes[:-k] << np.uint32(k)
        found = np.flatnonzero(hashes >> np.uint32(32 - CHUNK_BITS) == 0) + first + 1
        ends.extend(found[found > start].tolist())
    if raw and (not ends or ends[-1] < len(raw)):
        ends.append(len(raw))
    return ends


class Units:
    """The units of a text: each word with the blanks before it, and blanks at the end as one more."""

    def __init__(self, raw: bytes):
        self.raw, self.starts, self.begun = raw, [], []  # where each chunk starts, and words begun before its end
        counts, words, start = in_use(_CHUNKS), 0, 0
        for end in chunk_ends(raw):
            words += counts[raw[start:end]] - self._goes_on(start)
            self.starts.append(start)
            self.begun.append(words)
            start = end
        self.n = words + (bool(raw) and BLANK.match(raw, len(raw) - 1) is not None)

    def _goes_on(self, at: int) -> bool:
        """Whether a word reaches over this place."""
        return 0 < at < len(self.raw) and not BLANK.match(self.raw, at) and not BLANK.match(self.raw, at - 1)

    def end(self, k: int) -> int:
        """Where the first k units end, in bytes."""
        if k in (0, self.n):
            return len(self.raw) if k else 0
        chunk = int(np.searchsorted(self.begun, k))
        start = self.starts[chunk]
        earlier = (self.begun[chunk - 1] if chunk else 0) - self._goes_on(start)
        word = next(islice(WORD.finditer(self.raw, start), k - earlier - 1, None))
        return word.end()


def rearrange(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """doc_id, n_units, form, prefix_chars, middle_chars and the rearranged text of each document.

    documents: ``doc_id`` and ``text``; other columns are ignored.  ``percent`` of the documents are rearranged,
    of these ``suffix_first`` percent as suffix, prefix, middle (``spm``), the others as prefix, suffix, middle
    (``psm``).  Cuts and forms come from a checksum of seed and doc_id, so a document is cut alike in every run
    and repeated rows come out alike.  Empty and missing texts and those that hold a marker stay ``plain``, as
    the empty or the same text, with lengths missing.  Nothing is shuffled.
    """
    def one(doc_id: int | None, text: str) -> tuple:
        raw = text.encode("utf-8")
        units = Units(raw)
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, chosen, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        if not text or chosen % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
            return units.n, "plain", None, None, text
        left, right = (units.end(k) for k in sorted((first % (units.n + 1), second % (units.n + 1))))
        prefix, middle, suffix = (part.decode("utf-8") for part in (raw[:left], raw[left:right], raw[right:]))
        if order % 100 < suffix_first:
            form, out = "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
        else:
            form, out = "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]
        return units.n, form, len(prefix), len(middle), "".join(out)

    def run(batch: pa.RecordBatch) -> dict:
        ids = batch.column("doc_id")
        columns = zip(*map(one, ids.to_pylist(), texts(batch)))
        return {"doc_id": ids, **dict(zip(("n_units", "form", "prefix_chars", "middle_chars", "text"), map(list, columns)))}

    return map_batches(documents.select(F.col("doc_id").cast("bigint"), "text"), run,
                       "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, text string")


def restored(text: Column, form: Column) -> Column:
    """The original text from a rearranged one: its parts stand behind markers that no part holds."""
    def part(marker: str, after: str) -> Column:
        return F.substring_index(F.substring_index(text, marker, -1), after, 1)

    middle = F.substring_index(text, MIDDLE, -1)
    return (F.when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
            .when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE))).otherwise(text))
