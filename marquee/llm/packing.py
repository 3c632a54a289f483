"""Packing of tokenised documents into training sequences of equal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import record_batch, texts
from marquee.llm.tokens import encoder

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "token_ids binary")

#: Ids packed together; a task holds this many at a time, 4 bytes each.
BLOCK_TOKENS = 8_000_000


class OpenWindows:
    """Open windows by the room they have left, in a segment tree over all possible rooms.

    A node holds the number of windows below it, so the tightest window with room for a piece, the
    leftmost filled leaf from its length on, is found in as many steps as the tree is high.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The window with the least room that holds the length, and its room."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def pack(lengths: list[int], window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, window, offset) of each piece, documents given by their lengths.

    Documents beyond a window are cut into full windows first.  Rests go, longest first, into the
    tightest open window.  Windows that stay emptiest are then given up: their pieces are cut to fill the
    gaps of the others, so that all windows but one are full or nearly so.
    """
    pieces, rests, n = [], [], 0
    for document, length in enumerate(lengths):
        full = length // window
        for k in range(full):
            pieces.append((document, k * window, window, n, 0))
            n += 1
        if length % window:
            rests.append((length % window, document, full * window))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    windows, tree = [], OpenWindows(window)
    for length, document, start in rests:
        at, room = tree.take_tightest(length) or (len(windows), window)
        if at == len(windows):
            windows.append([])
        windows[at].append((document, start, length))
        if room > length:
            tree.add(at, room - length)
    filled = sorted(((sum(piece[2] for piece in own), k) for k, own in enumerate(windows)), reverse=True)
    gaps = [[window - size, k] for size, k in filled if size < window]  # the fullest first
    first = 0
    while len(gaps) - first > 1 and sum(gap for gap, _ in gaps[first:-1]) >= window - gaps[-1][0]:
        _, given_up = gaps.pop()
        for document, start, length in windows[given_up]:
            while length:
                if not gaps[first][0]:
                    first += 1
                    continue
                taken = min(length, gaps[first][0])
                windows[gaps[first][1]].append((document, start, taken))
                gaps[first][0] -= taken
                start, length = start + taken, length - taken
        windows[given_up] = []
    for own in filter(None, windows):
        offset = 0
        for document, start, length in own:
            pieces.append((document, start, length, n, offset))
            offset += length
        n += 1
    return pieces


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the ids of every text, each with an end id, into sequences of at most ``window`` ids.

    documents: ``doc_id`` and ``text``; other columns are ignored.  Returns a row per piece: doc_id, start
    (ids of its document before it), length, doc_tokens, sequence_id, offset in the sequence, and
    token_ids as little-endian 32-bit integers.  An empty or missing text gives the end id alone; rows that
    repeat a doc_id are packed each on its own; a missing doc_id stays missing; no rows give no pieces.

    Every task packs the documents that it reads, a block at a time, so nothing is shuffled and memory
    stays the same for any input; each block leaves at most one window with a large gap.
    """
    from pyspark import TaskContext
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        base, ids, encoded, held = TaskContext.get().partitionId() << 36, [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal base
            pieces = pack([len(own) // 4 for own in encoded], window)
            for k in range(0, len(pieces), 5000):
                document, start, length, sequence, offset = map(list, zip(*pieces[k:k + 5000]))
                yield record_batch({
                    "doc_id": [ids[d] for d in document], "start": start, "length": length,
                    "doc_tokens": [len(encoded[d]) // 4 for d in document],
                    "sequence_id": [base + s for s in sequence], "offset": offset,
                    "token_ids": [encoded[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, length)],
                }, schema)
            base += max((piece[3] for piece in pieces), default=-1) + 1

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids.append(doc_id)
                encoded.append(encode.encode(text) + end)
                held += len(encoded[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield from packed()
                    ids, encoded, held = [], [], 0
        if ids:
            yield from packed()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)
