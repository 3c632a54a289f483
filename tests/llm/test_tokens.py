"""Token files, packing and the encoder against the tokenizer itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import OpenWindows, pack, pack_documents
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.tokens import Encoder, tokenizer_path

ODD = ["", " ", "a  b", " a ", "a\n b\n\n c", "it's we'll 'd 's", "naïve Ärger é é", "ΑΣ Σ İI", "<|endoftext|> a<|endoftext|>",
       "12 345 6", "😀 x😀", "　a 　b\t", "x" * 5000, "-- ... !?", "a ́b", "word " * 3000]


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return tokenizer_path(request.param), Tokenizer.from_file(tokenizer_path(request.param))


def test_encoder_equals_the_tokenizer(tokenizer):
    path, own = tokenizer
    for text in ODD:
        assert np.frombuffer(Encoder(path).encode(text), "<u4").tolist() == plain_ids(own, text), text


def test_encoder_equals_the_tokenizer_on_runs_of_white_space(tokenizer):
    path, own = tokenizer
    rng, encoder = random.Random(4), Encoder(path)
    pieces = [" ", " ", " ", "\u00a0", "\u00a0", "\n", "\t", "\r", "\u2003", "\u3000", "a", "word", "7", ".", "é", "'s"]
    for text in ["a \u00a0 \u00a0 b", *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(5000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(own, text), text


def test_token_files_round_trip(spark, rows, scratch_dir, tokenizer):
    path, own = tokenizer
    texts = {5 * k - 7: text for k, text in enumerate([*ODD, None])}
    manifest = write_token_files(rows(*texts.items()), scratch_dir, path, end_id=0)
    found = sorted(read_token_files(spark, manifest).collect(), key=lambda row: row["doc_id"])
    start = 0
    for row, (doc_id, text) in zip(found, sorted(texts.items()), strict=True):
        ids = [*plain_ids(own, text), 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert zlib.crc32(row["token_ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_odd_tables(spark, rows, scratch_dir, tokenizer):
    none = write_token_files(rows().where("false"), f"{scratch_dir}/none", tokenizer[0])
    assert read_token_files(spark, none).count() == 0
    found = read_token_files(spark, write_token_files(rows((1, "a"), (1, "b"), (None, "c")), f"{scratch_dir}/b", tokenizer[0]))
    assert [row["doc_id"] for row in found.orderBy("start").collect()] == [None, 1, 1]


def test_tightest_window():
    rng, tree, rooms = random.Random(1), OpenWindows(100), {}
    for k in range(2000):
        if rng.random() < 0.6:
            rooms[k] = rng.randint(1, 99)
            tree.add(k, rooms[k])
        else:
            length = rng.randint(1, 99)
            found = tree.take_tightest(length)
            fitting = [room for room in rooms.values() if room >= length]
            assert (found is None) == (not fitting)
            if found:
                assert rooms.pop(found[0]) == found[1] == min(fitting)


@pytest.mark.parametrize("lengths", [[], [1], [10], [11], [30, 5, 5], [7] * 9, [random.Random(3).randint(1, 45) for _ in range(500)]])
def test_pack_places_every_id_once(lengths):
    pieces, filled = pack(lengths, 10), {}
    covered = sorted((d, s + k) for d, s, n, _, _ in pieces for k in range(n))
    assert covered == [(d, k) for d, n in enumerate(lengths) for k in range(n)]
    for _, _, n, window, offset in sorted(pieces, key=lambda piece: piece[3:]):
        assert offset == filled.get(window, 0)
        filled[window] = offset + n
    assert all(size <= 10 for size in filled.values())
    assert len(filled) == -(-sum(lengths) // 10)


def test_packed_documents(rows, tokenizer):
    path, own = tokenizer
    texts = dict(enumerate([*ODD, None]))
    found = pack_documents(rows(*texts.items()), path, window=64).orderBy("doc_id", "start").collect()
    for doc_id, text in texts.items():
        pieces = [row for row in found if row["doc_id"] == doc_id]
        assert np.frombuffer(b"".join(row["token_ids"] for row in pieces), "<u4").tolist() == [*plain_ids(own, text), 1]
        assert all(len(row["token_ids"]) == 4 * row["length"] for row in pieces)
    assert len({(row["sequence_id"], row["offset"]) for row in found}) == len(found)
    assert pack_documents(rows().where("false"), path).count() == 0
