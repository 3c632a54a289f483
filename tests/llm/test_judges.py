"""Quality rules, toxicity and fluency on small corpora that the test makes up."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import language_model, quality_rules, toxicity
from marquee.llm.boosted_trees import fit

WORDS = "the of river stone and window paper green to light a morning quiet in road house with summer bread".split()


def prose(rng, n=80, more=()):
    return " ".join(rng.choice([*WORDS, *more]) for _ in range(n)).capitalize() + "."


def labels(spark, column, pairs):
    return spark.createDataFrame(list(pairs), f"doc_id bigint, {column} int")


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (np.sin(7 * x[:, 0]) + x[:, 1] > 0.8).astype(float)
    trees = fit(x[:2000], y[:2000], np.array([0, 1, 0]))
    assert ((trees.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    line = np.repeat(x[:200], 50, axis=0)
    line[:, 1] = np.tile(np.linspace(0, 1, 50), 200)
    assert (np.diff(trees.scores(line).reshape(200, 50), axis=1) >= -1e-12).all()
    assert fit(np.zeros((0, 3)), np.zeros(0), np.zeros(3)).scores(x[:2]).tolist() == [0.5, 0.5]


def test_counts_of_odd_texts():
    def plain(text):
        words = text.encode().split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times, hit = Counter(windows), set()
        for k, window in enumerate(windows):
            if times[window] > 1:
                hit |= {k, k + 1, k + 2}
        lines, seen, repeated = text.split("\n"), set(), 0
        for line in lines:
            if line.encode().split():
                repeated += line in seen
                seen.add(line)
        return [len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), repeated, len(hit)]

    rng = random.Random(2)
    for text in ["", " \n\n ", "a b c a b c a", "é é #  x", *("".join(rng.choices("ab \n#é", k=60)) for _ in range(300))]:
        assert quality_rules.statistics(text)[0] == plain(text), text


def test_quality(spark, rows):
    rng = random.Random(1)
    texts = {k: prose(rng) if k % 3 else "### $$$ %%% ".join(prose(rng, 8) for _ in range(12)) for k in range(300)}
    docs = rows(*texts.items(), (900, None), (901, ""), (902, "one two three"), (903, "a b c d " * 40))
    trees = quality_rules.train(docs, labels(spark, "quality", ((k, int(k % 3 > 0)) for k in range(0, 300, 2))))
    found = {row["doc_id"]: row for row in quality_rules.judge_documents(docs, trees).collect()}
    assert len(found) == 304
    assert all(found[k]["kept"] == (k % 3 > 0) for k in range(1, 300, 2))
    assert all(found[k]["base_failed"] and not found[k]["kept"] for k in (900, 901, 902, 903))
    untaught = quality_rules.train(docs, labels(spark, "quality", []))
    assert quality_rules.judge_documents(docs, untaught).count() == 304


def test_nearest_examples_equal_brute_force():
    rng = random.Random(3)
    idf = np.array([rng.uniform(1, 5) for _ in range(30)])
    vectors = [dict(Counter(rng.choices(range(30), k=rng.randint(0, 6)))) for _ in range(900)]
    index = toxicity.Index.build([str(k) for k in range(30)], idf, vectors, np.array([k % 2 for k in range(900)], float), np.arange(900))

    def dense(vector):
        out = np.zeros(30)
        if vector:
            own, weights = toxicity.unit(vector, idf)
            out[own] = weights
        return out

    every = np.array([dense(v) for v in vectors])
    for _ in range(100):
        query = dict(Counter(rng.choices(range(30), k=rng.randint(1, 8))))
        expected = np.sort(every @ dense(query))[::-1][:15]
        assert np.allclose(index.nearest(query, 15)[1], expected[expected > 0])


def test_votes_become_chances():
    rng = np.random.default_rng(5)
    chances = rng.uniform(0.02, 0.98, 20_000)
    toxic = (rng.random(20_000) < chances).astype(float)
    odds = toxicity.log_odds(chances)
    shift, factor = toxicity.calibrate(1 / (1 + np.exp(-(odds + 1) / 2)), toxic)  # votes that are too timid and too high
    assert abs(shift + 1) < 0.1 and abs(factor - 2) < 0.1
    assert toxicity.calibrate(np.zeros(0), np.zeros(0)) == (0, 1)
    alone = toxicity.calibrate(np.full(3, 0.9), np.ones(3))
    assert 0 <= alone[0] < 1 and 1 <= alone[1] < 2


def test_toxicity(spark, rows):
    rng = random.Random(1)
    bad = ["rotter", "scoundrel", "blighter"]  # stand-ins for abuse
    texts = {k: prose(rng, more=bad if k % 5 == 0 else ()) for k in range(400)}
    docs = rows(*texts.items(), (900, None), (901, ""))
    index = toxicity.train(docs, labels(spark, "toxic", ((k, int(k % 5 == 0)) for k in range(400) if k % 3)))
    found = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(docs, index).collect()}
    assert len(found) == 402 and found[900] == found[901] < 0.5
    assert all((found[k] >= 0.5) == (k % 5 == 0) for k in range(0, 400, 3))
    assert {row["doc_id"] for row in toxicity.drop_toxic(docs, index).collect()} == {900, 901} | {k for k in range(400) if k % 5}
    untaught = toxicity.train(docs, labels(spark, "toxic", []))
    assert {row["score"] for row in toxicity.score_toxicity(docs, untaught).collect()} == {0.5}


def plain_model(texts):
    """Interpolated modified Kneser-Ney probabilities of word pairs, worked out with dictionaries."""
    pairs = Counter(pair for text in texts for words in [["", *text.lower().split(), ""]] for pair in zip(words, words[1:]))

    def discounts(counts):
        t = Counter(counts.values())
        y = t[1] / (t[1] + 2 * t[2]) if t[1] and t[2] else 0.5
        return [0] + [min(max(k - (k + 1) * y * t[k + 1] / t[k], 0.05), k - 0.05) if t[k] else 0.5 * k for k in (1, 2, 3)]

    before, totals = Counter(second for _, second in pairs), Counter()
    for (first, _), n in pairs.items():
        totals[first] += n
    d, e = discounts(pairs), discounts(before)
    unknown = sum(e[min(n, 3)] for n in before.values()) / before.total() / (len(before) + 1)
    kept = {pair: n - d[min(n, 3)] for pair, n in pairs.items() if n >= 2}
    held = Counter()
    for (first, _), n in kept.items():
        held[first] += n

    def p(first, second):
        n = before[second]
        shorter = (n - e[min(n, 3)]) / before.total() + unknown if n else unknown
        if first not in totals:
            return shorter
        return kept.get((first, second), 0) / totals[first] + (1 - held[first] / totals[first]) * shorter

    assert sum(p("the", word) for word in [*before, "a word never seen"]) == pytest.approx(1)
    return p


@pytest.mark.parametrize("frequent", [10, 1_000_000])
def test_perplexity_equals_plain_model(spark, rows, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)  # few of them: most values are joined
    rng = random.Random(6)
    texts = [prose(rng, 30) for _ in range(60)] + ["Ärger é 12!", "zzz the of", "the"]
    docs = rows(*enumerate(texts), (900, None), (901, ""), (None, "the river"))
    p = plain_model([text for k, text in enumerate(texts[:50]) if zlib.crc32(str(k).encode()) % 5])
    trusted = labels(spark, "x", [(k, 1) for k in range(50)] + [(None, 1), (5000, 1)])
    found = {row["doc_id"]: row for row in language_model.judge_fluency(docs, trusted).collect()}
    assert len(found) == 66 and not found[900]["kept"] and found[901]["perplexity"] is None
    for k, text in enumerate(texts):
        words = ["", *text.lower().split(), ""]
        total = sum(math.log(p(*pair)) for pair in zip(words, words[1:]))
        assert found[k]["perplexity"] == pytest.approx(math.exp(-total / (len(words) - 1)), rel=1e-4)
    assert found[0]["kept"] and not found[60]["kept"]
    none = language_model.judge_fluency(docs, labels(spark, "x", []))
    assert {row["kept"] for row in none.collect()} == {False}


def test_word_salad_is_not_fluent(spark, rows):
    rng = random.Random(8)
    who, does, what = ["the cat", "my old friend", "a small boat"], ["sees", "looks for", "leaves"], ["the quiet house", "a green river", "some bread"]
    texts = [" ".join(f"{rng.choice(who)} {rng.choice(does)} {rng.choice(what)} ." for _ in range(12)) for _ in range(300)]
    salad = [" ".join(rng.sample(words, len(words))) for words in map(str.split, texts)]
    found = language_model.judge_fluency(rows(*enumerate(texts + salad)), labels(spark, "x", ((k, 1) for k in range(200)))).collect()
    kept = {row["doc_id"] for row in found if row["kept"]}
    assert len([k for k in range(300) if k in kept]) > 290 and len([k for k in range(300, 600) if k in kept]) < 10


def test_rare_pairs_are_moved_once_and_not_stored(spark, capsys):
    rng = random.Random(9)
    blocks = [Counter((rng.randrange(40), rng.randrange(40)) for _ in range(500)) for _ in range(3)]
    counts = spark.createDataFrame([(*pair, n) for block in blocks for pair, n in block.items()], language_model.PAIRS)
    summed = language_model.sum_pairs(counts, 3)
    summed.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    found, whole = summed.collect(), sum(blocks, Counter())
    assert {(row["first"], row["second"]): row["n"] for row in found if row["first"] is not None} == {pair: n for pair, n in whole.items() if n >= 3}
    rare = Counter()
    for row in found:
        if row["first"] is None:
            rare[row["second"], row["n"]] += row["pairs"]
    assert rare == Counter((second, n) for (_, second), n in whole.items() if n < 3)
    assert len(found) < 0.9 * len(whole)


def test_rare_places_are_packed_and_in_proportion(spark, monkeypatch):
    rng = np.random.default_rng(3)
    codes, rows = rng.integers(0, 2**64, 200_000, np.uint64), np.sort(rng.integers(0, 2000, 200_000)).astype(np.uint32)
    found, size = [], 0
    for part in language_model.dealt(codes, rows, 40):
        own = np.cumsum(language_model._from_planes(part["codes"], np.uint64), dtype=np.uint64)
        assert (own >> np.uint64(32)).min() * 40 >> 32 == (own >> np.uint64(32)).max() * 40 >> 32 == part["part"]
        found += zip(own.tolist(), language_model._from_planes(part["others"], np.uint32).tolist())
        size += sum(len(zlib.compress(part[name], 1)) for name in ("codes", "others"))
    assert sorted(found) == sorted(zip(codes.tolist(), rows.tolist())) and size < 8.5 * len(codes)
    # a corpus of ten times the size has more rare values, but the same ones are frequent
    monkeypatch.setattr(language_model, "FREQUENT", 100)
    small = [500] * 5 + [3] * 90
    for counts in (small, [10 * n for n in small] + [2] * 1000):
        values = spark.createDataFrame(list(enumerate(counts)), "code bigint, n bigint")
        assert values.where(f"n >= {language_model.least_frequent(values)}").count() == 5
