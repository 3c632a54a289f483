"""Near duplicates, benchmark items, page text and the whole pipeline on small rows."""

import random

import pytest

import corpus_pipeline
from marquee.llm.components import connected_components
from marquee.llm.decontamination import drop_contaminated, find_benchmark_items
from marquee.llm.html_text import extract_main_text, main_text
from marquee.llm.near_duplicates import find_near_duplicates, keep_one_of_each, prefix_length


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def classes(pairs, nodes):
    """Smallest node of each component, by repeated merging."""
    name = {node: node for node in nodes}
    for _ in nodes:
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components(spark):
    rng = random.Random(2)
    pairs = [(k, k + 1) for k in range(100, 140)] + [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(40)] + [(99, 99)]
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {row["node"]: row["component"] for row in found} == classes(pairs, {k for pair in pairs for k in pair})
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_equal_brute_force(rows, monkeypatch, block):
    monkeypatch.setattr("marquee.llm.near_duplicates.BLOCK_NODES", block)
    rng, texts = random.Random(8), ["", None, "  ", "one", "One", "two words", "two words"]
    for _ in range(12):
        words = prose(rng, rng.randint(6, 150)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 8)):
            own = words.copy()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    for more in (1, 3, 6, 25, 100):  # pairs exactly at the threshold
        words = prose(rng, 5 * more + 4).split()
        texts += [" ".join(words[:4 * more + 4]), " ".join(words)]

    def shingle(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingle(text) for text in texts]
    alike = lambda a, b: sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (texts[a] or "") == (texts[b] or "") or alike(a, b)]
    name = classes(pairs, range(len(texts)))
    found = {row["doc_id"]: row for row in find_near_duplicates(rows(*enumerate(texts))).collect()}
    assert {k: row["class_id"] for k, row in found.items()} == name
    for k, row in found.items():
        others = {texts[j] or "" for j in range(len(texts)) if alike(k, j)} - {texts[k] or ""}
        assert row["n_links"] == len(others)
        assert row["n_copies"] == sum((text or "") == (texts[k] or "") for text in texts) - 1
    docs = rows(*enumerate(texts), (0, texts[0]), (None, prose(rng, 30)))
    kept = keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted((row["doc_id"] for row in kept.collect()), key=str) == sorted([*set(name.values()), None], key=str)


def test_prefix_length():
    assert prefix_length(0.8, 0.9999) == 5
    assert prefix_length(0.8, 0.99999999) < 5
    assert prefix_length(0.99, 0.9999) == 8


def test_benchmark_items(spark, rows):
    items = spark.createDataFrame([
        (1, "A train leaves at 9 and drives 120 miles to see Anna while Anna waits 9 hours.", 0), (2, "Two words", 0), (3, None, 0),
        (4, "What is the colour of the sky on a cloudy day in spring?", 0)], "item_id bigint, text string, hash int")
    texts = {
        1: "Before. A train leaves at 7 and drives 80 km to see Maria while Maria waits 7 hours. After.",
        2: "A train leaves at 7 and drives 80 km to see Maria while Julia waits 3 hours.",
        3: "So: what is the colour of the sky on a cloudy day in spring? Grey", 4: "what is the colour of money",
        5: None, 6: "", 7: "then two words more"}
    found = {(row["doc_id"], row["item_id"]): row for row in find_benchmark_items(rows(*texts.items()), items).collect()}
    assert set(found) == {(1, 1), (3, 4), (7, 2)}
    assert found[1, 1]["changed"] == 4 and found[3, 4]["share"] == 1
    docs = rows(*texts.items(), (None, "x"))
    kept = drop_contaminated(docs, items)
    assert kept.schema == docs.schema and {row["doc_id"] for row in kept.collect()} == {2, 4, 5, 6, None}
    assert find_benchmark_items(docs, items.where("false")).count() == 0


def test_benchmark_item_after_a_similar_sentence(spark, rows):
    item = "A train leaves at 9 and drives 120 miles to see Anna while Anna waits 9 hours."
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    similar = "The night train leaves at 7 and drives 80 miles to see Maria."
    texts = {1: f"{similar} {item}", 2: f"{item} {similar}", 3: " ".join([similar] * 20 + [item]), 4: similar,
             5: item.replace("waits 9", "waits 3")}
    found = {row["doc_id"]: row for row in find_benchmark_items(rows(*texts.items(), (6, similar), (6, item)), items).collect()}
    assert set(found) == {1, 2, 3, 5, 6}
    assert all(row["share"] == 1 and row["changed"] == (doc_id == 5) for doc_id, row in found.items())


def test_equal_values_of_an_item_may_part(spark, rows):
    items = spark.createDataFrame([(1, "Tom buys 2 apples and 2 pears at the market for 12 in coins"), (2, "A board in the shop is 12 in long and 3 in wide"),
                                   (3, "Anna Ben Carl Dora Emil Fritz")], "item_id bigint, text string")
    texts = {1: "Tom buys 5 apples and 4 pears at the market for 12 in coins", 2: "A board in the shop is 12 cm long and 3 in wide",
             3: "Gina Hans Ina Jan Kurt Lea Max", 4: "Tom sells 2 apples and 2 pears near the harbour", 5: "So Anna Ben Carl Dora Emil Fritz"}
    found = find_benchmark_items(rows(*texts.items()), items).collect()
    assert {(row["doc_id"], row["item_id"], row["changed"]) for row in found} == {(1, 1, 2), (2, 2, 1), (5, 3, 0)}


def test_benchmark_items_against_every_stretch(spark, rows):
    """An item is found where a stretch of its length has its template and consistent names, and only with most of its windows."""
    rng = random.Random(9)
    plain, names, units = ["red", "box", "of", "goes", "in", "by", "has", "and"], ["Anna", "Ben", "Carl"], ["km", "kg"]

    def sentence(n):
        out = ["so"]
        while len(out) < n:
            out += rng.choice([[rng.choice(plain)], [rng.choice(names), "has"], [str(rng.randint(1, 3)), rng.choice(units), rng.choice(plain), "and"]])
        return out[:n]

    def kind(word):
        return "name" if word in names else "number" if word.isdigit() else "unit" if word in units else word

    items = {k: sentence(12) for k in range(25)}
    docs = {}
    for k in range(200):
        own = list(items[k % 25])
        swap = dict(zip(names, rng.sample(names, 3)))
        own = [swap.get(w, str(rng.randint(4, 9)) if w.isdigit() and rng.random() < 0.5 else w) for w in own]
        if k % 3 == 0:  # some names at random, some words replaced
            own = [rng.choice(names) if w in names else rng.choice(plain) if rng.random() < 0.3 else w for w in own]
        docs[k] = sentence(rng.randint(1, 9)) + own + sentence(rng.randint(1, 9))
    found = {(row["doc_id"], row["item_id"]) for row in find_benchmark_items(
        rows(*((k, " ".join(words)) for k, words in docs.items())),
        spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id bigint, text string")).collect()}
    held = 0
    for doc_id, words in docs.items():
        templates = {tuple(map(kind, words[k:k + 5])) for k in range(len(words) - 4)}
        for item_id, item in items.items():
            windows = {tuple(map(kind, item[k:k + 5])) for k in range(8)}
            stretches = [words[k:k + 12] for k in range(len(words) - 11) if list(map(kind, words[k:k + 12])) == list(map(kind, item))]
            whole = any(len({a for a, _ in pairs}) == len(pairs) for stretch in stretches
                        for pairs in [{(a, b) for a, b in zip(item, stretch) if a in names}])
            held += whole
            assert (doc_id, item_id) in found or not whole, (item, words)
            assert (doc_id, item_id) not in found or len(windows & templates) >= 0.8 * len(windows), (item, words)
    assert held > 100


def test_benchmark_item_whose_first_word_follows_no_full_stop(spark, rows):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name three colours")], "item_id bigint, text string")
    texts = {1: "Quiz\nWhat is the capital of France?", 2: "12) What is the capital of Spain?", 3: "- What is the capital of France? Paris",
             4: "and * Name three colours", 5: "What was the capital of France?"}
    found = find_benchmark_items(rows(*texts.items()), items).collect()
    assert {(row["doc_id"], row["item_id"], row["changed"]) for row in found} == {(1, 1, 0), (2, 1, 1), (3, 1, 0), (4, 2, 0)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="main">
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies, many, many of them.</p></div>
<article><h1>Title &amp; more</h1><p>First,   long <b>para</b>graph,<br>with a comma &eacute;.<p>Second one<ul><li>a<li>b</ul>
<div id=comments><p>A reader says, well, no</p></div></article><aside>Side</aside><form><p>Mail</p></form><footer>&copy; us"""


def test_page_text(spark):
    assert main_text(PAGE) == "Title & more\nFirst, long paragraph, with a comma é.\nSecond one\na\nb"
    pages = spark.createDataFrame([(1, "u", PAGE, 1), (2, None, None, 1), (3, "v", "", 1), (4, "w", "<p>a<p>b", 1), (5, "x", "<b>" * 3000, 1)],
                                  "page_id bigint, url string, html string, text int")
    found = {row["page_id"]: (row["text"], row["n_chars"]) for row in extract_main_text(pages).collect()}
    assert found[2] == found[3] == found[5] == ("", 0) and found[4] == ("a\nb", 3)


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).where("offset + length > 2048").count() == 0
