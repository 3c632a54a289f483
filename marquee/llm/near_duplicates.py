"""Documents whose sets of five-word shingles are alike, by MinHash signatures in bands.

Equal texts are one node.  Each tree has a signature of its own, and nodes that share its prefix, of one
length for all trees, are candidates.  Candidates that hang together form a group; inside a group all pairs
are compared exactly, a block of nodes against a block at a time, and only counts and a spanning forest
leave a comparison.  So a group of near copies of any size costs no more rows than it has nodes and blocks.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import Presence, map_batches, saved, shingles, texts
from marquee.llm.components import connected_components

TREES, LONGEST_PREFIX = 24, 8
#: Most shingles and nodes in a block.
BLOCK_SHINGLES, BLOCK_NODES = 1_000_000, 1000


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The length of the prefix that is compared in each tree: the longest one with which a pair of the given similarity
    meets in at least one tree with the wanted probability."""
    return next((n for n in range(LONGEST_PREFIX, 1, -1) if 1 - (1 - similarity**n) ** trees >= recall), 1)


@cache
def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.random.default_rng(7)
    return own.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1), own.integers(0, 2**32, n, dtype=np.uint32)


def prefixes(documents: list[np.ndarray], length: int) -> np.ndarray:
    """A hash of each document's prefix in each tree: documents x trees.  No document may be empty."""
    hashes = (np.concatenate(documents) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, documents)])[:-1]
    out = np.zeros((len(documents), TREES), np.uint64)
    factors, offsets = _multipliers(TREES * length)
    for k, (a, b) in enumerate(zip(factors, offsets)):
        tree = out[:, k // length]
        tree ^= np.minimum.reduceat(hashes * a + b, starts)
        tree *= np.uint64(0x9FB21C651E98DF25)
        tree ^= tree >> np.uint64(29)
    return out


def _signatures(batch: pa.RecordBatch, length: int) -> dict:
    found = [shingles(text) for text in texts(batch)]
    out: list[np.ndarray | None] = [None] * len(found)
    held: list[int] = []
    size = 0
    for k, own in enumerate(found):
        if len(own):
            held.append(k)
            size += len(own)
        if held and (size >= 50_000 or k + 1 == len(found)):  # what fits a processor's cache
            for at, row in zip(held, prefixes([found[j] for j in held], length).view(np.int64)):
                out[at] = row
            held, size = [], 0
    return {"doc_id": batch.column("doc_id"), "node": batch.column("node"), "n": [len(own) for own in found], "prefixes": out}


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each pair of sets shares."""
    owner = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)))  # in full precision, since a pair exactly at the threshold is linked
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(64, 8_000_000 // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [first, first + width]))
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), np.float32)
        table[owner[own], column[own] - first] = 1
        total += table @ table.T
    return total


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """For each node of a pair of blocks: its links there, and the smallest node that they lead to."""
    nodes, mine = group["node"].to_pylist(), group["mine"].to_numpy()
    sets = [np.frombuffer(own, np.uint64) for own in group["shingles"].to_pylist()]
    sizes = np.array([len(own) for own in sets], np.float64)
    shared = _overlaps(sets)
    linked = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6
    np.fill_diagonal(linked, False)
    if group["first"][0].as_py() != group["second"][0].as_py():
        linked &= mine[:, None] != mine  # pairs inside a block are compared where it meets itself
    order = sorted(range(len(nodes)), key=nodes.__getitem__)
    leads = list(range(len(nodes)))
    seen = np.zeros(len(nodes), bool)
    for start in order:
        if seen[start]:
            continue
        seen[start], todo = True, [start]
        while todo:
            at = todo.pop()
            leads[at] = start
            fresh = np.flatnonzero(linked[at] & ~seen)
            seen[fresh] = True
            todo.extend(fresh.tolist())
    return pa.table({"node": pa.array(nodes, pa.binary()), "links": linked.sum(axis=1).astype(np.int64),
                     "leads": pa.array([nodes[k] for k in leads], pa.binary())})


def find_near_duplicates(documents: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """doc_id, node, class_id, class_node, n_links, n_copies: one row per row of the input.

    documents: ``doc_id`` and ``text``; other columns are ignored.  Two texts are linked if the Jaccard
    similarity of their sets of five-word shingles reaches ``similarity``; ``n_links`` counts the different texts
    linked to a document's text, ``n_copies`` the other rows with the same text.  Linked texts share a class,
    named by its smallest doc_id.  ``recall`` is the least probability with which a pair at the threshold is found;
    what is found is compared exactly.  Case and white space don't count.  A text of fewer than five words
    is one shingle.  Empty and missing texts are copies of each other and linked to nothing else.  ``node``
    is the MD5 digest of the text and tells rows apart that repeat or lack a doc_id; ``class_node`` is the smallest
    one of the class.
    """
    length = prefix_length(similarity, recall)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.unhex(F.md5(text)).alias("node"))
    signatures = saved(map_batches(rows, lambda batch: _signatures(batch, length),
                                   "doc_id bigint, node binary, n int, prefixes array<bigint>"), "signatures")
    nodes = saved(signatures.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"),
                                                 F.any_value("n").alias("n"), F.any_value("prefixes").alias("prefixes")), "nodes")

    held = nodes.where("n > 0").select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    first = held.groupBy("tree", "prefix").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = held.join(first, ["tree", "prefix"]).where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = saved(connected_components(candidates).join(nodes.select("node", "doc_id", "n"), "node"), "candidate-groups")

    links = saved(_verified(rows, groups, similarity), "links")
    counted = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = connected_components(links.where("links > 0").select(F.col("node").alias("a"), F.col("leads").alias("b")))
    known = (nodes.select("node", "doc_id", "rows").join(counted, "node", "left").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = known.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    known = known.join(names, "component").select("node", "class_id", F.col("component").alias("class_node"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                  (F.col("rows") - 1).alias("n_copies"))
    return signatures.select("doc_id", "node").join(known, "node").select(
        "doc_id", "node", "class_id", "class_node", "n_links", "n_copies")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, all columns, without those that repeat another's text or nearly so.

    Of each class the row with the smallest doc_id stays, a missing one only if there is no other.
    """
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    found = find_near_duplicates(documents).withColumn("number", number)
    first = found.groupBy("class_node").agg(F.min(F.struct("number", "node")).alias("first")).select(
        F.col("first.number").alias(" number"), F.col("first.node").alias(" node"))
    marked = documents.withColumns({" number": number, " node": F.unhex(F.md5(F.coalesce("text", F.lit(""))))})
    return (marked.join(first, [" number", " node"], "left_semi").dropDuplicates([" number", " node"])
            .drop(" number", " node"))


def _verified(rows: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Exact links inside each group: (node, links, leads) for each node and pair of blocks that it is in."""
    missing = -(2**63)
    wanted = rows.sparkSession.sparkContext.broadcast(Presence(groups.select(F.coalesce("doc_id", F.lit(missing)))))

    def sets(batch: pa.RecordBatch) -> dict | None:
        ids = batch.column("doc_id").fill_null(missing).to_numpy(zero_copy_only=False).view(np.uint64)
        batch = batch.filter(pa.array(wanted.value.find(ids)))
        return {"node": batch.column("node"), "shingles": [np.unique(shingles(text)).tobytes() for text in texts(batch)]}

    found = map_batches(rows, sets, "node binary, shingles binary")
    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_NODES)).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "component").select("node", "component", "blocks",
                                                   F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("mine"))
    pairs = (found.join(dealt, "node").dropDuplicates(["node"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("mine", "other").alias("first"), F.greatest("mine", "other").alias("second"),
                     "mine", "node", "shingles"))
    return pairs.groupBy("component", "first", "second").applyInArrow(
        lambda group: _compare(group, similarity), "node binary, links bigint, leads binary")
