"""Toxicity of documents by their nearest labelled examples.

Terms are words and the first four and five letters of words.  Those that labelled documents of one kind
hold markedly more often than the other kind form the vocabulary.  A document is compared with every example
by the exact cosine of their TF-IDF vectors over it; an inverted index with the largest weight of each term
in each block of examples tells which blocks can still hold one of the nearest.  How votes of neighbours turn
into a score is fitted on the examples themselves, each judged by the others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import in_use, map_batches, saved, texts

LETTERS = re.compile(r"[^\W\d_]+")
BLOCK = 64
#: Blocks compared before their nearest examples rule out others.
FIRST_BLOCKS = 8
#: Words whose terms a worker remembers.
CACHED = 500_000
#: Vectors whose score it remembers; copies and short texts often have the same.
CACHED_SCORES = 10_000


def terms(word: str) -> tuple[str, ...]:
    """The terms of what stands between two blanks."""
    found = []
    for own in LETTERS.findall(word.casefold()):
        found.append(own)
        if len(own) > 5:
            found += [own[:4] + "*", own[:5] + "*"]
    return tuple(found)


@dataclass
class Index:
    """Labelled examples as unit TF-IDF vectors: postings by term, then block of examples, with the largest weight of each such run.

    It holds as much as the vectors do, whatever the number of terms and blocks.
    """

    vocabulary: dict[str, int]
    idf: np.ndarray
    places: np.ndarray                             # the example of each posting
    weights: np.ndarray                            # and the term's weight in it
    runs: np.ndarray                               # where the runs of each term begin
    blocks: np.ndarray                             # the block of each run
    starts: np.ndarray                             # where its postings begin
    maxima: np.ndarray                             # and their largest weight
    toxic: np.ndarray
    doc_ids: np.ndarray
    share: float                                   # of toxic documents among all examples
    share_without: float                           # and among those without a term of the vocabulary
    calibration: tuple[float, float] = (0.0, 1.0)  # of the votes' log-odds: shift and factor

    @classmethod
    def build(cls, vocabulary: list[str], idf: np.ndarray, vectors: list[dict[int, int]], toxic: np.ndarray,
              doc_ids: np.ndarray) -> Index:
        without = np.array([not own for own in vectors], bool)
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        share_without = (toxic[without].sum() + share) / (without.sum() + 1)
        # neighbours in a block share their rarest term, which keeps block maxima tight
        order = sorted(np.flatnonzero(~without), key=lambda k: (max(vectors[k], key=lambda t: (idf[t], t)), k))
        units = [unit(vectors[k], idf) for k in order]
        found = np.concatenate([np.zeros(0, np.int64), *(own for own, _ in units)])
        weights = np.concatenate([np.zeros(0), *(own for _, own in units)])
        places = np.repeat(np.arange(len(order)), [len(own) for own, _ in units])
        by_term = np.argsort(found, kind="stable")
        found, places, weights = found[by_term], places[by_term], weights[by_term]
        _, starts = np.unique(found * (len(order) // BLOCK + 1) + places // BLOCK, return_index=True)
        maxima = np.maximum.reduceat(weights, starts) if len(starts) else weights
        return cls({term: k for k, term in enumerate(vocabulary)}, idf, places, weights,
                   np.searchsorted(found[starts], np.arange(len(vocabulary) + 1)), places[starts] // BLOCK, np.append(starts, len(found)), maxima,
                   toxic[order], doc_ids[order], float(share), float(share_without))

    def cosines(self, runs: np.ndarray, weights: np.ndarray, above: float) -> tuple[np.ndarray, np.ndarray]:
        """The examples in these runs whose cosine is higher than ``above``, and their cosines; weights: the vector's for each run."""
        postings, sizes = _ranges(self.starts[runs], self.starts[runs + 1])
        sums = np.bincount(self.places[postings], np.repeat(weights, sizes) * self.weights[postings])
        near = np.flatnonzero(sums > above)
        return near, sums[near]

    def nearest(self, vector: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0, and their cosines.

        The blocks with the highest bounds come first; the others are read only if their bound exceeds the
        k-th cosine found there.  Equally near examples are taken in the order in which they are read.
        """
        own, weights = unit(vector, self.idf)
        runs, sizes = _ranges(self.runs[own], self.runs[own + 1])
        weights, blocks = np.repeat(weights, sizes), self.blocks[runs]
        bounds = np.bincount(blocks, weights * self.maxima[runs])
        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        best, cosines = self.cosines(runs[first[blocks]], weights[first[blocks]], 0)
        least = np.partition(cosines, -k)[-k] + 1e-12 if len(best) >= k else 0
        others = (~first & (bounds > least))[blocks]
        if others.any():
            more, theirs = self.cosines(runs[others], weights[others], least)
            best, cosines = np.concatenate([best, more]), np.concatenate([cosines, theirs])
        if len(best) > k:
            least = np.partition(cosines, -k)[-k]
            nearer = np.flatnonzero(cosines > least)
            top = np.concatenate([nearer, np.flatnonzero(cosines == least)[:k - len(nearer)]])
            best, cosines = best[top], cosines[top]
        top = np.argsort(-cosines, kind="stable")
        return best[top], cosines[top]

    def votes(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic ones among the nearest examples, weighted by cosine.

        One more vote goes to the share in all examples, so few or distant neighbours give no certainty.
        """
        weights = cosines**2
        return float((weights @ self.toxic[best] + 0.1 * self.share) / (weights.sum() + 0.1))

    def score(self, vector: dict[int, int], k: int) -> tuple[float, list[int]]:
        """The chance that a document is toxic, from the votes of its nearest examples, and who they are."""
        if not vector:
            return self.share_without, []
        best, cosines = self.nearest(vector, k)
        shift, factor = self.calibration
        return 1 / (1 + math.exp(-shift - factor * log_odds(self.votes(best, cosines)))), self.doc_ids[best].tolist()

    def votes_of_others(self, doc_id: int, vector: dict[int, int], k: int) -> float:
        """What the votes for an example are without itself."""
        best, cosines = self.nearest(vector, k + 1)
        others = np.flatnonzero(self.doc_ids[best] != doc_id)[:k]
        return self.votes(best[others], cosines[others])


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges, one range after the other, and their sizes."""
    sizes = end - begin
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


def log_odds(share):
    return np.log(share / (1 - share))


def calibrate(shares: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Shift and factor of the log-odds under which shares of votes are chances, by logistic regression.

    Both are drawn to 0 and 1 with the weight of a few examples, so that few or one-sided ones change little.
    """
    inputs = np.column_stack([np.ones(len(shares)), log_odds(shares)])
    neutral = now = np.array([0.0, 1.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ now))
        slope = inputs.T @ (chance - toxic) + (now - neutral)
        step = np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2), slope)
        now = now - step / max(1.0, np.abs(step).max())
    return float(now[0]), float(max(now[1], 0.0))


def unit(vector: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A TF-IDF vector of length 1; the frequency counts by its logarithm."""
    own = np.fromiter(vector, np.int64, len(vector))
    weights = (1 + np.log(np.fromiter(vector.values(), float, len(vector)))) * idf[own]
    return own, weights / math.sqrt(weights @ weights)


class _Known(dict):
    """The vocabulary's terms in a word, remembered by word."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(self.vocabulary[term] for term in terms(word) if term in self.vocabulary)
        if len(self) >= CACHED:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found


def vectorise(text: str, known: _Known) -> dict[int, int]:
    counts: Counter = Counter()
    for found in filter(None, map(known.__getitem__, text.split())):
        counts.update(found)
    return counts


class _Scorer:
    """Scores texts against an index."""

    def __init__(self, index: Index, neighbours: int):
        self.known = _Known(index.vocabulary)
        self.by_vector = lru_cache(CACHED_SCORES)(lambda vector: index.score(dict(vector), neighbours))

    def __call__(self, text: str) -> tuple[float, list[int]]:
        return self.by_vector(tuple(sorted(vectorise(text, self.known).items())))


def _scorer(index: Index, neighbours: int) -> _Scorer:
    """The worker's scorer, kept with the index so that later tasks find the words it remembers."""
    if not hasattr(index, "scorer"):
        index.scorer = _Scorer(index, neighbours)
    in_use(index.scorer.known)
    return index.scorer


def train(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, least_documents: int = 5,
          least_chi2: float = 30.0, neighbours: int = 15) -> Index:
    """Build the index from labelled documents.

    labels: ``doc_id`` and ``toxic`` (0 or 1; missing: not used).  At most ``max_examples`` labels, taken by a
    hash of doc_id, are used.  This bounds the index, so it may be broadcast.  Every term that tells the two kinds
    apart counts: one in ``least_documents`` examples or more, with a chi-square of at least ``least_chi2``.
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = saved(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                     .select(F.col("doc_id").cast("bigint"), "text", F.col("toxic").cast("int")), "toxicity-examples")

    def present(batch: pa.RecordBatch) -> dict:
        kinds = (Counter(), Counter())
        for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
            kinds[toxic].update({term for word in set(text.split()) for term in terms(word)})
        every = list(kinds[0] | kinds[1])
        return {"term": every, "clean": [kinds[0][t] for t in every], "toxic": [kinds[1][t] for t in every]}

    sizes = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    clean, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    n = clean + toxic
    a, b = F.col("toxic"), F.col("clean")
    c, d = toxic - a, clean - b
    chi2 = n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * toxic * clean)
    found = (map_batches(examples, present, "term string, clean bigint, toxic bigint")
             .groupBy("term").agg(F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic"))
             .where((a + b >= least_documents) & (c + d > 0)).withColumn("chi2", chi2).where(F.col("chi2") >= least_chi2)
             .orderBy(F.desc("chi2"), "term").toPandas())
    vocabulary = found["term"].tolist()
    idf = np.log(1 + n / (found["clean"] + found["toxic"]).to_numpy(dtype=float))
    numbers = {term: k for k, term in enumerate(vocabulary)}

    def vectors(batch: pa.RecordBatch) -> dict:
        known = _Known(numbers)
        own = [vectorise(text, known) for text in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
                "terms": [list(v) for v in own], "times": [list(v.values()) for v in own]}

    known = saved(map_batches(examples, vectors, "doc_id bigint, toxic int, terms array<int>, times array<int>"), "toxicity-vectors")
    rows = known.orderBy("doc_id").toPandas()
    index = Index.build(vocabulary, idf, [dict(zip(t, c)) for t, c in zip(rows["terms"], rows["times"])],
                        rows["toxic"].to_numpy(dtype=float), rows["doc_id"].to_numpy(dtype=np.int64))
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def judged_by_others(batch: pa.RecordBatch) -> dict:
        found = zip(*(batch.column(name).to_pylist() for name in ("doc_id", "terms", "times")))
        return {"votes": [shared.value.votes_of_others(doc_id, dict(zip(own, times)), neighbours) for doc_id, own, times in found],
                "toxic": batch.column("toxic")}

    judged = map_batches(known.where("size(terms) > 0").repartition(64), judged_by_others, "votes double, toxic int").toPandas()
    index.calibration = calibrate(judged["votes"].to_numpy(), judged["toxic"].to_numpy(dtype=float))
    return index


def score_toxicity(documents: DataFrame, index: Index, neighbours: int = 15) -> DataFrame:
    """doc_id, score (0 to 1) and evidence, the nearest labelled documents, for each row of the input.

    documents: ``doc_id`` and ``text``; other columns are ignored.  Texts without a term of the vocabulary,
    empty and missing ones too, get the share of toxic ones among labelled documents without any.
    Without labelled documents every score is 0.5.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batch: pa.RecordBatch) -> dict:
        score = _scorer(shared.value, neighbours)
        found = [score(text) for text in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "score": [score for score, _ in found],
                "evidence": [nearest for _, nearest in found]}

    return map_batches(documents.select(F.col("doc_id").cast("bigint"), "text"), run,
                       "doc_id bigint, score double, evidence array<bigint>")


def drop_toxic(documents: DataFrame, index: Index, threshold: float = 0.8, neighbours: int = 15) -> DataFrame:
    """The documents, all columns, whose score is below the threshold; missing texts count as empty, repeated rows as any others.

    Scores are chances, so a document only goes if four of five like it are toxic: clean ones should stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        score = _scorer(shared.value, neighbours)
        for batch in batches:
            yield batch.filter(pa.array([score(text)[0] < threshold for text in texts(batch)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
