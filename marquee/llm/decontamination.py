"""Benchmark items inside documents, also with their numbers, names or units exchanged.

Words are brought to a template: numbers, names and the units after numbers become placeholders of their kind.
Windows of template words are joined by hash; what stood in the placeholders must then agree, so that one name
of the item always became the same name in that stretch of the document.  Numbers and units may part: two equal
ones in an item need not mean the same.  Windows with hardly a plain word keep their values, so a list of names
or figures is only found as it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import Presence, in_use, map_batches, saved, texts, window_hashes

WINDOW = 5
CACHED = 500_000

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th)?")
UNITS = frozenset("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
                  "kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds "
                  "ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute "
                  "minutes h hour hours day days week weeks month months year years mph kmh dollar dollars euro euros "
                  "cent cents percent usd eur gbp".split())
PLAIN, NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = range(4)
SLOT_CODES = np.array([0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
TRIM = "\"'()[]{}.,;:!?*#$%&|<>_-“”‘’«»…"


CAPITAL, ENDS = np.uint64(4), np.uint64(8)


class _Codes(dict):
    """A hash of each word, remembered by its spelling; the last four bits hold its kind, whether it has a
    capital and whether it ends a sentence.  Marks without letters or digits have no hash."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(TRIM)
        low = bare.casefold()
        kind = NUMBER_SLOT if NUMBER.fullmatch(bare) else UNIT_SLOT if low in UNITS else PLAIN
        found = ((xxhash.xxh64_intdigest(low) | 16) & ~15 if low else 0) | kind
        found |= 4 * (bare.istitle() and len(bare) > 1) | 8 * (word[-1] in ".!?:")
        if len(self) >= CACHED:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found


_CODES = _Codes()


def template(text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What stands between blanks, and of the words among it their places, template codes, kinds and own codes.

    A capital after a word that ends no sentence marks a name.  A unit is one only after a number.
    """
    parts = text.split()
    packed = np.fromiter(map(in_use(_CODES).__getitem__, parts), np.uint64, len(parts))
    kinds, codes = (packed & np.uint64(3)).astype(np.int8), packed & ~np.uint64(15)
    inside = np.zeros(len(parts), bool)
    inside[1:] = packed[:-1] & ENDS == 0
    kinds[inside & (packed & CAPITAL > 0) & (kinds == PLAIN)] = NAME_SLOT
    places = np.flatnonzero(codes)
    codes, kinds = codes[places], kinds[places]
    loose = kinds == UNIT_SLOT
    loose[1:] &= kinds[:-1] != NUMBER_SLOT
    kinds[loose] = PLAIN
    return parts, places, np.where(kinds > 0, SLOT_CODES[kinds], codes), kinds, codes


def _laid_out(codes: np.ndarray, size: int) -> np.ndarray:
    """A row of codes per window."""
    return np.lib.stride_tricks.sliding_window_view(codes, size)


def template_hashes(codes: np.ndarray, kinds: np.ndarray, own: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each window's template, or of its words themselves if fewer than two of them are plain, and which these are."""
    few = _laid_out(kinds == PLAIN, size).sum(axis=1) < min(2, size - 1)
    found = window_hashes(codes, size)
    return np.where(few, window_hashes(own, size), found) if few.any() else found, few


def _item_windows(batch: pa.RecordBatch) -> dict:
    """A row per different window of each item: its hash, first place, and the values of its placeholders."""
    out = {"item_id": [], "hash": [], "at": [], "item_slots": []}
    for own, text in zip(batch.column("item_id").to_pylist(), texts(batch)):
        parts, places, codes, kinds, plain = template(text)
        if not len(codes):
            continue
        found, as_it_is = template_hashes(codes, kinds, plain, min(WINDOW, len(codes)))
        for k in np.sort(np.unique(found, return_index=True)[1]).tolist():
            span = slice(k, k + WINDOW)
            for column, value in zip(out.values(), (own, int(found[k].view(np.int64)), k, [] if as_it_is[k] else
                                                    [parts[p].strip(TRIM) for p in places[span][kinds[span] > 0]])):
                column.append(value)
    return out


def _document_windows(batch: pa.RecordBatch, wanted: Presence, sizes: list[int]) -> dict:
    """A row per different window that may be wanted: all its places, and the values of its placeholders at each.

    The first word of an item has its capital for that reason alone, but looks like a name after a heading, a bullet or
    a number.  So a window that begins with a name is also tried with that word as it is.
    """
    out = {"doc_id": [], "hash": [], "places": [], "slots": []}
    for own, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
        parts, places, codes, kinds, plain = template(text)
        held: dict[int, list] = {}
        for size in sizes:
            if size > len(codes):
                continue
            found, as_it_is = template_hashes(codes, kinds, plain, size)
            for k in np.flatnonzero(wanted.find(found)).tolist():
                span = slice(k, k + size)
                held.setdefault(int(found[k].view(np.int64)), []).append(
                    (k, [] if as_it_is[k] else [parts[p].strip(TRIM) for p in places[span][kinds[span] > 0]]))
            names = np.flatnonzero(kinds[:len(found)] == NAME_SLOT)
            few = 1 + (_laid_out(kinds, size)[names, 1:] == PLAIN).sum(axis=1) < min(2, size - 1)
            laid = np.where(few[:, None], _laid_out(plain, size)[names], _laid_out(codes, size)[names])
            laid[:, 0] = plain[names]
            found = window_hashes(laid.ravel(), size)[::size]
            for j in np.flatnonzero(wanted.find(found)).tolist():
                k = int(names[j])
                span = slice(k + 1, k + size)
                held.setdefault(int(found[j].view(np.int64)), []).append(
                    (k, [] if few[j] else [parts[p].strip(TRIM) for p in places[span][kinds[span] > 0]]))
        far = xxhash.xxh32_intdigest(text) << 31 if held else 0  # keeps texts that share an id apart
        for code, seen in held.items():
            out["doc_id"].append(own)
            out["hash"].append(code)
            out["places"].append([far + k for k, _ in seen])
            out["slots"].append([values for _, values in seen])
    return out


def _is_name(value: str) -> bool:
    return not NUMBER.fullmatch(value) and value.casefold() not in UNITS


def _best_stretch(windows: list[dict]) -> tuple[int, int]:
    """The most windows of an item that a document holds with consistent names, and how many values changed.

    Every place where the item may begin is tried.  Each window counts where it stands nearest to its place in
    the item, if that is no further than the item is long.  The nearest windows come first; one that gives a name
    of the item a second name does not count.
    """
    held: dict[int, tuple[int, list, list]] = {}
    for own in windows:
        held.setdefault(own["hash"], (own["at"], own["item_slots"], []))[2].extend(zip(own["places"], own["slots"]))
    for _, _, seen in held.values():
        seen.sort()
    reach = WINDOW + max(at for at, _, _ in held.values())
    best = (0, 0)
    for start in {place - at for at, _, seen in held.values() for place, _ in seen}:
        nearest = []
        for at, item_slots, seen in held.values():
            k = bisect_left(seen, (start + at,))
            distance, values = min((abs(place - start - at), values) for place, values in seen[max(k - 1, 0):k + 1])
            if distance <= reach:
                nearest.append((distance, at, item_slots, values))
        nearest.sort(key=itemgetter(0, 1))
        became: dict[str, str] = {}
        changed, count = set(), 0
        for _, _, item_slots, values in nearest:
            pairs = list(zip(item_slots, values))
            if all(became.get(a, b) == b for a, b in pairs if _is_name(a)):
                became.update(pair for pair in pairs if _is_name(pair[0]))
                changed.update(pair for pair in pairs if pair[0] != pair[1])
                count += 1
        best = max(best, (count, -len(changed)))
    return best[0], -best[1]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, share, n_windows, changed.

    documents: ``doc_id`` and ``text``; benchmark: ``item_id`` and ``text``; other columns are ignored.  ``share``
    is the part of the item's different five-word windows that the document has, at least ``least_share``;
    an item of fewer words is one window.  ``changed`` counts values that were exchanged.  Only windows with a
    consistent exchange count together: no name of the item stands for two names there, whatever the same
    words say elsewhere in the document.  Empty or
    missing texts hold and match nothing; items of equal text are all reported; rows that repeat an id count
    as one text; documents without a doc_id are not searched.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id IS NOT NULL")
    item_windows = saved(map_batches(items, _item_windows, "item_id bigint, hash bigint, at int, item_slots array<string>")
                         .dropDuplicates(["item_id", "hash"]), "benchmark-windows")
    lengths = map_batches(items, lambda batch: {"n": [len(template(text)[2]) for text in texts(batch)]}, "n int")
    short = lengths.where(f"n BETWEEN 1 AND {WINDOW - 1}").distinct().collect()  # at most four
    shared = documents.sparkSession.sparkContext.broadcast(
        (Presence(item_windows.select("hash")), [WINDOW, *(row["n"] for row in short)]))

    found = saved(map_batches(
        documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL"),
        lambda batch: _document_windows(batch, *shared.value),
        "doc_id bigint, hash bigint, places array<bigint>, slots array<array<string>>"), "document-windows")
    totals = item_windows.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    # places and values only follow for pairs that share enough windows
    likely = (found.select("doc_id", "hash").join(item_windows.select("item_id", "hash"), "hash")
              .groupBy("doc_id", "item_id").agg(F.countDistinct("hash").alias("held"))
              .join(totals, "item_id").where(F.col("held") / F.col("n_windows") >= least_share).drop("held"))
    pairs = (likely.join(item_windows, "item_id").join(found, ["doc_id", "hash"])
             .groupBy("doc_id", "item_id", "n_windows")
             .agg(F.collect_list(F.struct("hash", "at", "item_slots", "places", "slots")).alias("windows")))

    def judged(batch: pa.RecordBatch) -> dict:
        best = [_best_stretch(windows) for windows in batch.column("windows").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "n_windows": batch.column("n_windows"),
                "held": [held for held, _ in best], "changed": [changed for _, changed in best]}

    return (map_batches(pairs, judged, "doc_id bigint, item_id bigint, n_windows bigint, held bigint, changed bigint")
            .withColumn("share", F.col("held") / F.col("n_windows")).where(F.col("share") >= least_share)
            .select("doc_id", "item_id", "share", "n_windows", "changed"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item."""
    held = find_benchmark_items(documents, benchmark).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti").select(documents.columns)
