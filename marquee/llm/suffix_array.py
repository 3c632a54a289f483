"""Suffix arrays by induced sorting, a bucket of suffixes at a time instead of one suffix at a time."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of a byte array in sorted order, a shorter suffix before a longer one.

    With a depth, suffixes are sorted by at least so many of their first bytes.

    A suffix is smaller or larger than the one after it.  Those that are smaller while the one before them
    isn't, the leftmost smaller ones, are sorted first; the order of all others follows from theirs in two
    passes over the buckets of first bytes.
    """
    s = np.concatenate((text.astype(np.int16) + 1, np.zeros(1, np.int16)))  # ends in a byte below all others
    n = len(s)
    step = np.sign(np.diff(s))
    following = np.where(step != 0, np.arange(n - 1), n)
    following = np.minimum.accumulate(following[::-1])[::-1]
    smaller = np.concatenate((step[following] > 0, [True])) if n > 1 else np.ones(1, bool)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = leftmost[np.argsort(s[leftmost], kind="stable")]
    if len(leftmost) > 1:
        found = _induce(s, smaller, order)
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        order = _sort_by_names(s, leftmost, found[is_leftmost[found]], depth)
    return _induce(s, smaller, order)[1:]


def _sort_by_names(s: np.ndarray, leftmost: np.ndarray, by_substring: np.ndarray, depth: int | None) -> np.ndarray:
    """The leftmost smaller suffixes in order, given their order by the substring up to the next one.

    Equal substrings get equal names.  Names are then sorted by pairs, pairs of pairs and so on.
    """
    place = np.searchsorted(leftmost, by_substring)
    ends = np.append(leftmost[1:], len(s) - 1)[place]
    lengths = ends - by_substring + 1
    same = np.concatenate(([False], lengths[1:] == lengths[:-1]))
    open_, offset = np.flatnonzero(same), 0
    while len(open_):
        alike = s[by_substring[open_] + offset] == s[by_substring[open_ - 1] + offset]
        same[open_[~alike]] = False
        offset += 1
        open_ = open_[alike & (lengths[open_] > offset)]
    names = np.empty(len(leftmost), np.int64)
    names[place] = np.cumsum(~same)
    width = 1
    while names.max() < len(names) and (depth is None or 2 * width < depth + 2):
        after = np.zeros_like(names)
        after[:-width] = names[width:]
        names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1] + 1
        width *= 2
    return leftmost[np.argsort(names, kind="stable")]


def _induce(s: np.ndarray, smaller: np.ndarray, order: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    n = len(s)
    sizes = np.bincount(s, minlength=258)
    starts = np.cumsum(sizes) - sizes
    larger = np.bincount(s[~smaller], minlength=258)
    middle, ends = starts + larger, starts + sizes  # larger suffixes come first in a bucket
    out = np.full(n, -1, np.int64)
    used = np.flatnonzero(sizes)

    def ranks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A stable order by symbol, the place of each among its equals, and how many there are."""
        by = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=258)
        return by, np.arange(len(symbols)) - np.repeat(np.cumsum(counts) - counts, counts), counts

    given = {}
    firsts = s[order]  # the order is sorted by first byte
    edges = np.searchsorted(firsts, np.arange(259))
    head = starts.copy()
    for c in used:
        given[c] = order[edges[c]:edges[c + 1]]
        done = starts[c]
        while done < head[c]:  # runs of one byte lead back into their own bucket
            own, done = out[done:head[c]], head[c]
            _place_larger(own, s, smaller, out, head, ranks)
        _place_larger(given[c], s, smaller, out, head, ranks)
    tail = ends.copy()
    out[0] = n - 1
    tail[0] -= 1
    _place_smaller(np.array([n - 1]), s, smaller, out, tail, ranks)
    for c in used[:0:-1]:
        done = ends[c]
        while done > tail[c]:
            own, done = out[tail[c]:done][::-1], tail[c]
            _place_smaller(own, s, smaller, out, tail, ranks)
        _place_smaller(out[starts[c]:middle[c]][::-1], s, smaller, out, tail, ranks)
    return out


def _place_larger(own, s, smaller, out, head, ranks) -> None:
    before = own[own > 0] - 1
    before = before[~smaller[before]]
    if len(before):
        symbols = s[before]
        by, rank, counts = ranks(symbols)
        out[head[symbols[by]] + rank] = before[by]
        head += counts


def _place_smaller(own, s, smaller, out, tail, ranks) -> None:
    before = own[own > 0] - 1
    before = before[smaller[before]]
    if len(before):
        symbols = s[before]
        by, rank, counts = ranks(symbols)
        out[tail[symbols[by]] - 1 - rank] = before[by]
        tail -= counts


def shares_prefix(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in the order.

    The answers are worked out in the order of the text, where neighbours lie close together.
    """
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text).data, strides=(1,))
    same = np.zeros(len(suffixes), bool)
    open_ = np.argsort(suffixes[1:], kind="stable") + 1
    for offset in [*range(0, length - 7, 8), length - 8]:
        open_ = open_[words[suffixes[open_] + offset] == words[suffixes[open_ - 1] + offset]]
    same[open_] = True
    return same
