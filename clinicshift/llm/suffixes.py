"""Suffix arrays by induced sorting, with numpy.

The last symbol must be the smallest and occur once.  Suffixes are classed as
smaller or larger than the next one.  The leftmost-smaller (LMS) substrings are
sorted by one round of induction and named, the text of their names is sorted
recursively, and a second round induces all suffixes from their order.

Induction handles a whole bucket of equal first symbols at once.  That pays
while there are few buckets; a text of names with more than ``MOST_BUCKETS``
different symbols is sorted by doubling its ranks instead.
"""

from __future__ import annotations

import numpy as np

MOST_BUCKETS = 2048


def suffix_array(text: np.ndarray, breaks: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order.

    Occurrences of the symbol ``breaks`` count as different, in order of
    position, so that no comparison runs past one.  They must be smaller than
    all but the last symbol and stand between other symbols than these.
    """
    n, symbols = len(text), int(text.max()) + 1
    if symbols > MOST_BUCKETS or n < 3:
        return _by_doubling(text)
    text = text.astype(np.uint16)  # numpy sorts small numbers by radix
    rises = np.sign(np.diff(text.astype(np.int16)))
    decided = np.minimum.accumulate(np.where(rises != 0, np.arange(n - 1), n)[::-1])[::-1]
    smaller = np.append(rises[np.minimum(decided, n - 2)] > 0, True)
    if breaks is not None:
        smaller |= text == breaks
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], symbols, breaks)
    place = np.full(n, -1, np.int64)
    place[leftmost] = np.arange(len(leftmost))
    ranked = place[order]
    ranked = ranked[ranked >= 0]
    names = _names(text, leftmost, ranked, breaks)
    if names.max() + 1 == len(leftmost):
        ranked = np.argsort(names)
    else:
        ranked = suffix_array(names)
    return _induce(text, smaller, leftmost[ranked], symbols, breaks)


def _names(text: np.ndarray, leftmost: np.ndarray, ranked: np.ndarray, breaks: int | None) -> np.ndarray:
    """The rank of each LMS substring among the different ones, in text order."""
    ends = np.append(leftmost[1:], leftmost[-1])
    length = ends - leftmost
    same = length[ranked[1:]] == length[ranked[:-1]]
    a, b = leftmost[ranked[:-1]], leftmost[ranked[1:]]
    at, step = np.flatnonzero(same), 0
    while len(at):
        equal = text[a[at] + step] == text[b[at] + step]
        if breaks is not None:
            equal &= text[a[at] + step] != breaks
        same[at[~equal]] = False
        at = at[equal]
        at = at[length[ranked[at]] > step]
        step += 1
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(~same)])
    return names


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, symbols: int, breaks: int | None) -> np.ndarray:
    """All suffixes in order, from LMS suffixes that are in order."""
    n = len(text)
    size = np.bincount(text, minlength=symbols)
    tail = np.cumsum(size)
    head = tail - size
    array = np.full(n, -1, np.int64)
    first = np.concatenate([[0], np.cumsum(np.bincount(text[leftmost], minlength=symbols))])

    filled = head.copy()
    for c in np.flatnonzero(size).tolist():
        at = head[c]
        while at < filled[c]:
            wave = array[at : filled[c]]
            at = filled[c]
            _put(text, smaller, array, filled, wave, False)
        _put(text, smaller, array, filled, leftmost[first[c] : first[c + 1]], False)

    free = tail.copy()
    for c in np.flatnonzero(size)[::-1].tolist():
        at = tail[c]
        if c == breaks:
            array[head[c] : at] = np.flatnonzero(text == c)
        while at > free[c]:
            wave = array[free[c] : at][::-1]
            at = free[c]
            _put(text, smaller, array, free, wave, True)
        _put(text, smaller, array, free, array[head[c] : filled[c]][::-1], True)
        if c == text[-1]:
            array[head[c]] = n - 1
    return array


def _put(text, smaller, array, edge, wave, up: bool) -> None:
    """Put the suffixes one symbol longer than those of a wave at the edge of
    their buckets: the larger ones from the front, the smaller from the back."""
    longer = wave[wave > 0] - 1
    longer = longer[smaller[longer] == up]
    if not len(longer):
        return
    symbol = text[longer]
    order = np.argsort(symbol, kind="stable")
    symbol, longer = symbol[order], longer[order]
    starts = np.concatenate([[0], np.flatnonzero(symbol[1:] != symbol[:-1]) + 1])
    counts = np.diff(np.append(starts, len(symbol)))
    offset = np.arange(len(symbol)) - np.repeat(starts, counts)
    bucket = symbol[starts]
    array[edge[symbol] + (-1 - offset if up else offset)] = longer
    edge[bucket] += -counts if up else counts


def _by_doubling(text: np.ndarray) -> np.ndarray:
    rank, step = text.astype(np.int64), 1
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if new[-1] + 1 == len(rank):
            return order
        rank = np.empty_like(rank)
        rank[order] = new
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        rank = rank * (new[-1] + 1) + later
        step *= 2


def permuted_prefixes(text: np.ndarray, order: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each position the length that its suffix shares with the one before
    it in order; ``most`` is the length after which no suffix counts as equal.

    Where the symbols before two such suffixes are equal too, the length is one
    less than at the position before.  Only the others are compared, four
    symbols at a time and then one.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1]) & (most[:-1] > 0)
    shared = np.zeros(n, np.int64)
    fours = text.astype(np.uint64)
    for step in (1, 2):
        fours = fours[:-step] | (fours[step:] << np.uint64(16 * step))
    at = np.flatnonzero(~follows & (before >= 0))
    for symbols, width in ((fours, 4), (text, 1)):
        left = at
        while len(left):
            place, other = left + shared[left], before[left] + shared[left]
            inside = (np.maximum(place, other) < len(symbols)) & (shared[left] < most[left])
            left, place, other = left[inside], place[inside], other[inside]
            left = left[symbols[place] == symbols[other]]
            shared[left] += width
    shared = np.minimum(shared, most)
    source = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return np.maximum(shared[source] - (np.arange(n) - source), 0)
