"""Suffix arrays by induced sorting, as array operations.

Suffixes are classed as larger (L) or smaller (S) than their right neighbour.
The substrings between leftmost S positions are sorted by induction and named;
the string of names, at most half as long, is sorted by the same function, and
its order induces that of all suffixes.  An induction step moves all known
suffixes of a bucket at once, so its cost follows the number of characters in
use; strings over many names are sorted by doubling the compared length instead.
"""

from __future__ import annotations

import numpy as np

# Strings with more different characters than this are sorted by doubling.
FEW_CHARACTERS = 1024


def smaller_than_next(s: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one to their right; the last never is."""
    change = np.flatnonzero(s[:-1] != s[1:])
    kinds = np.repeat(s[change] < s[change + 1], np.diff(change, prepend=-1))
    return np.concatenate([kinds, np.zeros(len(s) - len(kinds), bool)])


def _by_character(s: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions grouped by character, their characters, and each one's place in its group."""
    chars = s[at]
    order = np.argsort(chars, kind="stable")
    chars = chars[order]
    begin = np.flatnonzero(np.concatenate([[True], chars[1:] != chars[:-1]]))
    return at[order], chars, np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))


def induce(s: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given leftmost S positions in order (or any order, to sort substrings)."""
    counts = np.bincount(s)
    end = np.cumsum(counts)
    start = end - counts
    characters = np.flatnonzero(counts)
    out = np.empty(len(s), np.int64)
    fill = start.copy()

    def place_large(at: np.ndarray) -> None:
        if len(at):
            at, chars, rank = _by_character(s, at)
            out[fill[chars] + rank] = at
            last = np.append(np.flatnonzero(chars[1:] != chars[:-1]), len(chars) - 1)
            fill[chars[last]] += rank[last] + 1

    seeds, seed_chars, _ = _by_character(s, lms)
    seed_end = np.searchsorted(seed_chars, characters, side="right")
    seed_start = np.searchsorted(seed_chars, characters)
    place_large(np.array([len(s) - 1]))
    for c, a, b in zip(characters.tolist(), seed_start.tolist(), seed_end.tolist()):
        at = start[c]
        while at < fill[c]:
            before = out[at:fill[c]] - 1
            at = fill[c]
            before = before[before >= 0]
            place_large(before[~small[before]])
        place_large(seeds[a:b] - 1)

    large_end = fill
    fill = end.copy()

    def place_small(at: np.ndarray) -> None:
        if len(at):
            at, chars, rank = _by_character(s, at)
            out[fill[chars] - 1 - rank] = at
            last = np.append(np.flatnonzero(chars[1:] != chars[:-1]), len(chars) - 1)
            fill[chars[last]] -= rank[last] + 1

    for c in characters[::-1].tolist():
        at = end[c]
        while at > fill[c]:
            before = out[fill[c]:at][::-1] - 1
            at = fill[c]
            before = before[before >= 0]
            place_small(before[small[before]])
        before = out[start[c]:large_end[c]][::-1] - 1
        before = before[before >= 0]
        place_small(before[small[before]])
    return out


def by_doubling(s: np.ndarray) -> np.ndarray:
    """All suffixes in order, comparing twice as many characters in every round."""
    rank = np.unique(s, return_inverse=True)[1].astype(np.int64) + 1
    length = 1
    while True:
        following = np.zeros(len(s), np.int64)
        following[:-length or None] = rank[length:]
        pair = rank * (len(s) + 1) + following
        order = np.argsort(pair)
        new = np.cumsum(np.concatenate([[1], pair[order][1:] != pair[order][:-1]]))
        rank[order] = new
        if new[-1] == len(s) or length >= len(s):
            return order
        length *= 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The start of every suffix of a string of small non-negative integers, in order."""
    if len(s) < 3:
        return np.array(sorted(range(len(s)), key=lambda i: s[i:].tolist()), np.int64)
    if s.max() >= FEW_CHARACTERS:
        return by_doubling(s)
    small = smaller_than_next(s)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        is_lms = np.zeros(len(s), bool)
        is_lms[lms] = True
        order = induce(s, small, lms)
        order = order[is_lms[order]]
        names = np.empty(len(s), np.int64)
        names[order] = np.cumsum(_differs_from_last(s, lms, order))
        lms = lms[suffix_array(names[lms])]
    return induce(s, small, lms)


def _differs_from_last(s: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of the sorted substrings differ from the one before (the first does not count)."""
    length = np.zeros(len(s), np.int64)
    length[lms] = np.diff(lms, append=len(s) - 1) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    # The last substring runs into the end of the string, so it equals no other.
    same &= (a != lms[-1]) & (b != lms[-1])
    open_pairs, step = np.flatnonzero(same), 0
    while len(open_pairs):
        equal = s[a[open_pairs] + step] == s[b[open_pairs] + step]
        same[open_pairs[~equal]] = False
        step += 1
        open_pairs = open_pairs[equal]
        open_pairs = open_pairs[length[a[open_pairs]] > step]
    return np.concatenate([[False], ~same]).astype(np.int64)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, the bytes (up to ``most``) its suffix shares with the one before it in order.

    ``text`` is bytes; eight are compared at a time.
    """
    padded = np.concatenate([text, np.zeros(most + 8, np.uint8)])
    words = np.ndarray((len(text) + most,), "<u8", padded, strides=(1,))
    shared = np.zeros(len(text), np.int64)
    room = np.zeros(len(text), np.int64)  # to the end of the string from the later of the two
    a, b = order[:-1], order[1:]
    room[b] = len(text) - np.maximum(a, b)
    for step in range(0, most, 8):
        different = words[a + step] ^ words[b + step]
        equal = different == 0
        rest = different[~equal]
        lowest = rest & (~rest + np.uint64(1))
        shared[b[~equal]] = step + (np.log2(lowest.astype(np.float64)).astype(np.int64) >> 3)
        a, b = a[equal], b[equal]
        shared[b] = step + 8
    return np.minimum(np.minimum(shared, most), room)
