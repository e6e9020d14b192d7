"""Suffix arrays by induced sorting, with whole buckets handled at once.

The steps are those of SA-IS (Nong, Zhang and Chan, "Linear Suffix Array
Construction by Almost Pure Induced-Sorting").  Characters are few, so each
bucket's suffixes can induce their predecessors together.
"""

from __future__ import annotations

import numpy as np


def doubled_hashes(values: np.ndarray, reach: int) -> dict[int, np.ndarray]:
    """Hashes of the 1, 2, 4 ... ``reach`` values from each position on; beyond the end they are shorter."""
    base = 0x9E3779B97F4A7C15
    found, size = {1: (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)}, 1
    while size < reach:
        now = found[size] * np.uint64(base)
        now[:-size or None] += found[size][size:]
        base, size = base * base % (1 << 64), 2 * size
        found[size] = now ^ (now >> np.uint64(31))
    return found


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes from the order of the leftmost-smaller ones, in two passes over the buckets."""
    size = int(text.max()) + 1
    seed_of = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=size))[:-1])
    larger_of: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller_of: list[list[np.ndarray]] = [[] for _ in range(size)]

    def before(suffixes: np.ndarray, kind: bool, into: list[list[np.ndarray]]) -> None:
        previous = suffixes[suffixes > 0] - 1
        previous = previous[smaller[previous] == kind]
        if len(previous):
            character = text[previous]
            order = np.argsort(character, kind="stable")
            previous, character = previous[order], character[order]
            cuts = np.flatnonzero(np.diff(character)) + 1
            for part, at in zip(np.split(previous, cuts), np.concatenate([[0], cuts]), strict=True):
                into[character[at]].append(part)

    def through(c: int, kind: bool, into: list[list[np.ndarray]]) -> np.ndarray:
        done = 0  # a run of one character adds to the bucket that is being read
        while done < len(into[c]):
            now, done = np.concatenate(into[c][done:]), len(into[c])
            before(now, kind, into)
        return np.concatenate([*into[c], np.empty(0, np.int64)])

    larger = []
    for c in range(size):
        larger.append(through(c, False, larger_of))
        before(seed_of[c], False, larger_of)
    found = []
    for c in reversed(range(size)):
        own = through(c, True, smaller_of)
        before(larger[c][::-1], True, smaller_of)
        found += [own, larger[c][::-1]]
    return np.concatenate([*found, [len(text) - 1]])[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` values at least.

    ``text`` holds small integers and ends with its only 0.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], True)
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_character = leftmost[np.argsort(text[leftmost], kind="stable")]
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, by_character)
    order = order[is_leftmost[order]]
    # Name the leftmost-smaller substrings; equal ones are neighbours now and get one name.
    ends = np.append(leftmost[1:] + 1, n)
    lengths = ends - leftmost
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths - leftmost, lengths)
    step = (np.arange(len(place)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint64)
    mixed = (text[place].astype(np.uint64) + np.uint64(7)) * ((step + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0x9E3779B97F4A7C15))
    print_of = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), np.cumsum(lengths) - lengths)
    number = np.empty(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    own = number[order]
    new = (print_of[own][1:] != print_of[own][:-1]) | (lengths[own][1:] != lengths[own][:-1])
    name = np.empty(len(leftmost), np.int64)
    name[own] = np.concatenate([[0], np.cumsum(new)])
    # Sort the string of names by names of pairs, pairs of pairs and so on; each substring has two characters of its own at least.
    reach = 1
    while name.max() + 1 < len(name) and 2 * reach < depth:
        following = np.zeros(len(name), np.int64)
        following[:-reach or None] = name[reach:] + 1
        _, name = np.unique(name * (len(name) + 1) + following, return_inverse=True)
        reach *= 2
    return _induce(text, smaller, leftmost[np.argsort(name, kind="stable")])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each position in text order, the length of the common prefix with the suffix before it in ``order``, up to ``depth``."""
    previous = np.full(len(text), -1, np.int64)
    previous[order[1:]] = order[:-1]
    reach = 1 << (depth - 1).bit_length()
    hashes, common = doubled_hashes(text, reach), np.zeros(len(text), np.int64)
    at = np.flatnonzero(previous >= 0)
    while reach:
        left, right = at + common[at], previous[at] + common[at]
        inside = np.maximum(left, right) + reach <= len(text)
        same = np.zeros(len(at), bool)
        same[inside] = hashes[reach][left[inside]] == hashes[reach][right[inside]]
        common[at[same]] += reach
        reach //= 2
    return np.minimum(common, depth)
