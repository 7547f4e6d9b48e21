"""Find equal substrings in many short strings by merging Burrows-Wheeler transforms.

Each shard of strings is sorted on its own. The transforms are then merged by
refining their interleaving: a round reads the few symbols before all suffixes
in the present order and deals the suffixes out by them, which sorts by as many
symbols more. In the end, suffixes in the same interval share their first
symbols, and no suffix was compared or sorted again.
"""

from __future__ import annotations

import numpy as np

#: Symbols in one shard.
SHARD = 1 << 14


def sort_order(keys: np.ndarray) -> np.ndarray:
    """The order that sorts numbers from 0 up; equal ones stay as they stand."""
    bits = len(keys).bit_length()
    if keys.itemsize <= 2 or int(keys.max()) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    # sorting plain numbers is much faster than sorting their places, so each number carries its place
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and each key's rank among the distinct ones."""
    order = sort_order(keys)
    found = keys[order]
    rank = np.zeros(len(keys), np.int64)
    rank[order[1:]] = np.cumsum(found[1:] != found[:-1])
    return order, rank


def twice_as_far(rank: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Keys that compare suffixes by ``2 * length`` symbols, from their ranks by the first ``length``."""
    beyond = np.zeros(len(rank), np.int64)
    beyond[:-length] = rank[length:] + 1
    beyond[left < length] = 0
    return rank * (int(rank.max()) + 2) + beyond


def sorted_suffixes(codes: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Suffixes of a shard's strings in order.

    ``codes`` ranks suffixes by their first ``length`` symbols, and ``left``
    counts the symbols up to each string's end mark. The sorted length doubles
    each round; suffixes that are equal to their ends are in the order of their
    strings.
    """
    rank = codes.astype(np.int64)
    while True:
        order, rank = ranked(twice_as_far(rank, left, length))
        length *= 2
        if length > left.max() or rank[order[-1]] == len(codes) - 1:
            return order


def equal_substrings(strings: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All substrings of ``size`` bytes as (string, offset, interval); equal ones share an interval."""
    lengths = np.array([len(s) + 1 for s in strings])
    begin = np.concatenate([[0], np.cumsum(lengths)])
    symbols = np.zeros(begin[-1], np.int16)
    ends = begin[1:] - 1
    text = np.ones(len(symbols), bool)
    text[ends] = False
    symbols[text] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int16) + 1
    left = np.repeat(ends, lengths) - np.arange(len(symbols))

    # each suffix's first few symbols, as one number; a suffix that ends among them has its mark there
    step = next(n for n in (5, 4, 3, 2, 1) if size % n == 0)
    padded = np.append(symbols, np.zeros(step, np.int16))
    grams = np.zeros(len(symbols), np.int64)
    for j in range(step):
        grams = grams * 257 + padded[j : j + len(symbols)] * (left >= j)
    codes = ranked(grams)[1]
    if size % (2 * step) == 0:
        codes, step = ranked(twice_as_far(codes, left, step))[1], 2 * step
    codes = codes.astype(np.uint16 if codes.max() < 1 << 16 else np.int32)

    # every shard's suffixes in order, and the transform: the symbols before each, or its string's last ones
    cuts = np.unique(np.append(begin[np.searchsorted(begin, np.arange(0, begin[-1], SHARD))], begin[-1]))
    suffixes = np.concatenate([a + sorted_suffixes(codes[a:b], left[a:b], step)
                               for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
    first = np.repeat(begin[:-1], lengths)[suffixes]
    before = codes[first + (suffixes - first - step) % np.repeat(lengths, lengths)[suffixes]]
    shard = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)).astype(np.uint8 if len(cuts) < 256 else np.uint16)

    # short suffixes have the same places in every round: by their symbols, then by shard
    short = left[suffixes] < step
    ending = np.zeros(int(codes.max()) + 1, bool)
    ending[codes[suffixes[short]]] = True
    last_shards = shard[short][np.lexsort((shard[short], codes[suffixes[short]]))]
    merged, interval = shard.copy(), np.zeros(len(shard), np.int32)
    for _ in range(size // step):
        read = np.empty_like(before)
        read[np.argsort(merged, kind="stable")] = before
        order = sort_order(read)
        read, interval, merged = read[order], interval[order], merged[order]
        fixed = ending[read]
        new = fixed.copy()
        new[1:] |= (read[1:] != read[:-1]) | (interval[1:] != interval[:-1])
        merged[fixed] = last_shards
        interval = np.cumsum(new, dtype=np.int32)
    found = np.empty_like(suffixes)
    found[np.argsort(merged, kind="stable")] = suffixes
    whole = left[found] >= size
    found, interval = found[whole], interval[whole]
    string = np.searchsorted(begin, found, "right") - 1
    return string, found - begin[string], interval
