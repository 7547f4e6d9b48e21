"""Words and word shingles of whole texts as numpy hash arrays.

A word is a run of ASCII letters and digits and of any non-ASCII characters,
in lower case. All functions take an Arrow string array, as the Arrow-batched
operators get it, and work on its byte buffer, so no Python object is made for
a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; a block ends between two words.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []

#: Kind of each byte: 1 in words, 0 between them.
WORDS = np.zeros(256, np.uint8)
WORDS[128:] = 1
for _first, _last in (b"09", b"az", b"AZ"):
    WORDS[_first : _last + 1] = 1
#: The same, but signs are tokens of their own kind, 2.
WORDS_AND_SIGNS = np.where(WORDS == 1, 1, 2).astype(np.uint8)
WORDS_AND_SIGNS[:33] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more for the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, BLOCK + 1), base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers[0], _powers[1]


def token_spans(raw: np.ndarray, starts: np.ndarray, kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of one kind; a run never goes from one text into the next."""
    kind = np.zeros(len(raw) + 2, np.uint8)
    kind[1:-1] = kinds[raw]
    change = kind[1:] != kind[:-1]
    change[starts] = True
    return np.flatnonzero(change & (kind[1:] > 0)), np.flatnonzero(change & (kind[:-1] > 0))


def span_hashes(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are sorted and don't overlap."""
    out = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        begin = first[at]
        to = max(at + 1, int(np.searchsorted(last, begin + BLOCK, "right")))
        block = raw[begin : last[to - 1]]
        up, down = power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * up[: len(block)], out=sums[1:])
        a, b = first[at:to] - begin, last[at:to] - begin
        out[at:to] = mix((sums[b] - sums[a]) * down[a])
        at = to
    return out


def word_hashes(texts: pa.Array, kinds: np.ndarray = WORDS, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and the index of each text's first token (one more for the end)."""
    raw, starts = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())) if lower else texts)
    first, last = token_spans(raw, starts, kinds)
    return span_hashes(raw, first, last), np.searchsorted(first, starts)


def run_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, and the index of each text's first run.

    A text of fewer words is one run of all its words; one without words is a run of its own kind.
    """
    counts = np.diff(at)
    runs = np.maximum(counts - size + 1, 1)
    bounds = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    # the first word of each run, and how many words it has
    begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - at[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(begin), np.uint64)
    for j in range(size):
        step = mix(out + padded[begin + j] + np.uint64(j + 1))
        out = step if (counts >= size).all() else np.where(length > j, step, out)
    return out, bounds


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of every text, as of ``run_hashes``.

    The run of a text without words is one that only an equal text shares.
    """
    words, at = word_hashes(texts)
    out, bounds = run_hashes(words, at, size)
    for k in np.flatnonzero(np.diff(at) == 0):
        raw, _ = text_bytes(texts[k : k + 1])
        out[bounds[k]] = span_hashes(raw, np.array([0]), np.array([len(raw)]))[0]
    return out, bounds
