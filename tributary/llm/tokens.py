"""Token ids of texts by a vocabulary whose tokens end at word ends.

The vocabulary file lists lower-case word pieces; a piece that ends a word has
an end mark, and white space is dropped. Running the tokenizer over whole texts
costs more than everything else in a corpus job, so words are encoded once per
task process: plain words by a compiled byte-pair encoder built from the file's
own merges, all others by the tokenizer itself. Both give the tokenizer's ids.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words of these characters alone are in normal form, and lower case changes them one by one.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: How the vocabulary file splits a lower-case plain word into pieces to encode.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
SPACES = re.compile("[ \t\n\r]+")
END = "\0"
#: Words kept by a process before it starts afresh.
CACHED_WORDS = 1_000_000


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts like ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        as_byte = _printable_bytes()
        end_mark = END.encode()
        ranks: dict[bytes, int] = {}
        for token, rank in vocabulary.items():
            body = token.removesuffix("</w>")
            if body and all(c in as_byte for c in body):
                ranks[bytes(as_byte[c] for c in body) + end_mark * (body != token)] = rank
        self.pieces = tiktoken.Encoding("words", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})
        self.ends_piece = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_piece[[rank for body, rank in ranks.items() if body.endswith(end_mark)]] = True
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words that were not seen before, all plain ones in one call."""
        plain = [w for w in words if PLAIN.fullmatch(w) and "<|" not in w]
        for word in set(words).difference(plain):
            self.words[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        found = [PIECES.findall(w.lower()) for w in plain]
        if found:
            ids = np.array(self.pieces.encode_ordinary(END.join([p for ps in found for p in ps]) + END), "<u4")
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            cuts = 4 * np.concatenate([[0], ends[np.cumsum([len(ps) for ps in found]) - 1]])
            raw, cuts = ids.tobytes(), cuts.tolist()
            self.words.update(zip(plain, [raw[a:b] for a, b in pairwise(cuts)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each as little-endian unsigned 32-bit numbers."""
        split = [SPACES.split(text) for text in texts]
        missing = set().union(*split).difference(self.words)
        if len(self.words) + len(missing) > CACHED_WORDS:
            self.words.clear()
            missing = set().union(*split)
        self._learn(list(missing))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
