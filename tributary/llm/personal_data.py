"""Find personal data: exact patterns, and a linear-chain conditional random field for what they miss.

Four kinds are found: email, ip, card and phone. The patterns demand a full
form; the field reads the shapes of words and their neighbours, so it also finds
written-out addresses and numbers without a prefix. It is trained from the small
labelled table below each time, and decodes texts in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, whole_text
from tributary.llm.words import mix, span_hashes, text_bytes, token_spans
from tributary.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Labelled examples; every name, number and address is made up. A label covers the words in brackets.
EXAMPLES = """
write to [email mara.lind at example dot com] for the minutes
you can reach him under [email j.doe(at)example.org] until noon
her address is [email tom at mail dot example dot net] and she answers
mail [email info[at]example.com] if it breaks
send it to [email anna_b@example.com] today please
contact [email lee@mail.example.org], the editor of the page
reach me: [email ann at corp dot com] or come by
send mail to [email joe at post dot org] now
ask [email kim at shop dot example dot com] about it
when the book was done they wrote to [email sam at post dot example dot org] and then went on with the work that had to be ready before the end of the week
all who want to come along to the lake in the summer should tell [email eva at mail dot net] how many of them there will be and what they would like to eat
we met at the old mill and walked home
the people of the town had long been used to the noise of the river and did not mind that the new road went past their doors
the at at at at at home at at last
seen at. at. at. dot dot dot dot
look at this dot on the map and at that one
he was at home at seven and at work at nine
the host [ip 192.0.2.17] did not answer
requests from [ip 198.51.100.4] and [ip 203.0.113.250] were dropped
ping [ip 10.0.0.12] first
we run version 2.4.1 of the server now
section 3.1.2.4.5 of the manual says so
paid with card [card 4111111111111111] last week
the card [card 5500 0000 0000 0004] has expired
charge [card 3400-0000-0000-009] for both
number [card 6011000000000004] was stolen
order 48213 was sent on 2021-03-04 at 10:45
the token = "9f86d081884c7d659a2feaa0c55ad015" was revoked
id 7f3a9c and key 00b1 are not secret
call [phone (020) 555-0134] after six
phone [phone 555-0199] and ask for the nurse
my number is [phone 212-555-0147] at work
tel [phone +44 20 5550 0123] or fax
ring [phone +1 (415) 555-0100] tonight
in 1999 they sold 1200 copies for 35.50 each
it cost 1,250,000 in 2008 and 15% more in 2010
pages 120-135 and 7-9 are missing
score was 3-2 after 90 minutes
| name | price | 12.50 | total | 300 |
what%%% a$$$ mess### this&&& is***
word.&&& an,### other.%%% one,$$$ of.*** them.###
Erin.lek Erin.lek Erin.lek Erin.lek
BUY NOW!! ONLY 99 LEFT!! CALL!!
the quick fox, the slow dog; both (they say) sleep.
licensed under the terms, version 2.0 of the text
"""

#: What an added address must hold in some form: a name, "at", a host, "dot", an ending.
WRITTEN_ADDRESS = re.compile(r"\w ?(?:@|[(\[]at[)\]]| at ) ?\w.*(?:\.| dot )\w")

#: Buckets of the feature table, and words decoded together with context on either side.
BUCKETS, WINDOW, CONTEXT = 1 << 14, 48, 8
_NOT_SPACE = np.ones(256, np.uint8)
_NOT_SPACE[:33] = 0
_TRAILING = np.isin(np.arange(256), list(b".,;:!?\""))
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[128:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")
for _first, _last in (b"az", b"AZ"):
    _SHAPE[_first : _last + 1] = ord("a")
#: Ordinary words that may be part of a written-out address.
CUES = ("at", "dot")


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, index of the kind) of everything that has a full form, in order."""
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, 0))
        at = text.find("@", at + 1)
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in DIGITS.finditer(text):
        digits = [int(c) for c in match[0] if c not in " -"] if match.end() - match.start() >= 14 else []
        if 14 <= len(digits) <= 19:
            doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if doubled % 10 == 0:
                found.append((*match.span(), 2))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def word_features(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word without closing signs, its feature buckets, and whether it is an ordinary word.

    The features are the shapes of the word, of the one before and of the one
    after in the same text: digits count one by one, a run of letters counts once, and the words
    of written-out addresses stand for themselves.
    """
    first, last = token_spans(raw, starts, _NOT_SPACE)
    for _ in range(3):
        last = last - ((last - first > 1) & _TRAILING[raw[last - 1]])
    shape = _SHAPE[raw]
    letter = shape == ord("a")
    kept = np.ones(len(raw), bool)
    kept[1:] = ~(letter[1:] & letter[:-1])
    kept[first] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    shapes = span_hashes(shape[kept], place[first], place[last])
    plain = (place[last] - place[first] == 1) & letter[first] if len(first) else np.zeros(0, bool)
    short = np.flatnonzero(plain & (last - first <= 3))
    words = span_hashes(raw, first[short], last[short])
    cue = np.isin(words, _cues())
    shapes[short[cue]] = words[cue]
    plain[short[cue]] = False
    around = np.zeros((len(shapes), 3), np.uint64)
    around[:, 0], around[1:, 1], around[:-1, 2] = shapes, shapes[:-1], shapes[1:]
    begins = np.searchsorted(first, starts)
    around[begins[begins < len(first)], 1] = 0
    around[begins[begins > 0] - 1, 2] = 0
    return first, last, (mix(around + np.arange(3, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int32), plain


@cache
def _cues() -> np.ndarray:
    raw, starts = text_bytes(pa.array(CUES))
    return span_hashes(raw, starts[:-1], starts[1:])


def labelled_examples() -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels (0: none, then the kinds) of the words of each example."""
    out = []
    for line in EXAMPLES.strip().split("\n"):
        text, spans = "", []
        for part in re.split(r"(\[(?:email|ip|card|phone) .*?\](?=[ ,]|$))", line):
            if part.startswith("[") and part[1:].split(" ")[0] in KINDS:
                kind, body = part[1:-1].split(" ", 1)
                spans.append((len(text), len(text) + len(body), KINDS.index(kind) + 1))
                part = body
            text += part
        first, _, features, _ = word_features(*text_bytes(pa.array([text])))
        out.append((features, np.array([next((k for a, b, k in spans if a <= f < b), 0) for f in first])))
    return out


@cache
def field(rounds: int = 150, rate: float = 0.5, shrink: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of label pairs that make the examples' labels likely."""
    labels = len(KINDS) + 1
    emit, move = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
    examples = labelled_examples()
    squares = [np.full_like(emit, 1e-6), np.full_like(move, 1e-6)]
    for _ in range(rounds):
        step, turn = emit * shrink, move * shrink
        for features, truth in examples:
            scores = emit[features].sum(axis=1)
            n = len(scores)
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, n):
                forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + move, axis=0)
            for t in range(n - 2, -1, -1):
                backward[t] = np.logaddexp.reduce(move + scores[t + 1] + backward[t + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            chance = np.exp(forward + backward - total)
            chance[np.arange(n), truth] -= 1
            for k in range(3):
                np.add.at(step, features[:, k], chance)
            for t in range(1, n):
                turn += np.exp(forward[t - 1][:, None] + move + scores[t] + backward[t] - total)
                turn[truth[t - 1], truth[t]] -= 1
        for weights, gradient, square in ((emit, step, squares[0]), (move, turn, squares[1])):
            square += gradient * gradient
            weights -= rate * gradient / np.sqrt(square)
    return emit, move


def viterbi(scores: np.ndarray, move: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The likeliest labels of many sequences of equal length at once; places that aren't ``inside`` have no say."""
    best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
    for t in range(1, scores.shape[1]):
        ways = best[:, :, None] + move * (inside[:, t - 1] & inside[:, t])[:, None, None]
        back[:, t] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[:, t]
    out = np.zeros(scores.shape[:2], np.int8)
    out[:, -1] = best.argmax(axis=1)
    for t in range(scores.shape[1] - 1, 0, -1):
        out[:, t - 1] = np.take_along_axis(back[:, t], out[:, t, None].astype(np.int64), axis=1)[:, 0]
    return out


def word_labels(features: np.ndarray, plain: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The label of every word; ``bounds`` has each text's first word, and one more for the end.

    Windows start anew at each text. One has no labels if it and the context on
    either side hold ordinary words alone.
    """
    emit, move = field()
    out = np.zeros(len(features), np.int8)
    windows = -(-np.diff(bounds) // WINDOW)
    low, high = np.repeat(bounds[:-1], windows), np.repeat(bounds[1:], windows)
    begins = low + WINDOW * (np.arange(len(low)) - np.repeat(np.cumsum(windows) - windows, windows))
    special = np.concatenate([[0], np.cumsum(~plain)])
    busy = np.flatnonzero(special[np.minimum(begins + WINDOW + CONTEXT, high)] > special[np.maximum(begins - CONTEXT, low)])
    for some in np.array_split(busy, len(busy) // 4096 + 1):
        if len(some):
            at = begins[some, None] + np.arange(-CONTEXT, WINDOW + CONTEXT)
            inside = (at >= low[some, None]) & (at < high[some, None])
            scores = emit[features[np.where(inside, at, 0)]].sum(axis=2)
            scores[~inside] = 0
            found = viterbi(scores, move, inside)[:, CONTEXT:-CONTEXT]
            own = inside[:, CONTEXT:-CONTEXT]
            out[at[:, CONTEXT:-CONTEXT][own]] = found[own]
    return out


def learned_spans(texts: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """Spans that the field finds, in code points, by the index of the text."""
    raw, starts = text_bytes(texts)
    first, last, features, plain = word_features(raw, starts)
    labels = word_labels(features, plain, np.searchsorted(first, starts))
    marked = np.flatnonzero(labels)
    if not len(marked):
        return {}
    owner = np.searchsorted(starts, first[marked], "right") - 1
    # code points before each byte: all bytes count but those that continue one
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    new = np.ones(len(marked), bool)
    new[1:] = (np.diff(marked) > 1) | (np.diff(labels[marked]) != 0) | (np.diff(owner) != 0)
    found: dict[int, list[tuple[int, int, int]]] = {}
    heads = np.flatnonzero(new)
    for a, b in zip(heads, np.append(heads[1:], len(marked)), strict=True):
        text, start, end = int(owner[a]), first[marked[a]], last[marked[b - 1]]
        if labels[marked[a]] == 1 and not WRITTEN_ADDRESS.search(raw[start:end].tobytes().decode()):
            continue
        begin = points[starts[text]]
        found.setdefault(text, []).append((int(points[start] - begin), int(points[end] - begin), int(labels[marked[a]]) - 1))
    return found


def apart_from(spans: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of the spans that overlap none of the known ones. Both are sorted; spans don't overlap each other."""
    kept, at, reach = [], 0, 0
    for span in spans:
        while at < len(known) and known[at][0] < span[1]:
            reach = max(reach, known[at][1])
            at += 1
        if reach <= span[0]:
            kept.append(span)
    return kept


def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact and added spans of every text."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def named(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]

    for batch in slices(batches):
        learned = learned_spans(batch.column("text"))
        exact = [exact_spans(text) for text in batch.column("text").to_pylist()]
        added = [apart_from(learned.get(i, []), known) for i, known in enumerate(exact)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(named, exact), kind), pa.array(map(named, added), kind)],
            ["doc_id", "exact", "added"])


def personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, exact and added: arrays of (start, end, kind) in code points, in order.

    ``exact`` has what matches a full form, ``added`` what only the trained
    field finds; they never overlap. Null and empty texts have no spans, rows
    that repeat a doc_id are returned one by one, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    spans = "array<struct<start: long, end: long, kind: string>>"
    return texts.mapInArrow(find_spans, f"doc_id long, exact {spans}, added {spans}")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the exact spans, and all spans as text."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    order = F.array(*[F.lit(kind) for kind in KINDS])

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    placed = F.transform(F.concat("exact", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("every", F.array_sort(placed)).select(
        "doc_id", *map(count, KINDS), F.sha2(joined("exact"), 256).alias("base_sha256"), joined("every").alias("spans"))
