"""Score texts by masked pseudo-likelihood.

A small network reads the two words on either side of a place and predicts the
word there. It is trained on every word of the corpus: each task fits a copy of the
network to its own words, and the copies' average is the model. A prediction has two
steps, a class of places and a place within the class, so a word costs two short
softmaxes. Frequent words have places of their own. Rarer ones share places; such a
word has the place's probability times its own share of the place, by counts over
all documents that are joined in Spark and never leave it as a whole. A document's
score is the sum over all its words of the log-probability that the model gives to
the word from both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, stored, whole_text
from tributary.llm.words import WORDS_AND_SIGNS, mix, word_hashes
from tributary.sources.tables import read_table

#: Classes of places and places in each; place p is in class p % CLASSES.
CLASSES, IN_CLASS = 64, 64
VOCABULARY = CLASSES * IN_CLASS
#: The most frequent words have the places below RARE; all others share the rest by their hash.
RARE, WIDTH = VOCABULARY * 3 // 4, 24
#: Places of the neighbours that the network reads.
NEIGHBOURS = (-2, -1, 1, 2)
STEP = 4096
#: Largest logarithm of a weight, so that sums of weights stay finite.
STEEPEST = 60
#: Weights that are averaged at once.
PIECE = 4096


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word, by its hash, occurs in a piece of a task's texts."""
    for batch in slices(batches):
        words, counts = np.unique(word_hashes(batch.column("text"), WORDS_AND_SIGNS)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def places(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The places of word hashes; ``frequent`` has the hashes with places of their own in order of those places."""
    found = (RARE + mix(words) % np.uint64(VOCABULARY - RARE)).astype(np.int16)
    if len(frequent):
        order = np.argsort(frequent)
        at = order[np.minimum(np.searchsorted(frequent, words, sorter=order), len(order) - 1)]
        own = frequent[at] == words
        found[own] = at[own]
    return found


def count_places(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often words of each place occur."""
    for batch in batches:
        place = places(batch.column("word").to_numpy().view(np.uint64), frequent)
        totals = np.bincount(place, batch.column("n").to_numpy(), VOCABULARY).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(VOCABULARY)), pa.array(totals)], ["place", "n"])


def vocabulary(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, and how often the words of each place occur."""
    frequent = counts.orderBy(F.desc("n"), "word").limit(RARE).toArrow()["word"].to_numpy().view(np.uint64)
    rows = counts.mapInArrow(partial(count_places, frequent=frequent), "place long, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toArrow()
    totals = np.zeros(VOCABULARY, np.int64)
    totals[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return frequent, totals


def contexts(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's place, its neighbours' places (VOCABULARY beyond the text), its hash, and the texts' starts."""
    hashes, at = word_hashes(texts, WORDS_AND_SIGNS)
    tokens = places(hashes, frequent)
    text = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
    near = np.full((len(NEIGHBOURS), len(tokens)), VOCABULARY, np.int16)
    for k, step in enumerate(NEIGHBOURS):
        a, b = slice(max(step, 0), len(tokens) + min(step, 0)), slice(max(-step, 0), len(tokens) - max(step, 0))
        if len(tokens) > abs(step):
            near[k, b] = np.where(text[a] == text[b], tokens[a], VOCABULARY)
    return tokens, near, hashes, at


def new_network() -> list[np.ndarray]:
    """Input vectors by neighbour and place, then vectors and terms of classes and of places within them."""
    random = np.random.default_rng(3)
    shapes = ((len(NEIGHBOURS), VOCABULARY + 1, WIDTH), (WIDTH, CLASSES), (CLASSES,), (CLASSES, WIDTH, IN_CLASS), (CLASSES, IN_CLASS))
    return [random.normal(0, 0.1, s).astype(np.float32) if WIDTH in s else np.zeros(s, np.float32) for s in shapes]


def forward(network: list[np.ndarray], tokens: np.ndarray, near: np.ndarray) -> tuple:
    """For words sorted by class: the hidden layer, the weights of classes and of places in the word's class (stacked),
    their sums, and where each class starts. A weight by its sum is a probability."""
    inputs, to_class, class_terms, to_place, place_terms = network
    hidden = inputs[0][near[0]]
    for k in range(1, len(NEIGHBOURS)):
        hidden += inputs[k][near[k]]
    np.tanh(hidden, out=hidden)
    starts = np.searchsorted(tokens % CLASSES, np.arange(CLASSES + 1))
    weights = np.empty((2, len(tokens), CLASSES), np.float32)
    np.matmul(hidden, to_class, out=weights[0])
    weights[0] += class_terms
    for c in range(CLASSES):
        some = slice(starts[c], starts[c + 1])
        np.matmul(hidden[some], to_place[c], out=weights[1, some])
        weights[1, some] += place_terms[c]
    np.clip(weights, -STEEPEST, STEEPEST, out=weights)
    np.exp(weights, out=weights)
    return hidden, weights, np.einsum("ijk->ij", weights), starts


def by_class(tokens: np.ndarray) -> np.ndarray:
    """An order of words by the class of their places."""
    return np.argsort((tokens % CLASSES).astype(np.int8), kind="stable")


def fit(network: list[np.ndarray], squares: list[np.ndarray], tokens: np.ndarray, near: np.ndarray, rate: float = 0.1) -> None:
    """One Adagrad step."""
    order = by_class(tokens)
    tokens, near = tokens[order], near[:, order]
    hidden, error, sums, starts = forward(network, tokens, near)
    part, every = np.float32(1 / len(tokens)), np.arange(len(tokens))
    error *= (part / sums)[:, :, None]
    error[0, every, tokens % CLASSES] -= part
    error[1, every, tokens // CLASSES] -= part
    back = error[0] @ network[1].T
    to_place = np.zeros_like(network[3])
    place_terms = np.zeros_like(network[4])
    for c in range(CLASSES):
        some = slice(starts[c], starts[c + 1])
        if starts[c] < starts[c + 1]:
            back[some] += error[1, some] @ network[3][c].T
            to_place[c] = hidden[some].T @ error[1, some]
            place_terms[c] = error[1, some].sum(axis=0)
    back *= 1 - hidden * hidden
    for k in range(len(NEIGHBOURS)):
        ranked = np.argsort(near[k], kind="stable")
        own = near[k][ranked]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        rows, gradient = own[first], np.add.reduceat(back[ranked], first)
        # one step size per vector
        squares[0][k, rows] += np.einsum("ij,ij->i", gradient, gradient) / WIDTH
        network[0][k, rows] -= gradient * (rate / np.sqrt(squares[0][k, rows] + 1e-8))[:, None]
    for weights, square, gradient in zip(network[1:], squares[1:], (
            hidden.T @ error[0], error[0].sum(axis=0), to_place, place_terms), strict=True):
        square += gradient * gradient
        weights -= rate * gradient / np.sqrt(square + 1e-8)


def fit_part(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A network fitted to all of a task's words, as pieces of its weights times the number of those words."""
    network = new_network()
    squares = [np.zeros(network[0].shape[:2], np.float32), *map(np.zeros_like, network[1:])]
    seen = 0
    for batch in slices(batches):
        tokens, near, _, _ = contexts(batch.column("text"), frequent)
        order = np.random.default_rng(seen).permutation(len(tokens))
        for at in range(0, len(order), STEP):
            some = order[at : at + STEP]
            fit(network, squares, tokens[some], near[:, some])
        seen += len(tokens)
    if seen:
        weights = np.concatenate([w.ravel() for w in network]) * np.float32(seen)
        pieces = [weights[at : at + PIECE].tobytes() for at in range(0, len(weights), PIECE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(pieces))), pa.array(np.full(len(pieces), seen)), pa.array(pieces, pa.binary())],
            ["piece", "seen", "weights"])


def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all copies of each piece that a task gets."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, seen, weights in zip(*(batch.column(c) for c in ("piece", "seen", "weights")), strict=True):
            row = np.append(np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64), seen.as_py())
            sums[piece.as_py()] = sums.get(piece.as_py(), 0) + row
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int64()), pa.array([w.tobytes() for w in sums.values()], pa.binary())], ["piece", "weights"])


def train(texts: DataFrame, frequent: np.ndarray) -> list[np.ndarray]:
    """The average of the networks that all tasks fit, weighted by their words."""
    copies = texts.mapInArrow(partial(fit_part, frequent=frequent), "piece long, seen long, weights binary")
    rows = copies.repartition("piece").mapInArrow(add_pieces, "piece long, weights binary").toArrow().sort_by("piece")
    network = new_network()
    if rows.num_rows:
        sums = [np.frombuffer(w.as_buffer(), np.float64) for w in rows["weights"]]
        weights = np.concatenate([s[:-1] / s[-1] for s in sums])
        cuts = np.cumsum([w.size for w in network])[:-1]
        network = [part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(weights, cuts), network, strict=True)]
    return network


def log_chances(network: list[np.ndarray], tokens: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The log-probability of each word's place from both sides."""
    out = np.empty(len(tokens))
    for at in range(0, len(tokens), STEP):
        order = at + by_class(tokens[at : at + STEP])
        own = tokens[order]
        _, weights, sums, _ = forward(network, own, near[:, order])
        every = np.arange(len(own))
        out[order] = (np.log(weights[0, every, own % CLASSES] / sums[0].astype(np.float64))
                      + np.log(weights[1, every, own // CLASSES] / sums[1].astype(np.float64)))
    return out


def score_texts(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """Number of words of every text, the log-probability that its words' places have, and its rarer words.

    Each text gets a random number to be known by. The share of a rarer word is
    its count by that of its place; the latter is taken off here.
    """
    frequent, totals, network = model.value
    shares = -np.log(np.maximum(totals, 1))
    shares[: len(frequent)] = 0
    random = np.random.default_rng()
    words = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int32())]))
    for batch in slices(batches):
        tokens, near, hashes, at = contexts(batch.column("text"), frequent)
        sums = np.append(0, np.cumsum(log_chances(network, tokens, near) + shares[tokens]))
        rare = np.flatnonzero(tokens >= RARE)
        text = np.searchsorted(at, rare, "right") - 1
        order = np.lexsort((hashes[rare], text))
        text, word = text[order], hashes[rare][order]
        first = np.flatnonzero(np.append(len(text) > 0, (text[1:] != text[:-1]) | (word[1:] != word[:-1])))
        pairs = pa.StructArray.from_arrays(
            [pa.array(word[first].view(np.int64)), pa.array(np.diff(np.append(first, len(text))).astype(np.int32))], ["word", "times"])
        held = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(at))).astype(np.int32)), pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(random.integers(-(1 << 63), 1 << 63, batch.num_rows, endpoint=False)), batch.column("doc_id"),
             pa.array(np.diff(at)), pa.array(sums[at[1:]] - sums[at[:-1]]), held.cast(words)],
            ["unit", "doc_id", "n_words", "places", "rare"])


def pseudo_likelihood(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, log_likelihood and mean_log_likelihood of every document, by a model of all of them.

    Signs count as words. A text without words has the likelihood 0 and no
    mean; null is the empty text. Rows that repeat a doc_id are scored one by
    one, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    counts = stored(texts.select("text").mapInArrow(count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    frequent, totals = vocabulary(counts)
    network = train(texts.select("text"), frequent)
    model = documents.sparkSession.sparkContext.broadcast((frequent, totals, network))
    scored = stored(texts.mapInArrow(
        partial(score_texts, model=model),
        "unit long, doc_id long, n_words long, places double, rare array<struct<word: long, times: int>>"), "scored")
    # a word that occurs once adds nothing, so only repeated ones are looked up
    repeated = counts.where("n > 1").withColumn("log_n", F.log("n")).select("word", "log_n")
    shares = scored.select("unit", F.inline("rare")).join(repeated.hint("merge"), "word").groupBy("unit").agg(
        F.sum(F.col("times") * F.col("log_n")).alias("shares"))
    likelihood = F.col("places") + F.coalesce("shares", F.lit(0.0))
    return scored.drop("rare").join(shares, "unit", "left").select(
        "doc_id", "n_words", likelihood.alias("log_likelihood"), F.try_divide(likelihood, "n_words").alias("mean_log_likelihood"))


def pseudo_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents."""
    return pseudo_likelihood(read_table(spark, tables_dir, "documents"))
