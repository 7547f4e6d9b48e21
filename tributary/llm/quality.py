"""A quality classifier: logistic regression over hashed word n-grams.

It is trained on a bounded sample of labelled documents with
follow-the-regularised-leader updates, which leave most weights at zero. A
text's score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, whole_text
from tributary.llm.words import WORDS_AND_SIGNS, mix, word_hashes
from tributary.sources.tables import read_table

#: Weights of the model, the last one for the intercept.
BUCKETS = 1 << 18
#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 8000
#: Documents that score less are rejected.
THRESHOLD = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and values of each text's single words and pairs of words, and where each text starts.

    Signs are words too, and case counts. The values of a text have length 1,
    so its own length doesn't matter.
    """
    words, at = word_hashes(texts, WORDS_AND_SIGNS, lower=False)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    pair = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    same = text[:-1] == text[1:] if len(words) else np.zeros(0, bool)
    found = np.concatenate([words, pair[same]]) % np.uint64(BUCKETS - 1)
    key = np.concatenate([text, text[:-1][same] if len(words) else text]) * BUCKETS + found.astype(np.int64)
    key, counts = np.unique(key, return_counts=True)
    text, bucket = np.divmod(key, BUCKETS)
    values = np.sqrt(counts)
    norm = np.sqrt(np.bincount(text, counts, len(at) - 1))
    return bucket, values / norm[text], np.searchsorted(text, np.arange(len(at)))


def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets and values of labelled texts as binary columns."""
    for batch in slices(batches):
        bucket, values, at = features(batch.column("text"))
        cut = [(bucket[a:b].astype(np.int32).tobytes(), values[a:b].astype(np.float32).tobytes())
               for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), *(pa.array(c, pa.binary()) for c in zip(*cut, strict=True))],
            ["doc_id", "label", "buckets", "values"])


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, alpha: float = 4.0,
                  beta: float = 1.0, l1: float = 0.05, l2: float = 0.1, balance: float = 1.0) -> np.ndarray:
    """Weights after FTRL-proximal updates, one example at a time.

    Examples of the rarer label count more, by the ratio of the labels to the
    power of ``balance``.
    """
    ones = sum(label for *_, label in examples)
    ratio = (max(ones, 1) / max(len(examples) - ones, 1)) ** balance
    importance = (max(ratio, 1.0), max(1 / ratio, 1.0))
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            buckets, values, label = examples[i]
            w = weights(buckets)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * importance[label] * values
            squared = gradient * gradient
            z[buckets] += gradient - (np.sqrt(n[buckets] + squared) - np.sqrt(n[buckets])) / alpha * w
            n[buckets] += squared
    return weights(slice(None))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit weights on at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and label (0 or 1); rows with a null in either, and
    labels without a document, are not used. Without any label every score is
    one half.
    """
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
              .where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    found = (texts.join(F.broadcast(sample), "doc_id")
             .mapInArrow(featurize, "doc_id long, label int, buckets binary, values binary").collect())
    one = np.ones(1)
    return follow_leader([
        (np.append(np.frombuffer(r.buckets, np.int32), BUCKETS - 1), np.append(np.frombuffer(r["values"], np.float32), one), r.label)
        for r in sorted(found, key=lambda r: (r.doc_id, r.label, r.buckets))])


def score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """The chance of label 1 for every text."""
    weights = model.value
    for batch in slices(batches):
        bucket, values, at = features(batch.column("text"))
        sums = np.concatenate([[0], np.cumsum(weights[bucket] * values)])
        chance = 1 / (1 + np.exp(-(sums[at[1:]] - sums[at[:-1]] + weights[-1])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])


def quality_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every document; null and empty texts get the score of no words."""
    model = documents.sparkSession.sparkContext.broadcast(weights)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    return texts.mapInArrow(partial(score, model=model), "doc_id long, score double")


def keep_good(batches: Iterator[pa.RecordBatch], model: Broadcast, threshold: float) -> Iterator[pa.RecordBatch]:
    """The rows whose texts score at least the threshold, with all their columns."""
    for batch in slices(batches):
        scored = next(score(iter([pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch.column("text")],
                                                             ["doc_id", "text"])]), model))
        yield batch.filter(pa.array(scored.column("score").to_numpy() >= threshold))


def good_documents(documents: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least the threshold, with all columns as they are."""
    model = documents.sparkSession.sparkContext.broadcast(weights)
    return documents.mapInArrow(partial(keep_good, model=model, threshold=threshold), documents.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality labels of the documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen the held-out ones."""
    documents = read_table(spark, tables_dir, "documents")
    weights = train(documents, training_labels(spark, tables_dir))
    return quality_scores(documents, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
