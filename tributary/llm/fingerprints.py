"""MinHash fingerprints of documents.

Each of many universal hash functions puts a document's five-word shingles in
another order, and the fingerprint keeps the first shingle of every order. The
share of equal places in two fingerprints estimates the Jaccard likeness of the
texts. Near duplicates are found by joining bands of places and comparing the
texts that meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, stored, whole_text
from tributary.llm.linking import near_duplicate_classes
from tributary.llm.words import shingle_hashes
from tributary.sources.tables import read_table

PERMUTATIONS = 128
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32)
#: Stands for a null doc_id while documents are put in order; it comes first.
NO_ID = -(1 << 63)


def minhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints (texts x permutations, 16 bits) of whole texts; null is the empty text."""
    shingles, at = shingle_hashes(texts)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(texts), PERMUTATIONS), np.uint32)
    if len(texts):
        for p in range(PERMUTATIONS):
            out[:, p] = np.minimum.reduceat(keys * FACTORS[p] + TERMS[p], at[:-1])
    return ((out * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)


def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of every text as bytes."""
    for batch in slices(batches):
        found = pa.array([row.tobytes() for row in minhash(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "signature"])


def fingerprints(documents: DataFrame) -> DataFrame:
    """(id, signature) of every document; a null doc_id becomes the smallest number, null texts are empty."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), whole_text())
    return texts.mapInArrow(fingerprint, "id long, signature binary")


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(id, class_id) of every document: classes that texts at least ``percent`` per cent alike connect."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), whole_text())
    return near_duplicate_classes(texts, stored(fingerprints(documents), "fingerprints"), percent)


def place(batches: Iterator[pa.RecordBatch], firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Deal documents out by ranges of ids; the first document of a range also follows the range before it."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        part = np.searchsorted(firsts, ids, "right") - 1
        edge = np.flatnonzero(firsts[part] == ids)
        rows = pa.array(np.concatenate([np.arange(len(ids)), edge]))
        parts = np.concatenate([part, (part[edge] - 1) % len(firsts)]).astype(np.int32)
        follows = np.arange(len(parts)) >= len(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts), pa.array(follows), batch.column("id").take(rows), batch.column("text").take(rows)],
            ["part", "follows", "id", "text"])


def in_order(documents: DataFrame) -> DataFrame:
    """Documents in partitions of ascending ids, each ending with the rows that follow its last document.

    Only ids are looked at to find where the ranges start, one id per partition.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), whole_text())
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = texts.select("id").repartitionByRange(parts, "id").groupBy(F.spark_partition_id()).agg(F.min("id"))
    firsts = np.array(sorted(row[1] for row in starts.collect()) or [NO_ID], np.int64)
    placed = texts.mapInArrow(partial(place, firsts=firsts), "part int, follows boolean, id long, text string")
    return placed.repartitionById(len(firsts), "part").sortWithinPartitions("follows", "id", "text")


def compare_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of texts in order and of the same texts ending like the next one begins."""
    waiting: pa.RecordBatch | None = None
    for batch in slices(batches):
        rows = pa.concat_batches([waiting, batch]) if waiting is not None else batch
        waiting = rows.slice(rows.num_rows - 1)
        own = rows.num_rows - 1 - int(np.sum(rows.column("follows").to_numpy(zero_copy_only=False)[:-1]))
        if own <= 0:
            continue
        texts = rows.column("text").slice(0, own + 1).to_pylist()
        edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts[:-1], texts[1:], strict=True)]
        prints = minhash(rows.column("text").slice(0, own + 1))
        changed = minhash(pa.array(edited, pa.large_string()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("id").slice(0, own), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array(edited, pa.string()), pa.array([x.tobytes().hex() for x in prints[:-1]]),
             pa.array([x.tobytes().hex() for x in changed]),
             pa.array((prints[:-1] == changed).mean(axis=1)), pa.array((prints[:-1] == prints[1:]).mean(axis=1))],
            ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How far fingerprints notice an edit: each document against an edited copy and against the next document.

    In the copy the start of the next document, by ascending doc_id, replaces
    the last quarter of the code points; the first document follows the last.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. Null texts are empty, a null doc_id comes first,
    rows that repeat a doc_id follow each other by their texts, and other
    columns are ignored.
    """
    found = in_order(documents).mapInArrow(
        compare_edited, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                        "near_edited double, near_next double")
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def edited_likeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the fingerprints of all documents with those of their edited copies."""
    return edited_likeness(read_table(spark, tables_dir, "documents"))
