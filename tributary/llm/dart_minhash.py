"""Near-duplicate classes of documents from DartMinHash signatures.

A document is a set of five-word shingles, each of weight one however often it is
repeated, as links are checked by the same sets. Hashed darts fall on every
shingle's weight region at a steady rate; each dart has a coordinate, and a
signature keeps the earliest dart of every coordinate. Two documents agree in a
coordinate with the probability of their Jaccard likeness. Only as many
darts are thrown as it takes to hit all coordinates, whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, stored, whole_text
from tributary.llm.linking import near_duplicate_classes
from tributary.llm.words import mix, shingle_hashes
from tributary.sources.tables import read_table

COORDINATES = 125
#: Stands for a null doc_id while documents are linked.
NO_ID = -(1 << 63)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def throw_darts(document: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int,
                coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures (documents x coordinates, 16 bits) of weighted sets given as one row per element.

    Every document needs an element of positive weight.
    """
    regions = np.ceil(weight).astype(np.int64)
    part = np.arange(regions.sum()) - np.repeat(np.cumsum(regions) - regions, regions)
    owner = np.repeat(document, regions)
    width = np.minimum(np.repeat(weight, regions) - part, 1.0)
    region = mix(np.repeat(element, regions) + part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.bincount(document, weight, documents)
    until = coordinates * (np.log(coordinates) + 3) / total
    best = np.full(documents * coordinates, _EMPTY)
    missing = np.ones(documents, bool)
    while missing.any():
        live = np.flatnonzero(missing[owner])
        at, who, time = region[live], owner[live], np.zeros(len(live))
        while len(at):
            at = mix(at + np.uint64(1))
            time = time - np.log(_unit(at))
            early = time < until[who]
            at, who, time, live = at[early], who[early], time[early], live[early]
            dart = mix(at ^ np.uint64(0x5851F42D4C957F2D))
            hit = _unit(mix(dart)) < width[live]
            slot = who[hit] * coordinates + ((dart[hit] >> np.uint64(32)) % np.uint64(coordinates)).astype(np.int64)
            order = (time[hit] / until[who[hit]] * (1 << 47)).astype(np.uint64) << np.uint64(16)
            np.minimum.at(best, slot, order | (dart[hit] & np.uint64(0xFFFF)))
        missing = (best.reshape(documents, coordinates) == _EMPTY).any(axis=1)
        best.reshape(documents, coordinates)[missing] = _EMPTY
        until = np.where(missing, until * 2, until)
    return (best & np.uint64(0xFFFF)).astype(np.uint16).reshape(documents, coordinates)


def signatures(texts: pa.Array) -> np.ndarray:
    """Signatures of texts; repeats of a shingle don't count."""
    shingles, at = shingle_hashes(texts)
    document = np.repeat(np.arange(len(texts)), np.diff(at))
    order = np.lexsort((shingles, document))
    document, shingles = document[order], shingles[order]
    first = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (shingles[1:] != shingles[:-1])))
    return throw_darts(document[first], shingles[first], np.ones(len(first)), len(texts))


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signature of every text as bytes."""
    for batch in slices(batches, limit=1 << 20):
        found = pa.array([row.tobytes() for row in signatures(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "signature"])


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The class of near duplicates that each document belongs to: doc_id, class_id, class_size, kept.

    Classes are what links between texts that are at least ``percent`` per cent
    alike connect, by their sets of five-word shingles. class_id is the smallest
    doc_id of the class, and that document is kept. Shorter texts are one
    shingle; texts without words are alike only when equal; null is the empty
    text. A null doc_id is an id of its own that comes first. Rows that repeat
    a doc_id are one document, alike to whatever one of its texts is alike to.
    Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), whole_text())
    signed = stored(texts.mapInArrow(sign, "id long, signature binary"), "signatures")
    classes = stored(near_duplicate_classes(texts, signed, percent).groupBy("id").agg(F.min("class_id").alias("class_id")),
                     "classes")
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), F.nullif("class_id", F.lit(NO_ID)).alias("class_id"),
        "class_size", (F.col("id") == F.col("class_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
