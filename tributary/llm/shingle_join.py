"""Exact similarity join of documents by their word shingles, over groups of equal prefixes.

Two sets can only be alike enough if their rarest elements meet: each set's prefix
holds one element more than it may have beside the other set. Documents whose
prefix and size are equal form one group, and groups meet where they share an
element of their prefixes and are of like size. Only then are groups taken apart
and their documents compared in full.

Counting how rare every shingle of a corpus is would cost more than all the rest.
So a fixed quarter of all shingles, chosen by their hashes, first tells which
documents can have a partner at all: one that is alike enough shares all but a few
of them. The others are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, stored, whole_runs, whole_text
from tributary.llm.linking import linked
from tributary.llm.words import mix, run_hashes, span_hashes, text_bytes, token_spans
from tributary.sources.tables import read_table

#: Words in a shingle.
SIZE = 4
#: Hashes below this belong to the quarter that is counted first.
QUARTER = np.uint64(1 << 62)
#: Stands for a null doc_id while documents are linked.
NO_ID = -(1 << 63)
#: All bytes but white space are parts of words.
_WORDS = np.ones(256, np.uint8)
_WORDS[[0x20, *range(0x09, 0x0E)]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of the distinct shingles of every text; none for a text without words."""
    raw, starts = text_bytes(texts)
    first, last = token_spans(raw, starts, _WORDS)
    at = np.searchsorted(first, starts)
    runs, bounds = run_hashes(span_hashes(_LOWER[raw], first, last), at, SIZE)
    return [np.unique(runs[a:b]) if n else runs[:0]
            for a, b, n in zip(bounds[:-1], bounds[1:], np.diff(at), strict=True)]


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of every text's set, and those of its elements that are counted first."""
    for batch in slices(batches):
        sets = shingle_sets(batch.column("text"))
        whole = np.array([mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] for s in sets], np.uint64)
        low = pa.array([s[: np.searchsorted(s, QUARTER)].tobytes() for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole.view(np.int64)), low],
            ["id", "n", "whole", "low"])


def spare(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of its elements a set may have that a set alike enough lacks."""
    return (100 - percent) * n // 100


def offer(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Elements to be met elsewhere, and for each set what it has met here less what it must meet.

    An element that several sets of the batch have is sent once for all of them.
    """
    for batch in batches:
        whole, n = batch.column("whole").to_numpy(), batch.column("n").to_numpy()
        low = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column("low")]
        sizes = np.array([len(s) for s in low], np.int64)
        owner = np.repeat(np.arange(len(low)), sizes)
        elements, first, which, times = np.unique(np.concatenate([*low, np.zeros(0, np.int64)]), return_index=True,
                                                  return_inverse=True, return_counts=True)
        met = np.bincount(owner[times[which] > 1], minlength=len(low)) - np.maximum(sizes - spare(n, percent), 0)
        sender = pa.array(whole[owner[first]], mask=times > 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([elements, whole])), pa.concat_arrays([sender, pa.array(whole)]),
             pa.array(np.concatenate([np.zeros(len(elements), np.int64), met])),
             pa.array(np.arange(len(elements) + len(whole)) < len(elements))], ["key", "whole", "met", "element"])


def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One more for every set whose element has come from elsewhere too, and the sets' own numbers as they are."""
    for batch in whole_runs(batches, "key"):
        element = batch.column("element").to_numpy(zero_copy_only=False)
        own = batch.filter(pa.array(~element))
        offered = batch.filter(pa.array(element))
        key = offered.column("key").to_numpy()
        same = key[1:] == key[:-1]
        shared = np.append(same, False) | np.append(False, same) if len(key) else np.zeros(0, bool)
        found = offered.column("whole").filter(pa.array(shared)).drop_null()
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([own.column("whole"), found]),
             pa.concat_arrays([own.column("met"), pa.array(np.ones(len(found), np.int64))])], ["whole", "met"])


def as_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of texts as bytes."""
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())], ["id", "text"])


def element_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document and element."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = read_elements(part.column("text"))
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("id").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                 pa.array(np.concatenate(sets).view(np.int64))], ["id", "n", "element"])


def read_elements(column: pa.Array) -> list[np.ndarray]:
    """Sets from their bytes."""
    return [np.frombuffer(s.as_buffer(), np.uint64) for s in column]


def candidates(units: DataFrame, percent: int) -> DataFrame:
    """The sets (whole, owner) that share enough of the counted quarter with others to have a partner."""
    offered = units.mapInArrow(partial(offer, percent=percent), "key long, whole long, met long, element boolean")
    met = offered.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "whole long, met long")
    enough = met.groupBy("whole").agg(F.sum("met").alias("met")).where("met >= 0").select("whole")
    return units.select("whole", "owner").join(enough, "whole", "left_semi")


def prefix_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, id): documents of equal prefix and size together, and one of each group beside groups that it may be like."""
    elements = sets.mapInArrow(element_rows, "id long, n long, element long")
    shared = elements.groupBy("element").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = elements.join(shared, "element").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "element"))).alias("shared"))
    # elements of one document alone are the rarest; they fill the prefix first
    room = F.expr(f"{100 - percent} * n div 100 + 1 - (n - size(shared))").cast("int")
    prefixes = stored(ranked.withColumn("room", room).where("room > 0").select(
        "id", "n", F.slice("shared.element", 1, F.col("room")).alias("prefix")), "prefixes")
    own = F.xxhash64("n", "prefix").alias("bucket")
    heads = prefixes.groupBy("n", "prefix").agg(F.min("id").alias("id"))
    # sizes of sets that are alike enough differ by one step at most
    step = F.floor(F.log(F.col("n").cast("double")) / (math.log(100 / percent) + 1e-9))
    near = heads.withColumn("step", F.explode(F.array(step, step + 1))).select("id", "step", F.explode("prefix").alias("element"))
    return prefixes.select(own, "id").union(near.select(F.xxhash64("element", "step").alias("bucket"), "id"))


def shingle_components(documents: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs of anything but white space, with A to Z in lower case. A
    document's set holds its distinct runs of four words, or all its words as
    one run if they are fewer. Two documents are linked if their sets share at
    least ``percent`` per cent of their union; component_id is the smallest
    doc_id that links lead to. Texts that are null, empty or without words have
    an empty set and are linked with nothing. A null doc_id is an id of its own
    that comes first. Rows that repeat a doc_id give one row, with the largest
    set and the smallest component of its texts. Other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), whole_text())
    measured = stored(texts.mapInArrow(measure, "id long, n long, whole long, low binary"), "measured")
    units = stored(measured.where("n > 0").groupBy("whole").agg(
        F.min(F.struct("id", "n", "low")).alias("unit")).select("whole", "unit.n", "unit.low", F.col("unit.id").alias("owner")), "units")
    chosen = stored(candidates(units, percent).select(F.col("owner").alias("id")).distinct(), "chosen")
    # a text table never fits a broadcast at full size, so the join is alike at every size
    sets = stored(texts.join(chosen.hint("merge"), "id").mapInArrow(as_elements, "id long, text binary"), "sets")
    labels = linked(prefix_groups(sets, percent), sets, read_elements, percent)
    owners = units.select("whole", "owner").join(labels.withColumnRenamed("id", "owner"), "owner", "left").select(
        "whole", F.coalesce("label", "owner").alias("component"))
    found = measured.select("id", "n", "whole").join(owners, "whole", "left").groupBy("id").agg(
        F.max("n").alias("n_shingles"), F.min(F.coalesce("component", "id")).alias("component"))
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
                        F.nullif("component", F.lit(NO_ID)).alias("component_id"))


def shingle_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents with nearly the same word shingles, among all documents."""
    return shingle_components(read_table(spark, tables_dir, "documents"))
