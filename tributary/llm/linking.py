"""From shared buckets to checked links: which documents of a bucket are alike enough.

Documents that meet in buckets, directly or through others, form a gathering. The
documents of a gathering go to one task as sets of hashes, once each, and all of
them are compared there exactly; only links that join them up leave the task.
Large gatherings are first held against their hubs, the documents that meet the
most others, since an original is nearer to its copies than they are to each
other. Whatever that leaves outside the largest class is compared with the whole
gathering, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import slices, stored, whole_runs
from tributary.llm.components import components, join_up
from tributary.llm.words import mix, shingle_hashes

#: Signature coordinates that must be equal for two documents to share a bucket.
BAND = 5
#: Documents that are compared with each other at once.
BLOCK = 1024
#: Set elements that are counted at once while documents are compared.
COLUMNS = 4096

Sets = Callable[[pa.Array], list[np.ndarray]]


def band_keys(signatures: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit bucket key per row and band of a matrix of signatures."""
    keys = np.empty((len(signatures), signatures.shape[1] // band), np.uint64)
    for b in range(keys.shape[1]):
        key = np.full(len(signatures), b + 1, np.uint64)
        for column in range(b * band, (b + 1) * band):
            key = mix(key * np.uint64(31) + signatures[:, column].astype(np.uint64))
        keys[:, b] = key
    return keys.view(np.int64)


def band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document and bucket."""
    for batch in batches:
        if batch.num_rows:
            keys = band_keys(np.stack([np.frombuffer(s.as_buffer(), np.uint16) for s in batch.column("signature")]))
            ids = np.repeat(batch.column("id").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["id", "bucket"])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct five-word shingles of every text."""
    shingles, at = shingle_hashes(texts)
    return [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]


def shared_elements(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    elements, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    ours = row < len(left)
    both = (np.bincount(column[ours], minlength=len(elements)) > 0) & (np.bincount(column[~ours], minlength=len(elements)) > 0)
    place = np.cumsum(both) - 1
    row, column = row[both[column]], place[column[both[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for begin in range(0, int(both.sum()), COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        held = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        held[row[a:b], column[a:b] - begin] = 1
        shared += held[: len(left)] @ held[len(left) :].T
    return shared


def compare_cells(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join up what is alike in each cell: asking documents against answering ones, in blocks."""
    for batch in whole_runs(batches, "cell"):
        ids, asks, answers = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "asks", "answers"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("elements")]
        sizes = np.array([len(s) for s in sets])
        cell = batch.column("cell").to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            asking, answering = begin + np.flatnonzero(asks[begin:end]), begin + np.flatnonzero(answers[begin:end])
            links = []
            for i in range(0, len(asking), BLOCK):
                for j in range(0, len(answering), BLOCK):
                    a, b = asking[i : i + BLOCK], answering[j : j + BLOCK]
                    shared = shared_elements([sets[k] for k in a], [sets[k] for k in b])
                    union = sizes[a][:, None] + sizes[b][None, :] - shared
                    x, y = np.nonzero((100 * shared >= percent * union) & (ids[a][:, None] != ids[b][None, :]))
                    links.append(join_up(ids[a[x]], ids[b[y]]))
            if links:
                found.append(join_up(*(np.concatenate(side) for side in zip(*links, strict=True))))
        if found:
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])


def to_sets(batches: Iterator[pa.RecordBatch], sets: Sets) -> Iterator[pa.RecordBatch]:
    """Texts as bytes of their sorted set elements, for every other column as it is."""
    for batch in slices(batches, limit=1 << 20):
        elements = pa.array([s.tobytes() for s in sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cells"), elements], ["id", "cells", "elements"])


def compared(texts: DataFrame, cells: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Links (a, b) within cells. ``cells`` has (id, cell, asks, answers); a text is read once for all its cells."""
    cell = "struct<cell: long, asks: boolean, answers: boolean>"
    placed = stored(cells.groupBy("id").agg(F.collect_list(F.struct("cell", "asks", "answers")).alias("cells")), "cells")
    # a text table never fits a broadcast at full size, so the join is alike at every size
    rows = texts.join(placed.hint("merge"), "id").select("id", "cells", "text").mapInArrow(
        partial(to_sets, sets=sets), f"id long, cells array<{cell}>, elements binary")
    dealt = rows.select("id", "elements", F.inline("cells")).repartition("cell").sortWithinPartitions("cell")
    return stored(dealt.mapInArrow(partial(compare_cells, percent=percent), "a long, b long"), "links")


def hub_cells(members: DataFrame) -> DataFrame:
    """Every document of a large gathering beside the hubs of its buckets, in blocks."""
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("hub"))
    pairs = stored(members.join(hubs, "bucket").select("id", "hub").distinct(), "hubs")
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cell = F.xxhash64("hub", "block").alias("cell")
    answers = pairs.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).select(
        "id", cell, F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    return answers.union(blocks.withColumn("block", every).select(
        F.col("hub").alias("id"), cell, F.lit(True).alias("asks"), F.lit(False).alias("answers")))


def outside_cells(gatherings: DataFrame, links: DataFrame) -> DataFrame:
    """All documents outside the largest class of their gathering beside all documents of it, in blocks."""
    placed = gatherings.join(components(links).withColumnRenamed("label", "class"), "id", "left").withColumn(
        "class", F.coalesce("class", "id"))
    classes = placed.groupBy("label", "class").agg(F.count(F.lit(1)).alias("n"))
    largest = classes.groupBy("label").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.sum("n").alias("all"),
                                           (F.sum("n") - F.max("n")).alias("left")).where("left > 0")
    rows = placed.join(largest, "label").select(
        "label", "id", (F.col("class") != F.col("main")).alias("asks"), F.ceil(F.col("left") / BLOCK).alias("asked"),
        F.ceil(F.col("all") / BLOCK).alias("answering"))

    def dealt(own: str, other: str) -> list:
        mine, theirs = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return [mine.alias(own), theirs.alias(other)]

    cell = F.xxhash64("label", "asked", "answering").alias("cell")
    asking = rows.where("asks").select("label", "id", *dealt("asked", "answering")).select(
        "id", cell, F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    answering = rows.select("label", "id", *dealt("answering", "asked")).select(
        "id", cell, F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    return asking.union(answering)


def linked(members: DataFrame, texts: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """(id, label) of all documents that are linked with another one.

    ``members`` has (bucket, id) and ``texts`` (id, text). Two documents are
    linked if their sets share at least ``percent`` per cent of their union and
    some bucket holds both; label is the smallest id that links lead to.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("head")).where("size > 1")
    shared = stored(members.join(sizes, "bucket"), "members")
    gathered = components(shared.select(F.col("id").alias("a"), F.col("head").alias("b")))
    many = gathered.groupBy("label").agg((F.count(F.lit(1)) > BLOCK).alias("large"))
    gatherings = stored(gathered.join(many, "label"), "gatherings")
    small = gatherings.where("NOT large").select(
        "id", F.xxhash64("label").alias("cell"), F.lit(True).alias("asks"), F.lit(True).alias("answers"))
    large = gatherings.where("large").select("label", "id")
    if large.isEmpty():
        return components(compared(texts, small, sets, percent))
    crowd = stored(shared.join(large.select("id"), "id", "left_semi"), "crowd")
    links = compared(texts, small.union(hub_cells(crowd)), sets, percent)
    return components(links.union(compared(texts, outside_cells(large, links), sets, percent)))


def near_duplicate_classes(texts: DataFrame, signatures: DataFrame, percent: int = 80) -> DataFrame:
    """(id, class_id) for every row of ``signatures``; class_id is the smallest id of the class.

    ``texts`` has (id, text) and ``signatures`` (id, signature), the bytes of
    16-bit coordinates. Documents with equal signatures form one class at once;
    all other links join texts whose sets of shingles are at least ``percent``
    per cent alike. A class is everything that links connect.
    """
    owners = signatures.groupBy("signature").agg(F.min("id").alias("owner"))
    owned = signatures.join(owners, "signature").select("id", "owner")
    members = owners.withColumnRenamed("owner", "id").mapInArrow(band_rows, "id long, bucket long")
    labels = linked(members, texts, shingle_sets, percent)
    found = owned.join(labels.withColumnRenamed("id", "owner"), "owner", "left")
    return found.select("id", F.coalesce("label", "owner").alias("class_id"))
