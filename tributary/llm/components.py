"""Connected components of links between ids, in few rounds of shrinking size.

In every round each id is replaced by the linked id, or itself, that comes first
in an order drawn anew for the round. That keeps components apart and whole, and
at least a quarter of the ids vanish on average, whatever the links look like:
a long chain takes as few rounds as a star. What is left after a few rounds fits
in one task, and the replacements are followed back from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored

#: Links that one task joins up at once; more than these shrink in rounds first.
LINKS = 1 << 20


def join_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of the links (a, b), and the smallest id that each is linked with, directly or not."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(ids))
    x, y = place[: len(a)], place[len(a) :]
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
        x, y = root[x], root[y]
        apart = x != y
        x, y = x[apart], y[apart]
    return ids, ids[root]


def join_up_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, label) of all links that the task gets."""
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if links:
        ids, labels = join_up(*(np.concatenate(side) for side in zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(labels)], ["id", "label"])


def _different(a: str | Column, b: str | Column, links: DataFrame) -> DataFrame:
    """Each link between two different ids once, the smaller id first."""
    return links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()


def components(links: DataFrame, limit: int = LINKS) -> DataFrame:
    """(id, label) of every id that the (a, b) rows link with another; label is the smallest id of its component."""
    links = stored(_different("a", "b", links), "links")
    rounds: list[DataFrame] = []
    while links.count() > limit:
        order = [F.xxhash64(F.lit(len(rounds)), c) for c in "ab"]
        both = links.select("a", F.struct(order[1].alias("rank"), F.col("b").alias("id")).alias("near")).union(
            links.select("b", F.struct(order[0].alias("rank"), F.col("a").alias("id")).alias("near")))
        first = F.min("near")
        moved = both.groupBy(F.col("a").alias("id")).agg(first.alias("near")).select("id", F.when(
            F.col("near.rank") < F.xxhash64(F.lit(len(rounds)), "id"), F.col("near.id")).otherwise(F.col("id")).alias("next"))
        rounds.append(stored(moved, "moved"))
        to_a = rounds[-1].select(F.col("id").alias("a"), F.col("next").alias("next_a"))
        to_b = rounds[-1].select(F.col("id").alias("b"), F.col("next").alias("next_b"))
        links = stored(_different("next_a", "next_b", links.join(to_a, "a").join(to_b, "b")), "links")
    found = links.coalesce(1).mapInArrow(join_up_rows, "id long, label long")
    if not rounds:
        return found
    for moved in reversed(rounds):
        root = found.select(F.col("id").alias("next"), "label")
        found = stored(moved.join(root, "next", "left").select("id", F.coalesce("label", "next").alias("label")), "found")
    smallest = found.groupBy("label").agg(F.min("id").alias("least"))
    return found.join(smallest, "label").select("id", F.col("least").alias("label"))
