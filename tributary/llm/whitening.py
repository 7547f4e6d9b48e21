"""Whiten embedding vectors: uncorrelated components of equal spread, largest first.

Sums and the covariance are gathered over all vectors in passes that leave one small
matrix per task. The leading eigenvalues are then found by slicing the spectrum:
by Sylvester's law, the pivots of an LDL' factorisation of the covariance less a
shift tell how many eigenvalues lie above the shift. Counts narrow an interval down
until it holds one eigenvalue, Rayleigh quotient iteration closes in on it, and
counts on either side of the result prove its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import read_table

#: Steps per unit of an entry, and what is added so that all are positive.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Share of the largest entry that a diagonal pivot needs to be stable.
_PIVOT = (1 + 17**0.5) / 8


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``, by the signs of its LDL' pivots.

    Pivots are single diagonal entries, or blocks of two where all of those are
    small; such a block has one eigenvalue of either sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    found = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = int(sizes.diagonal().argmax())
        if sizes[diagonal, diagonal] >= _PIVOT * sizes.max():
            pivot = [diagonal]
            found += bool(rest[diagonal, diagonal] > 0)
        else:
            pivot = sorted(divmod(int(sizes.argmax()), len(rest)))
            found += 1
        others = np.delete(np.arange(len(rest)), pivot)
        block, side = rest[np.ix_(pivot, pivot)], rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)]
        if block.any():
            rest = rest - side.T @ np.linalg.solve(block, side)
            rest = (rest + rest.T) / 2
    return found


def leading(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as columns, each with a positive largest entry."""
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0))
    fine = reach * size * np.finfo(float).eps
    counts: dict[float, int] = {reach + fine: 0, 32 * fine: above(matrix, 32 * fine) if reach else 0}
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for number in range(1, min(most, counts[32 * fine]) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        while True:
            if (counts[low] == number and counts[high] == number - 1) or high - low <= 4 * fine:
                value, vector = _close_in(matrix, (low + high) / 2, vectors, fine)
                # a neighbour outside the interval may attract the iteration; a narrower one keeps it
                if low - 4 * fine <= value <= high + 4 * fine or high - low <= 4 * fine:
                    break
            middle = (low + high) / 2
            counts[middle] = above(matrix, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        if not above(matrix, value + 8 * fine) < number <= above(matrix, value - 8 * fine):
            raise ArithmeticError(f"eigenvalue {number} could not be proved")
        values = np.append(values, value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


def _close_in(matrix: np.ndarray, shift: float, known: np.ndarray, fine: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors already known."""
    def fresh(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = fresh(np.random.default_rng(5).normal(size=len(matrix)))
    value = shift
    for step in range(30):
        try:
            vector = fresh(np.linalg.solve(matrix - value * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = fresh(np.linalg.solve(matrix - (value + fine) * np.eye(len(matrix)), vector))
        if step >= 2:  # the first steps stay at the shift, so that the nearest eigenvalue wins
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= fine:
                break
    return value, vector


def _steps(batch: pa.RecordBatch, width: int | None = None) -> np.ndarray:
    """The whole-numbered vectors of a batch, one per row."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return (np.floor(SCALE * entries) + OFFSET).astype(np.int64).reshape(batch.num_rows, width or -1)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and exact sums of a task's vectors, by their length."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch.column("width").to_numpy()
        for width in np.unique(lengths).tolist():
            steps = _steps(batch.filter(pa.array(lengths == width)), width)
            sums[width] = sums.get(width, 0) + np.append(len(steps), steps.sum(axis=0))
    for width, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(width + 1, width)), pa.array(np.arange(width + 1)), pa.array(total)], ["width", "place", "total"])


def multiply(batches: Iterator[pa.RecordBatch], centre: np.ndarray, turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sum of the products of centred and turned vectors over a task, as one row per entry."""
    total = np.zeros((turn.shape[1], turn.shape[1]))
    for batch in batches:
        moved = (_steps(batch, len(centre)) - centre) @ turn
        total += moved.T @ moved
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])


def covariance(vectors: DataFrame, n: int, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The covariance of all vectors, centred and then turned by a matrix."""
    sums = vectors.mapInArrow(partial(multiply, centre=centre, turn=turn), "place long, total double").groupBy("place").agg(
        F.sum("total").alias("total"))
    return sums.toArrow().sort_by("place")["total"].to_numpy().reshape(turn.shape[1], -1) / n


def whiten_rows(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, turn: np.ndarray,
                explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    """A row for every vector and component."""
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            steps = _steps(batch, len(sums))
            apart = n * steps - sums
            far = (apart.astype(np.float64) ** 2).sum(axis=1) > 9e18
            m = turn.shape[1]
            rows = len(steps)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(rows), m))),
                 pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), rows)), pa.array(np.full(rows * m, n)),
                 pa.array(np.repeat((apart * apart).sum(axis=1), m), mask=np.repeat(far, m)),
                 pa.array(((steps - sums / n) @ turn).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * m, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(embeddings: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """A row for every vector and each of the ``most`` leading components of all vectors.

    Vectors that are null or empty, or that hold null or non-finite entries, are
    left out. So are those of another length than most have (of equally frequent
    lengths the greatest counts). Entries are rounded down to steps of 1/64
    first. Returns vec_id, component (from 1), n (vectors counted), deviation
    (the exact sum of squares of n times the vector's distance from the mean; null
    if it exceeds a long), whitened (the vector's place on the component, of unit
    variance), explained (the component's share of the variance) and
    identity_error (how far the covariance of all whitened values is from the
    identity). Components without variance don't exist, so equal vectors have no
    rows. Rows that repeat a vec_id are whitened one by one; null ids are kept,
    and other columns are ignored.
    """
    entries = F.col(vector).cast("array<double>")
    sound = F.forall(entries, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), entries.alias("vector")).where(
        F.col("vector").isNotNull() & sound & (F.size("vector") > 0))
    totals = vectors.select("vector", F.size("vector").alias("width")).mapInArrow(
        add_up, "width long, place long, total long").groupBy("width", "place").agg(F.sum("total").alias("total"))
    by_width: dict[int, np.ndarray] = {}
    for width, rows in totals.toPandas().groupby("width"):
        by_width[int(width)] = rows.sort_values("place")["total"].to_numpy()
    width = max(by_width, key=lambda w: (by_width[w][0], w), default=0)
    n, sums = (int(by_width[width][0]), by_width[width][1:]) if width else (0, np.zeros(0, np.int64))
    counted = vectors.where(F.size("vector") == width)
    spread = covariance(counted, n, sums / n, np.eye(width)) if n else np.zeros((0, 0))
    values, axes = leading(spread, most)
    turn = axes / np.sqrt(values)
    error = float(np.abs(covariance(counted, n, sums / n, turn) - np.eye(len(values))).max()) if len(values) else 0.0
    return counted.where(F.lit(len(values) > 0)).mapInArrow(
        partial(whiten_rows, n=n, sums=sums, turn=turn, explained=values / np.trace(spread) if n else values, error=error),
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
