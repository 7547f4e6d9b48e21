"""Frequent items in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, column: str, support: float, tolerance: float) -> DataFrame:
    """Items occurring at least ``support * N`` times, with estimated counts.

    Guarantees, for ``N`` non-null items and true count ``c``: every item
    with ``c >= support * N`` is listed; none with
    ``c < (support - tolerance) * N`` is listed; each estimate lies within
    ``tolerance * N`` of ``c``.

    One aggregate gives both the sketch and ``N``. A sketch that tracks ``m``
    items is off by at most ``3.5 * N / m``, so ``m`` is chosen to keep that
    below half the tolerance, and half the tolerance is taken off the
    threshold. At most ``1 / (support - tolerance)`` items can pass it.
    """
    tracked = math.ceil(7.0 / tolerance)
    most = math.ceil(1.0 / (support - tolerance))
    summary = (items.where(F.col(column).isNotNull())
               .agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")))
    return (summary.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(support - tolerance / 2.0) * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("est_count")))
