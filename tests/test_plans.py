"""Physical plan checks: work stays in the JVM, limits and filters are pushed down."""

from __future__ import annotations

import pytest

from tests.oracle import plan_text
from tributary.plans import orders, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(orders.top_products_job(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_counts_read_only_needed_columns(spark, small_dir):
    plan = plan_text(orders.product_counts_job(spark, small_dir))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "rec_key" not in schema and "rec_ts" not in schema


def test_sketch_ships_bounded_summaries(spark, small_dir):
    plan = plan_text(text.approx_frequent_tokens_job(spark, small_dir))
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1 and not any(node in plan for node in PYTHON_NODES)
    assert "partial_approx_top_k" in plan and tree.count("Exchange") == 1  # only the tasks' summaries are shuffled
