"""Order analytics: hand-built edge cases and SQL cross-checks on the tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_bag, duckdb_rows, plan_text
from tributary.operators import orders as ops
from tributary.operators.frequent import frequent_items
from tributary.plans import orders as jobs
from tributary.schemas import ORDER_RECORD

D = dt.date
TS = dt.datetime(2024, 1, 1)


def _rec(seq, order_id, client_id, pids, placed, delivered, partition=0, offset=None, total=1.0):
    products = None if pids is None else [(p, f"p{p}", float(p)) for p in pids]
    return (order_id, client_id, products, placed, delivered, total, str(client_id),
            partition, seq if offset is None else offset, TS + dt.timedelta(seconds=seq))


# Invented orders covering a leap day, a year boundary, a tie, an empty array,
# a negative delivery time and a re-sent order.
EDGE_ORDERS = [
    _rec(1, 30, 1, [1, 2, 2], D(2024, 2, 27), D(2024, 3, 1)),
    _rec(2, 20, 1, [3, 4], D(2023, 12, 25), D(2024, 1, 4)),
    _rec(3, 10, 1, [5, 6, 7], D(2024, 1, 1), D(2024, 1, 11)),
    _rec(4, 40, 2, [9, 9, 9, 9], D(2024, 1, 1), D(2024, 3, 1)),
    _rec(5, 50, 1, [], D(2024, 1, 5), D(2024, 1, 3)),
    _rec(6, 60, 1, [7], D(2024, 1, 1), D(2024, 1, 1)),
    _rec(7, 60, 1, [7], D(2024, 1, 1), D(2024, 1, 1)),
]


@pytest.fixture()
def edge(spark):
    replay = EDGE_ORDERS[0]
    bad = [_rec(8, 70, None, [1], D(2024, 1, 1), D(2024, 1, 2)),
           _rec(9, 71, 3, None, D(2024, 1, 1), D(2024, 1, 2)),
           (72, 3, [(None, "x", 1.0)], D(2024, 1, 1), D(2024, 1, 2), 1.0, "k", 0, 10, TS)]
    return spark.createDataFrame(EDGE_ORDERS + [replay] + bad, ORDER_RECORD)


def test_top_products_cut_at_five(edge):
    top = ops.top_products(ops.product_counts(ops.valid_elements(edge)), 5)
    rows = [(r.rank, r.product_id, r.product_count) for r in top.where("client_id = 1").orderBy("rank").collect()]
    assert rows == [(1, 7, 3), (2, 2, 2), (3, 1, 1), (4, 3, 1), (5, 4, 1)]
    assert [(r.product_id, r.product_count) for r in top.where("client_id = 2").collect()] == [(9, 4)]
    assert top.where("client_id = 3").count() == 0


def test_extremes_ties_go_to_earliest(edge):
    ext = {r.client_id: r for r in ops.delivery_extremes(ops.valid_records(edge, distinct=False)).collect()}
    assert (ext[1].longest_order_id, ext[1].longest_days) == (20, 10)
    assert (ext[1].shortest_order_id, ext[1].shortest_days) == (50, -2)
    assert (ext[2].longest_order_id, ext[2].shortest_order_id) == (40, 40)
    assert 3 not in ext


def test_quarantine_reasons(edge):
    reasons = {r.order_id: r.reason for r in ops.quarantine(edge).collect()}
    assert reasons == {70: "missing client_id", 71: "missing products", 72: "missing product_id"}


def test_replay_counts_once_resend_counts_again(edge):
    counts = {(r.client_id, r.product_id): r.product_count
              for r in ops.product_counts(ops.valid_elements(edge)).collect()}
    assert counts[(1, 2)] == 2 and counts[(1, 7)] == 3


def test_order_products_positions(edge):
    rows = ops.order_products(ops.valid_records(edge)).where("order_id = 30").orderBy("pos").collect()
    assert [(r.pos, r.product_id) for r in rows] == [(0, 1), (1, 2), (2, 2)]
    assert ops.order_products(ops.valid_records(edge)).where("order_id = 50").count() == 0


def test_delivery_days_signed(edge):
    days = {r.order_id: r.delivery_days for r in ops.delivery_time(ops.valid_records(edge)).collect()}
    assert days[30] == 3 and days[50] == -2 and days[60] == 0


def test_result_does_not_depend_on_partitioning(edge):
    a = ops.top_products(ops.product_counts(ops.valid_elements(edge)), 5)
    b = ops.top_products(ops.product_counts(ops.valid_elements(edge.repartition(7))), 5)
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("job,sql", [
    (jobs.client_orders_job, jobs.CLIENT_ORDERS_SQL),
    (jobs.delivery_time_job, jobs.DELIVERY_TIME_SQL),
    (jobs.order_products_job, jobs.ORDER_PRODUCTS_SQL),
    (jobs.product_counts_job, jobs.PRODUCT_COUNTS_SQL),
    (jobs.delivery_extremes_job, jobs.DELIVERY_EXTREMES_SQL),
    (jobs.top_products_job, jobs.TOP_PRODUCTS_SQL),
    (jobs.product_popularity_job, jobs.PRODUCT_POPULARITY_SQL),
    (jobs.products_ordered_together_job, jobs.PRODUCTS_ORDERED_TOGETHER_SQL),
    (jobs.rekey_job, jobs.REKEY_SQL),
    (jobs.order_feed_validate_job, jobs.ORDER_FEED_REJECTS_SQL),
    (jobs.order_analytics_batch_job, jobs.TOP_PRODUCTS_SQL),
    (jobs.client_order_watch_job, jobs.CLIENT_ORDER_WATCH_SQL),
    (jobs.assemble_orders_job, jobs.ASSEMBLE_ORDERS_SQL),
    (jobs.client_order_summary_job, jobs.CLIENT_ORDER_SUMMARY_SQL),
    (jobs.delivery_days_histogram_job, jobs.DELIVERY_DAYS_HISTOGRAM_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_same_bag(job(spark, tables), tables, sql)


def test_sketches_meet_their_bounds(spark, medium_dir):
    exact = {r[0]: r[1] for r in duckdb_rows(medium_dir, jobs.PRODUCT_POPULARITY_SQL)[1]}
    n = sum(exact.values())
    est = {r.product_id: r.est_count for r in jobs.approx_top_products_job(spark, medium_dir).collect()}
    for p, c in exact.items():
        if c >= 0.001 * n:
            assert p in est
        if c < 0.0005 * n:
            assert p not in est
    for p, e in est.items():
        assert abs(e - exact[p]) <= 0.0005 * n


def test_frequent_items_with_more_items_than_counters(spark):
    # Numbers below 50 make up a third of the rows; the rest are all different.
    items = spark.range(0, 300_000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(F.col("id") + 50).alias("n"))
    found = frequent_items(items, "n", support=0.005, tolerance=0.0025)
    assert "Python" not in plan_text(found)
    rows = {r.n: r.est_count for r in found.collect()}
    assert sorted(rows) == list(range(50))
    assert all(abs(count - 2000) <= 0.0025 * 300_000 for count in rows.values())


def test_products_of_a_changed_order_count_once(spark):
    # An order that was sent again with one product more, and replayed.
    first = _rec(1, 1, 1, [1, 2], D(2024, 1, 1), D(2024, 1, 2))
    rows = [first, first, _rec(2, 1, 1, [2, 1, 3, 3], D(2024, 1, 1), D(2024, 1, 2)),
            _rec(3, 2, 1, [1, 2], D(2024, 1, 1), D(2024, 1, 2)), _rec(4, 3, 1, [4], D(2024, 1, 1), D(2024, 1, 2))]
    found = ops.products_ordered_together(ops.valid_records(spark.createDataFrame(rows, ORDER_RECORD)), k=2)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 1), (3, 1, 1, 1), (3, 2, 2, 1)]


def test_distinct_products_estimate(spark, medium_dir):
    _, rows = duckdb_rows(medium_dir, jobs.VALID_RECORDS_SQL + """
        SELECT client_id, count(DISTINCT p.product_id) FROM (
          SELECT client_id, unnest(CASE WHEN len(products) = 0 THEN [NULL] ELSE products END) AS p
          FROM valid) GROUP BY client_id""")
    exact = dict(rows)
    est = {r.client_id: r.est_distinct for r in jobs.approx_distinct_products_job(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
    assert close >= 0.9 * len(exact)


def test_quantiles_rank_error(spark, medium_dir):
    _, rows = duckdb_rows(medium_dir, jobs.DELIVERY_TIME_SQL)
    days = sorted(r[4] for r in rows)
    n = len(days)
    for r in jobs.delivery_days_quantiles_job(spark, medium_dir).collect():
        lo = sum(d < r.delivery_days for d in days)
        hi = sum(d <= r.delivery_days for d in days)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_client_filter_reaches_scan(spark, small_dir):
    plan = plan_text(jobs.client_orders_job(spark, small_dir))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(client_id,1)" in pushed
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_histogram_buckets(edge):
    rows = {(r.client_id, r.bucket): r.records
            for r in ops.delivery_days_histogram(ops.valid_records(edge)).collect()}
    assert rows == {(1, "1-7"): 1, (1, "8-30"): 2, (1, "negative"): 1, (1, "same day"): 2, (2, "31-90"): 1}
