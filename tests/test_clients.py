"""Questions about clients: repeat orders, suggestions, and clients in ranges of days."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tests.oracle import assert_same_bag, duckdb_rows
from tributary.operators import clients as ops
from tributary.plans import clients as jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert assert_same_bag(jobs.client_retention_job(spark, tables), tables, jobs.CLIENT_RETENTION_SQL)
    assert assert_same_bag(jobs.client_suggestions_job(spark, tables), tables, jobs.CLIENT_SUGGESTIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clients_in_ranges_are_near_the_exact_number(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(duckdb_rows(tables, jobs.CLIENTS_IN_DATE_RANGE_EXACT_SQL)[1])
    found = dict(map(tuple, jobs.clients_in_date_range_job(spark, tables).collect()))
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - n) <= max(1, 0.1 * n) for day, n in exact.items())


def test_stored_summaries_take_in_new_orders(spark, scratch):
    chooser, start = random.Random(4), dt.date(2024, 2, 20)
    rows = [(chooser.randrange(3000), start + dt.timedelta(days=chooser.randrange(25))) for _ in range(12_000)]
    orders = [spark.createDataFrame(part, "client_id long, placed_date date") for part in (rows[:7000], rows[7000:])]
    for part in (*orders, orders[1]):  # the last orders are added twice
        ops.store_client_summaries(part, f"{scratch}/summaries")
    ranges = [(start, start), (start, start + dt.timedelta(days=24)), (start + dt.timedelta(days=3), start + dt.timedelta(days=11)),
              (start - dt.timedelta(days=9), start - dt.timedelta(days=1))]
    found = ops.clients_in_ranges(spark.read.parquet(f"{scratch}/summaries"),
                                  spark.createDataFrame(ranges, "from_date date, to_date date"))
    found = {(r.from_date, r.to_date): r.est_clients for r in found.collect()}
    assert found.keys() == set(ranges[:3])
    for (first, last), estimate in found.items():
        exact = len({client for client, day in rows if first <= day <= last})
        assert abs(estimate - exact) <= max(1, 0.1 * exact)
