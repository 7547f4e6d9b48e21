"""Running queries equal their batch results across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from tributary.operators import orders as ops
from tributary.operators.formats import framed_orders
from tributary.schemas import ORDER_AVRO_SCHEMA, ORDER_RECORD, TEXT_LINE, TOPIC_RECORD
from tributary.streaming import orders as sorders
from tributary.streaming import text as stext
from tributary.streaming import topics as stopics
from tributary.streaming.runtime import read_parquet_stream, run_to_end

T0 = dt.datetime(2024, 1, 1)


def _orders(n):
    """Made-up order records: skewed clients, replays, empty arrays, bad rows."""
    rows = []
    for i in range(n):
        client = 1 if i % 3 == 0 else i % 11
        products = [(p, f"p{p}", 1.0) for p in range(i % 4)] + [(7, "p7", 2.0)] * (i % 2)
        rows.append((i // 2, client, products, dt.date(2024, 1, 1), dt.date(2024, 1, 1 + i % 20), 1.0,
                     None, i % 2, i, T0 + dt.timedelta(minutes=i % 17)))
    rows += rows[:5]
    rows.append((999, None, [(1, "x", 1.0)], dt.date(2024, 1, 1), dt.date(2024, 1, 2), 1.0, None, 0, 10_000, T0))
    return rows


def _land_in_two(spark, df, folder):
    halves = df.randomSplit([0.5, 0.5], seed=3)
    return [lambda h=h, i=i: h.repartition(2).write.parquet(f"{folder}/half{i}") for i, h in enumerate(halves)]


def _run_twice(spark, df, schema, scratch, start):
    source = f"{scratch}/source"
    for land in _land_in_two(spark, df, source):
        land()
        stream = read_parquet_stream(spark, f"{source}/*", schema, max_files_per_trigger=1)
        queries = start(stream)
        for q in queries if isinstance(queries, list) else [queries]:
            run_to_end(q)


def test_order_analytics_stream_equals_batch(spark, scratch):
    feed = spark.createDataFrame(_orders(300), ORDER_RECORD)
    out = f"{scratch}/out"
    _run_twice(spark, feed, ORDER_RECORD, scratch,
               lambda s: sorders.start_order_analytics(s, out, f"{scratch}/checkpoints", k=3))
    counts = ops.product_counts(ops.valid_elements(feed))
    assert sorted(sorders.counts_table(out).read(spark).collect()) == sorted(counts.collect())
    assert sorted(sorders.top_table(out).read(spark).collect()) == sorted(ops.top_products(counts, 3).collect())
    extremes = ops.delivery_extremes(ops.valid_records(feed, distinct=False))
    assert sorted(sorders.extremes_table(out).read(spark).collect()) == sorted(extremes.collect())


def test_landing_drops_replays_across_restarts(spark, scratch):
    feed = spark.createDataFrame(_orders(120), ORDER_RECORD)
    out = f"{scratch}/out"
    _run_twice(spark, feed, ORDER_RECORD, scratch, lambda s: sorders.land_orders(s, out, f"{scratch}/checkpoint"))
    landed = sorders.read_landed(spark, out).select(*ORDER_RECORD.fieldNames())
    assert sorted(landed.collect()) == sorted(ops.valid_records(feed).collect())
    quarantined = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert [r.reason for r in quarantined.collect()] == ["missing client_id"]


def _topic_rows(n):
    """Made-up records of two topics with keys, a null key and a replayed copy."""
    rows = [(None if i % 5 == 0 else str(i % 3).encode(), f"v{i}".encode(), "topic-a" if i % 2 else "topic-b",
             0, i, T0 + dt.timedelta(seconds=i)) for i in range(n)]
    return rows + rows[:3]


def test_relay_drops_keys_and_merge_keeps_them(spark, scratch):
    log = spark.createDataFrame(_topic_rows(60), TOPIC_RECORD)
    store = f"{scratch}/topics"
    _run_twice(spark, log, TOPIC_RECORD, scratch, lambda s: [
        stopics.start_relay(s, "topic-a", "relayed", store, f"{scratch}/c1"),
        stopics.start_merge(s, ["topic-a", "topic-b"], "merged", store, f"{scratch}/c2")])
    topics = spark.read.parquet(store)
    relayed = topics.where("topic = 'relayed'").collect()
    assert len(relayed) == 30 and all(r.key is None for r in relayed)
    merged = topics.where("topic = 'merged'").select("src_topic", "src_offset", "key", "value").collect()
    expected = log.dropDuplicates(["topic", "partition", "offset"]).select("topic", "offset", "key", "value")
    assert sorted(tuple(r) for r in merged) == sorted(tuple(r) for r in expected.collect())


def test_streamed_stopword_removal_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("f", i, f"the {i}, master,, of") for i in range(40)], TEXT_LINE)
    stop = spark.createDataFrame([("the",)], "token string")
    held = []
    monkeypatch.setattr(type(lines), "persist", lambda df, *level: held.append(df) or df)
    out = f"{scratch}/out"
    _run_twice(spark, lines, TEXT_LINE, scratch,
               lambda s: stext.start_stopword_removal(s, stop, out, f"{scratch}/c"))
    written = sorted(r.value for r in spark.read.text(f"{out}/text").collect())
    assert written == sorted([str(i) for i in range(40)] + ["", "", "", "master", "of"] * 40)
    assert not held


def test_versioned_table_compaction(spark, scratch):
    from tributary.streaming.runtime import VersionedTable
    table = VersionedTable(f"{scratch}/t", ["client_id"], compact_every=2)
    versions = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (3, 31)], [(1, 12)]]
    for batch_id, rows in enumerate(versions):
        table.write(spark.createDataFrame(rows, "client_id long, value long"), batch_id)
        if batch_id == 3:
            table.write(spark.createDataFrame(rows, "client_id long, value long"), batch_id)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, 12), (2, 21), (3, 31)]
    assert os.path.isdir(f"{scratch}/t-snapshots/upto=3")


def test_replayed_batch_replaces_its_own_top_products(spark, scratch):
    table = sorders.top_table(scratch)
    columns = "client_id long, product_id long, product_count long"
    sorders.refresh_top(spark, spark.createDataFrame([(1, 10, 3), (2, 10, 1)], columns), table, 5, 0)
    changed = spark.createDataFrame([(1, 11, 4)], columns)
    for _ in range(2):  # the second time as after a restart
        sorders.refresh_top(spark, changed, table, 5, 1)
        found = {(r.client_id, r.product_id, r.product_count) for r in table.read(spark).collect()}
        assert found == {(1, 11, 4), (1, 10, 3), (2, 10, 1)}


def test_superseded_versions_are_deleted(spark, scratch):
    from tributary.streaming.runtime import VersionedTable
    table = VersionedTable(f"{scratch}/t", ["client_id"], compact_every=5, keep_seconds=0)
    for batch_id in range(40):
        table.write(spark.createDataFrame([(batch_id % 7, batch_id)], "client_id long, value long").coalesce(1), batch_id)
        assert len([f for f in os.listdir(f"{scratch}/t") if f.startswith("batch_id=")]) <= 10
    assert sorted(tuple(r) for r in table.read(spark).collect()) == sorted((b % 7, b) for b in range(33, 40))
    assert len([f for f in os.listdir(f"{scratch}/t-snapshots") if f.startswith("upto=")]) <= 2


def test_a_reader_stays_open_across_snapshots(spark, scratch):
    from tributary.streaming.runtime import VersionedTable
    table, reader = (VersionedTable(f"{scratch}/t", ["client_id"], compact_every=3) for _ in range(2))
    wanted = {}
    for batch_id in range(14):
        wanted[batch_id % 5 if batch_id > 6 else batch_id] = batch_id
        table.write(spark.createDataFrame([(list(wanted)[-1] if batch_id <= 6 else batch_id % 5, batch_id)],
                                          "client_id long, value long").coalesce(1), batch_id)
        assert {r.client_id: r.value for r in reader.read(spark).collect()} == wanted


def test_last_batch_is_replayed_after_a_lost_commit(spark, scratch):
    feed = spark.createDataFrame(_orders(200), ORDER_RECORD)
    feed.repartition(3).write.parquet(f"{scratch}/source")
    out = f"{scratch}/out"
    for attempt in range(2):
        stream = read_parquet_stream(spark, f"{scratch}/source", ORDER_RECORD, max_files_per_trigger=1)
        for query in sorders.start_order_analytics(stream, out, f"{scratch}/checkpoints", k=3):
            run_to_end(query)
        if attempt == 0:
            for name in ("counts", "extremes"):
                commits = f"{scratch}/checkpoints/{name}/commits"
                last = max(int(f) for f in os.listdir(commits) if f.isdigit())
                os.remove(f"{commits}/{last}")
                if os.path.exists(f"{commits}/.{last}.crc"):
                    os.remove(f"{commits}/.{last}.crc")
    counts = ops.product_counts(ops.valid_elements(feed))
    assert sorted(sorders.counts_table(out).read(spark).collect()) == sorted(counts.collect())
    assert sorted(sorders.top_table(out).read(spark).collect()) == sorted(ops.top_products(counts, 3).collect())
    extremes = ops.delivery_extremes(ops.valid_records(feed, distinct=False))
    assert sorted(sorders.extremes_table(out).read(spark).collect()) == sorted(extremes.collect())


def test_framed_orders_give_the_batch_results(spark, scratch):
    feed = spark.createDataFrame(_orders(200), ORDER_RECORD)
    registry = spark.createDataFrame([(10, "orders-value", 1, ORDER_AVRO_SCHEMA)],
                                     "schema_id int, subject string, version int, schema string")
    out = f"{scratch}/out"
    for land in _land_in_two(spark, framed_orders(feed, 10), f"{scratch}/topic"):
        land()
        records = stopics.read_topic_stream(spark, ["orders"], f"{scratch}/topic/*")
        run_to_end(sorders.start_order_decoding(records, registry, f"{scratch}/orders", f"{scratch}/decoding"))
        for query in sorders.start_order_analytics(sorders.read_decoded(spark, f"{scratch}/orders"), out,
                                                   f"{scratch}/checkpoints"):
            run_to_end(query)
    found = {r.client_id: r for r in sorders.client_summary(spark, out).collect()}
    extremes = ops.delivery_extremes(ops.valid_records(feed, distinct=False)).collect()
    assert {r.client_id: tuple(r) for r in extremes} == {c: tuple(r)[:5] for c, r in found.items()}
    best = {}
    for r in ops.top_products(ops.product_counts(ops.valid_elements(feed))).orderBy("client_id", "rank").collect():
        best.setdefault(r.client_id, []).append((r.product_id, r.product_count))
    assert {c: [tuple(p) for p in r.top_products] for c, r in found.items()} == {c: best.get(c, []) for c in found}
    assert [r.error for r in spark.read.parquet(f"{scratch}/orders").where("error IS NOT NULL").collect()] == ["null value"]


def test_each_late_order_raises_one_alert(spark, scratch):
    made_up = [(*row[:4], row[4] + dt.timedelta(days=15 * (row[0] % 3)), *row[5:]) for row in _orders(200)]
    resent = [(*row[:8], row[8] + 50_000, row[9]) for row in made_up[::4]]
    records = spark.createDataFrame(made_up + resent, ORDER_RECORD)
    _run_twice(spark, records, ORDER_RECORD, scratch,
               lambda s: sorders.start_late_alerts(s, f"{scratch}/alerts", f"{scratch}/checkpoint", days=30))
    wanted = {(row[0], row[1], row[3], row[4], (row[4] - row[3]).days) for row in made_up
              if row[1] is not None and (row[4] - row[3]).days > 30}
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert len(found) == len(wanted) > 10 and set(found) == wanted
