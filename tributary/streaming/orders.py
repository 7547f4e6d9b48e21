"""Running order analytics over a stream of landed order records.

The same DataFrame operators as the batch jobs run per micro-batch; Spark
keeps the aggregation state in the checkpoint. No time windows or state
expiry are applied: every result covers the whole history, so a record that
arrives weeks late still counts. Replays are removed with streaming
de-duplication on the record id, whose state grows with the number of
records; large deployments should use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import orders as ops
from tributary.operators.formats import order_records
from tributary.schemas import ORDER_RECORD, RECORD_ID
from tributary.streaming.runtime import VersionedTable, batch_writer, read_parquet_stream, start

TOP_ARRAY = "array<struct<product_id:bigint,product_count:bigint>>"


def land_orders(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land distinct records: valid ones to ``out/clean``, rejects to ``out/quarantine``.

    Each micro-batch writes its own folder, so a replayed batch overwrites
    what it wrote before instead of adding to it.
    """
    distinct = records.dropDuplicates(RECORD_ID)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(ops.is_valid()).write.mode("overwrite").parquet(f"{out}/clean/batch_id={batch_id}")
        (batch.select(*RECORD_ID, "order_id", ops.reject_reason().alias("reason"))
         .where("reason IS NOT NULL")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))

    return start(distinct.writeStream.foreachBatch(batch_writer(write)), checkpoint, trigger)


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The clean records landed so far."""
    return spark.read.parquet(f"{out}/clean").drop("batch_id")


def start_order_decoding(records: DataFrame, registry: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Decode framed Avro orders from a topic by their registered writer schema.

    Each value is decoded once, into ``out/rejected=false`` or, with a reason
    and the raw value, into ``out/rejected=true``. The running analytics then
    read the decoded records as a stream (``read_decoded``).
    """
    decoded = order_records(records, registry).withColumn("rejected", F.col("error").isNotNull())
    return start(decoded.writeStream.format("parquet").option("path", out).partitionBy("rejected"), checkpoint, trigger)


def read_decoded(spark: SparkSession, out: str) -> DataFrame:
    """The decoded order records as a stream."""
    schema = T.StructType(ORDER_RECORD.fields + [T.StructField("rejected", T.BooleanType())])
    return read_parquet_stream(spark, out, schema).where(~F.col("rejected")).drop("rejected")


def client_summary(spark: SparkSession, out: str) -> DataFrame:
    """One row per client from the result tables: extremes and the top products as an array."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "product_id", "product_count")))
    top = top_table(out).read(spark).groupBy("client_id").agg(ranked.alias("ranked"))  # k rows per client
    products = F.transform("ranked", lambda r: F.struct(r["product_id"].alias("product_id"),
                                                        r["product_count"].alias("product_count")))
    extremes = extremes_table(out).read(spark)
    return (extremes.join(top, "client_id", "left")
            .select(*extremes.columns, F.coalesce(products, F.array().cast(TOP_ARRAY)).alias("top_products")))


def running_counts(records: DataFrame) -> DataFrame:
    """Per client and product element counts over distinct valid records."""
    distinct = records.where(ops.is_valid()).dropDuplicates(RECORD_ID)
    return (distinct.select("client_id", F.explode("products.product_id").alias("product_id"))
            .groupBy("client_id", "product_id").agg(F.count(F.lit(1)).alias("product_count")))


def counts_table(out: str) -> VersionedTable:
    """The running product counts, per client and product."""
    return VersionedTable(f"{out}/product_counts", ["client_id", "product_id"])


def top_table(out: str) -> VersionedTable:
    """The running top products, one version per changed client."""
    return VersionedTable(f"{out}/top_products", ["client_id"])


def extremes_table(out: str) -> VersionedTable:
    """The running longest and shortest delivery per client."""
    return VersionedTable(f"{out}/extremes", ["client_id"])


def refresh_top(spark: SparkSession, changed: DataFrame, table: VersionedTable, k: int, batch_id: int) -> None:
    """Re-rank the clients whose counts changed, from their old top-k and the new counts.

    Counts only grow, so a product outside a client's top-k that did not
    change cannot enter it; the old top-k plus the changed counts hold every
    candidate.
    """
    clients = changed.select("client_id").distinct()
    candidates = changed.select("client_id", "product_id", "product_count")
    previous = table.read(spark, before=batch_id)
    if previous is not None:
        kept = previous.join(clients, "client_id", "left_semi").select(*candidates.columns)
        candidates = candidates.unionByName(kept)
    best = candidates.groupBy("client_id", "product_id").agg(F.max("product_count").alias("product_count"))
    table.write(ops.top_products(best, k), batch_id)


def start_product_counts(records: DataFrame, out: str, checkpoint: str, k: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep product counts (and, with ``k``, each client's top-k) current.

    Each micro-batch emits only the counts that changed.
    """
    spark = records.sparkSession
    counts, top = counts_table(out), top_table(out)

    def write(changed: DataFrame, batch_id: int) -> None:
        counts.write(changed, batch_id)
        if k:
            refresh_top(spark, changed, top, k, batch_id)

    return start(running_counts(records).writeStream.outputMode("update")
                 .foreachBatch(batch_writer(write)), checkpoint, trigger)


def start_delivery_extremes(records: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep each client's longest and shortest delivery in a readable table."""
    table = extremes_table(out)
    extremes = ops.delivery_extremes(records.where(ops.is_valid()))
    return start(extremes.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: table.write(df, batch_id)), checkpoint, trigger)


def start_order_analytics(records: DataFrame, out: str, checkpoints: str, k: int = 5,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """The whole running analytics: counts with top-k, and extremes."""
    return [start_product_counts(records, out, f"{checkpoints}/counts", k, trigger),
            start_delivery_extremes(records, out, f"{checkpoints}/extremes", trigger)]


def start_late_alerts(records: DataFrame, out: str, checkpoint: str, days: int = 30,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write one alert for every order that took more than ``days`` days, in the batch that brings it.

    An order that is sent again with the same client and dates raises no
    second alert, however late it comes, so the state keeps one key per late
    order and nothing of the others. The sink lists the files of each finished
    batch, so a batch that is repeated after a failure adds no alert.
    """
    late = ops.with_delivery_days(records.where(ops.is_valid())).where(F.col("delivery_days") > days)
    alerts = (late.select("order_id", "client_id", "placed_date", "delivered_date", "delivery_days")
              .dropDuplicates(["order_id", "client_id", "placed_date", "delivered_date"]))
    return start(alerts.writeStream.format("parquet").option("path", out), checkpoint, trigger)
