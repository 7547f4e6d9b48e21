"""Jobs on products and the order archive over the landed order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import archive, products
from tributary.operators.orders import valid_records
from tributary.plans.orders import VALID_RECORDS_SQL, read_order_feed
from tributary.schemas import ORDER_RECORD
from tributary.session import scratch_path


def product_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each product ties the range together."""
    valid = valid_records(read_order_feed(spark, tables_dir), distinct=False)
    return products.product_importance(valid, scratch_path(spark, "product-importance"))


def product_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that many clients order one after the other."""
    valid = valid_records(read_order_feed(spark, tables_dir), distinct=False)
    return products.product_sequences(valid, scratch_path(spark, "product-sequences"))


def order_archive_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all valid orders, report what lookups cost, and return the whole archive.

    The archive is written to ``orders`` under the output folder, and the share
    of files that the largest clients and days open to ``lookups``.
    """
    out = out_dir or scratch_path(spark, "order-archive")
    archive.archive_orders(read_order_feed(spark, tables_dir), f"{out}/orders")
    stored = spark.read.schema(ORDER_RECORD).parquet(f"{out}/orders")
    archive.file_ranges(stored).write.parquet(f"{out}/files")
    ranges = spark.read.parquet(f"{out}/files")
    costs = archive.lookup_costs(stored, ranges, "client_id").union(archive.lookup_costs(stored, ranges, "placed_date"))
    costs.coalesce(1).write.parquet(f"{out}/lookups")
    return stored


ORDER_ARCHIVE_SQL = VALID_RECORDS_SQL + """
SELECT order_id, client_id, products, placed_date, delivered_date, total_price, rec_key, rec_partition, rec_offset, rec_ts
FROM valid
"""
