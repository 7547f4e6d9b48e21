"""Order analytics jobs over a folder of tables.

Each ``*_job(spark, tables_dir)`` reads the landed ``order_feed`` under the
declared record schema and returns its result DataFrame. Jobs that publish
results write them under a fresh folder of the session's checkpoint root and
return what they wrote, read back.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(as views named after them); the test suite runs them with DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import orders as ops
from tributary.operators.frequent import frequent_items
from tributary.schemas import ORDER_RECORD
from tributary.session import scratch_path
from tributary.sources.tables import read_table


DAYS_COLUMNS = ["client_id", "order_id", "placed_date", "delivered_date"]


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed order feed under the declared record schema."""
    return read_table(spark, tables_dir, "order_feed", ORDER_RECORD)


def valid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid order records of the feed."""
    return ops.valid_records(read_order_feed(spark, tables_dir))


def client_orders_job(spark: SparkSession, tables_dir: str, client_id: int = 1) -> DataFrame:
    """One client's valid order records, all order columns."""
    return (ops.client_orders(read_order_feed(spark, tables_dir), client_id)
            .select("rec_partition", "rec_offset", "order_id", "client_id", "products",
                    "placed_date", "delivered_date", "total_price"))


def delivery_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery days for every valid order record."""
    feed = read_order_feed(spark, tables_dir)
    return ops.delivery_time(ops.valid_records(feed, columns=DAYS_COLUMNS))


def order_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product element of every valid record."""
    return ops.order_products(valid_feed(spark, tables_dir))


def product_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product element counts per client."""
    return ops.product_counts(ops.valid_elements(read_order_feed(spark, tables_dir)))


def delivery_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and shortest delivery per client (replays need no removal)."""
    return ops.delivery_extremes(ops.valid_records(read_order_feed(spark, tables_dir), distinct=False))


def top_products_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each client's top ``k`` products."""
    return ops.top_products(ops.product_counts(ops.valid_elements(read_order_feed(spark, tables_dir))), k)


def product_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element, order and client counts per product over all clients."""
    return ops.product_popularity(ops.valid_elements(read_order_feed(spark, tables_dir)))


def products_ordered_together_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products most often ordered with it."""
    return ops.products_ordered_together(
        ops.valid_records(read_order_feed(spark, tables_dir), distinct=False), k)


def approx_top_products_job(spark: SparkSession, tables_dir: str,
                            support: float = 0.001, tolerance: float = 0.0005) -> DataFrame:
    """Frequently ordered products with bounded-memory count estimates."""
    elements = ops.valid_elements(read_order_feed(spark, tables_dir)).select("product_id")
    return frequent_items(elements, "product_id", support, tolerance)


def approx_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct products per client."""
    return ops.approx_distinct_products(
        ops.valid_records(read_order_feed(spark, tables_dir), distinct=False))


def delivery_days_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of delivery days."""
    feed = read_order_feed(spark, tables_dir)
    return ops.delivery_days_quantiles(ops.valid_records(feed, columns=DAYS_COLUMNS))


def rekey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record re-keyed by its client id."""
    return ops.rekey(read_order_feed(spark, tables_dir))


def order_feed_validate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split landed records into a clean table and a quarantine table.

    Returns the quarantine: one row per rejected record with its reason.
    """
    out = out_dir or scratch_path(spark, "order-feed-validate")
    feed = read_order_feed(spark, tables_dir)
    ops.valid_records(feed).write.mode("overwrite").parquet(f"{out}/clean")
    ops.quarantine(feed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def order_analytics_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              k: int = 5) -> DataFrame:
    """The whole order analytics run for every client.

    Clean records are written once and every result is computed from that
    table, so the replay removal runs once and later stages restart from
    written data rather than from the raw feed.
    """
    out = out_dir or scratch_path(spark, "order-analytics")
    feed = read_order_feed(spark, tables_dir)
    ops.quarantine(feed).write.mode("overwrite").parquet(f"{out}/quarantine")
    ops.valid_records(feed).write.mode("overwrite").parquet(f"{out}/clean")
    clean = spark.read.schema(ORDER_RECORD).parquet(f"{out}/clean")
    ops.delivery_time(clean).write.mode("overwrite").parquet(f"{out}/delivery_days")
    ops.delivery_extremes(clean).write.mode("overwrite").parquet(f"{out}/extremes")
    ops.product_counts(ops.valid_elements(clean, replays=False)).write.mode("overwrite").parquet(f"{out}/product_counts")
    counts = spark.read.parquet(f"{out}/product_counts")
    ops.top_products(counts, k).write.mode("overwrite").parquet(f"{out}/top_products")
    return spark.read.parquet(f"{out}/top_products")


def client_order_watch_job(spark: SparkSession, tables_dir: str, client_id: int = 1,
                           out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The single-client job: log its orders, publish its extremes and top five.

    Returns the client's orders with delivery days.
    """
    out = out_dir or scratch_path(spark, f"client-{client_id}-watch")
    mine = ops.with_delivery_days(ops.client_orders(read_order_feed(spark, tables_dir), client_id))
    mine.write.mode("overwrite").parquet(f"{out}/orders")
    mine = spark.read.parquet(f"{out}/orders")
    ops.order_log_lines(mine).write.mode("overwrite").text(f"{out}/log")
    ops.delivery_extremes(mine).write.mode("overwrite").parquet(f"{out}/extremes")
    ops.top_products(ops.product_counts(ops.valid_elements(mine, replays=False)), k).write.mode("overwrite").parquet(f"{out}/top_products")
    return mine.select("rec_partition", "rec_offset", "order_id", "placed_date", "delivered_date",
                       "delivery_days")


def client_order_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: records, orders, product elements, spend, delivery days, first and last order."""
    feed = read_order_feed(spark, tables_dir)
    return ops.client_summary(ops.valid_records(
        feed, columns=["client_id", "order_id", "products", "total_price", "placed_date", "delivered_date"]))


def delivery_days_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per client and delivery-day bucket (negative, same day, ..., over 90)."""
    feed = read_order_feed(spark, tables_dir)
    return ops.delivery_days_histogram(ops.valid_records(feed, columns=DAYS_COLUMNS))


def assemble_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested orders built from the flat order, line and part tables."""
    return ops.assemble_orders(read_table(spark, tables_dir, "orders"),
                               read_table(spark, tables_dir, "lineitem"),
                               read_table(spark, tables_dir, "part"))


# Valid distinct records, shared by the SQL statements below.
VALID_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT ON (rec_partition, rec_offset) * FROM order_feed),
valid AS (
  SELECT * FROM recs
  WHERE client_id IS NOT NULL AND products IS NOT NULL AND placed_date IS NOT NULL
    AND delivered_date IS NOT NULL AND total_price IS NOT NULL
    AND len(list_filter(products, lambda p: p.product_id IS NULL)) = 0)
"""

CLIENT_ORDERS_SQL = VALID_RECORDS_SQL + """
SELECT rec_partition, rec_offset, order_id, client_id, products, placed_date, delivered_date,
       total_price
FROM valid WHERE client_id = 1
"""

DELIVERY_TIME_SQL = VALID_RECORDS_SQL + """
SELECT rec_partition, rec_offset, client_id, order_id,
       CAST(delivered_date - placed_date AS BIGINT) AS delivery_days
FROM valid
"""

ORDER_PRODUCTS_SQL = VALID_RECORDS_SQL + """
SELECT rec_partition, rec_offset, CAST(pos - 1 AS BIGINT) AS pos, client_id, order_id,
       products[pos].product_id AS product_id, products[pos].name AS name,
       products[pos].price AS price
FROM (SELECT *, unnest(generate_series(1, len(products))) AS pos FROM valid)
"""

PRODUCT_COUNTS_SQL = VALID_RECORDS_SQL + """
SELECT client_id, product_id, count(*) AS product_count
FROM (SELECT client_id, unnest(products).product_id AS product_id FROM valid)
GROUP BY client_id, product_id
"""

DELIVERY_EXTREMES_SQL = VALID_RECORDS_SQL + """
, d AS (SELECT *, CAST(delivered_date - placed_date AS BIGINT) AS days FROM valid)
SELECT client_id,
       arg_min(order_id, (-days, rec_ts, rec_partition, rec_offset)) AS longest_order_id,
       max(days) AS longest_days,
       arg_min(order_id, (days, rec_ts, rec_partition, rec_offset)) AS shortest_order_id,
       min(days) AS shortest_days
FROM d GROUP BY client_id
"""

TOP_PRODUCTS_SQL = VALID_RECORDS_SQL + """
, counts AS (
  SELECT client_id, product_id, count(*) AS product_count
  FROM (SELECT client_id, unnest(products).product_id AS product_id FROM valid)
  GROUP BY client_id, product_id)
SELECT client_id, rank, product_id, product_count FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY product_count DESC, product_id)
         AS rank
  FROM counts) WHERE rank <= 5
"""

PRODUCT_POPULARITY_SQL = VALID_RECORDS_SQL + """
SELECT product_id, count(*) AS product_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT client_id) AS client_count
FROM (SELECT client_id, order_id, unnest(products).product_id AS product_id FROM valid)
GROUP BY product_id
"""

REKEY_SQL = """
SELECT DISTINCT rec_partition, rec_offset, order_id, rec_key AS old_key,
       CAST(client_id AS VARCHAR) AS new_key
FROM order_feed
"""

ORDER_FEED_REJECTS_SQL = """
SELECT DISTINCT rec_partition, rec_offset, order_id, reason FROM (
  SELECT *, CASE
    WHEN client_id IS NULL THEN 'missing client_id'
    WHEN products IS NULL THEN 'missing products'
    WHEN placed_date IS NULL THEN 'missing placed_date'
    WHEN delivered_date IS NULL THEN 'missing delivered_date'
    WHEN total_price IS NULL THEN 'missing total_price'
    WHEN len(list_filter(products, lambda p: p.product_id IS NULL)) > 0 THEN 'missing product_id'
  END AS reason FROM order_feed) WHERE reason IS NOT NULL
"""

CLIENT_ORDER_WATCH_SQL = VALID_RECORDS_SQL + """
SELECT rec_partition, rec_offset, order_id, placed_date, delivered_date,
       CAST(delivered_date - placed_date AS BIGINT) AS delivery_days
FROM valid WHERE client_id = 1
"""

ASSEMBLE_ORDERS_SQL = """
WITH usable AS (
  SELECT l.l_orderkey, l.l_partkey, p.p_name, l.l_extendedprice, l.l_shipdate
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_shipdate IS NOT NULL AND l.l_extendedprice IS NOT NULL),
per_order AS (
  SELECT l_orderkey,
         list({'product_id': l_partkey, 'name': p_name, 'price': l_extendedprice}
              ORDER BY l_partkey, p_name NULLS FIRST, l_extendedprice) AS products,
         max(l_shipdate) AS last_ship
  FROM usable GROUP BY l_orderkey)
SELECT o.o_orderkey AS order_id, o.o_custkey AS client_id, po.products,
       CAST(o.o_orderdate AS DATE) AS placed_date, CAST(po.last_ship AS DATE) AS delivered_date,
       o.o_totalprice AS total_price
FROM orders o JOIN per_order po ON o.o_orderkey = po.l_orderkey
WHERE o.o_custkey IS NOT NULL AND o.o_orderdate IS NOT NULL AND o.o_totalprice IS NOT NULL
"""

CLIENT_ORDER_SUMMARY_SQL = VALID_RECORDS_SQL + """
SELECT client_id, count(*) AS records, count(DISTINCT order_id) AS orders,
       CAST(sum(len(products)) AS BIGINT) AS product_elements, sum(total_price) AS total_spend,
       avg(delivered_date - placed_date) AS avg_delivery_days,
       min(placed_date) AS first_placed, max(placed_date) AS last_placed
FROM valid GROUP BY client_id
"""

DELIVERY_DAYS_HISTOGRAM_SQL = VALID_RECORDS_SQL + """
SELECT client_id, bucket, count(*) AS records FROM (
  SELECT client_id, CASE
    WHEN delivered_date - placed_date < 0 THEN 'negative'
    WHEN delivered_date - placed_date = 0 THEN 'same day'
    WHEN delivered_date - placed_date <= 7 THEN '1-7'
    WHEN delivered_date - placed_date <= 30 THEN '8-30'
    WHEN delivered_date - placed_date <= 90 THEN '31-90'
    ELSE 'over 90' END AS bucket
  FROM valid) GROUP BY client_id, bucket
"""

PRODUCTS_ORDERED_TOGETHER_SQL = VALID_RECORDS_SQL + """,
items AS (SELECT DISTINCT rec_partition, rec_offset, order_id, unnest(products).product_id AS product_id FROM valid),
pairs AS (SELECT DISTINCT a.order_id, a.product_id, b.product_id AS partner_id
          FROM items a JOIN items b
            ON a.rec_partition = b.rec_partition AND a.rec_offset = b.rec_offset AND a.product_id <> b.product_id),
counted AS (SELECT product_id, partner_id, count(*) AS order_count FROM pairs GROUP BY product_id, partner_id)
SELECT product_id, rank, partner_id, order_count
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, partner_id) AS rank FROM counted)
WHERE rank <= 5
"""
