"""Order analytics as DataFrame transformations.

Every function takes and returns a DataFrame, so the same code serves batch
jobs and streaming queries. Input rows are landed order records (the order
plus ``rec_partition``, ``rec_offset``, ``rec_ts`` and ``rec_key``); a record
is identified by ``(rec_partition, rec_offset)`` and landing replays are exact
copies of it.

Scale notes:

* Validation is a narrow filter, applied before any shuffle.
* Replays are exact copies, so a batch removes them as distinct rows of the
  columns it needs (one hash aggregate; no sort), projecting first so the
  scan reads only those columns. Results that are idempotent under repeats
  (extremes, distinct counts) skip that shuffle altogether.
* Aggregates run partial-then-final, so a hot client or product is folded on
  the map side before it reaches a single reducer.
* Per-client ranking works on aggregated counts (at most one row per client
  and product), and the ``row_number() <= k`` filter lets Spark apply a
  per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.schemas import RECORD_ID

# Reject reasons, in the order the checks are applied.
REJECT_REASONS = [
    ("client_id", "missing client_id"),
    ("products", "missing products"),
    ("placed_date", "missing placed_date"),
    ("delivered_date", "missing delivered_date"),
    ("total_price", "missing total_price"),
]
MISSING_PRODUCT_ID = "missing product_id"


def reject_reason() -> Column:
    """The first failed required-field check of an order record, or null."""
    expr = None
    for column, reason in REJECT_REASONS:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    no_id = F.exists("products", lambda p: p["product_id"].isNull())
    return expr.when(no_id, F.lit(MISSING_PRODUCT_ID))


def is_valid() -> Column:
    """True for an order record whose required fields are all present."""
    checks = [F.col(c).isNotNull() for c, _ in REJECT_REASONS]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return cond & ~F.exists("products", lambda p: p["product_id"].isNull())


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record id, keeping ``columns`` (all when None).

    Landing replays are exact copies, so in batch the distinct rows of the
    projected columns (which include the record id) are the records. A
    stream keeps de-duplication state per record id only.
    """
    cols = records.columns if columns is None else RECORD_ID + [c for c in columns if c not in RECORD_ID]
    if records.isStreaming:
        return records.dropDuplicates(RECORD_ID).select(*cols)
    return records.select(*cols).distinct()


def valid_records(records: DataFrame, distinct: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Valid order records, replays removed unless ``distinct`` is False.

    The filter runs first so that only valid rows are shuffled for the
    de-duplication.
    """
    valid = records.where(is_valid())
    return distinct_records(valid, columns) if distinct else valid


def valid_elements(records: DataFrame, replays: bool = True) -> DataFrame:
    """Product elements of valid records, one row per (record id, pos).

    Replays are removed on the exploded, fixed-width rows, which keeps the
    de-duplication in a hash aggregate instead of sorting whole records.
    Without ``replays``, the records are known to be distinct already.
    """
    elements = records.where(is_valid()).select(
        *RECORD_ID, "client_id", "order_id", F.posexplode("products.product_id").alias("pos", "product_id"))
    return elements.dropDuplicates(RECORD_ID + ["pos"]) if replays else elements


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected records with the reason of their first failed check."""
    rejected = (records.select(*RECORD_ID, "order_id", reject_reason().alias("reason"))
                .where(F.col("reason").isNotNull()))
    return distinct_records(rejected)


def client_orders(records: DataFrame, client_id: int) -> DataFrame:
    """Valid records of one client; the client filter reaches the scan."""
    return valid_records(records.where(F.col("client_id") == F.lit(client_id)))


def with_delivery_days(valid: DataFrame) -> DataFrame:
    """Add signed delivery time in days (zero and negative are kept)."""
    return valid.withColumn(
        "delivery_days", F.datediff("delivered_date", "placed_date").cast("long"))


def delivery_time(valid: DataFrame) -> DataFrame:
    """Record id, client, order and delivery days for each valid record."""
    return (with_delivery_days(valid)
            .select(*RECORD_ID, "client_id", "order_id", "delivery_days"))


def order_products(valid: DataFrame) -> DataFrame:
    """One row per product element; an empty array yields no rows."""
    return (valid.select(*RECORD_ID, "client_id", "order_id",
                         F.posexplode("products").alias("pos", "p"))
            .select(*RECORD_ID, F.col("pos").cast("long").alias("pos"), "client_id", "order_id",
                    F.col("p.product_id").alias("product_id"),
                    F.col("p.name").alias("name"), F.col("p.price").alias("price")))


def product_counts(elements: DataFrame) -> DataFrame:
    """Elements per client and product id; a repeated element counts twice.

    Takes the rows of ``valid_elements``.
    """
    return (elements.groupBy("client_id", "product_id")
            .agg(F.count(F.lit(1)).alias("product_count")))


def delivery_extremes(records: DataFrame) -> DataFrame:
    """Longest and shortest delivery per client, each with its order id.

    Ties go to the earliest record: smallest ``rec_ts``, then partition, then
    offset. Both sides are plain minima over a struct, so repeated copies of
    a record change nothing and the input need not be de-duplicated.
    """
    days = F.datediff("delivered_date", "placed_date").cast("long")
    tie = [F.col("rec_ts"), F.col("rec_partition"), F.col("rec_offset")]
    longest = F.min(F.struct((-days).alias("k"), *tie, F.col("order_id").alias("order_id")))
    shortest = F.min(F.struct(days.alias("k"), *tie, F.col("order_id").alias("order_id")))
    return (records.groupBy("client_id")
            .agg(longest.alias("l"), shortest.alias("s"))
            .select("client_id",
                    F.col("l.order_id").alias("longest_order_id"),
                    (-F.col("l.k")).alias("longest_days"),
                    F.col("s.order_id").alias("shortest_order_id"),
                    F.col("s.k").alias("shortest_days")))


def rank_top(counts: DataFrame, k: int, group: str = "client_id",
             item: str = "product_id", count: str = "product_count") -> DataFrame:
    """The first ``k`` items per group by count descending, then item id.

    ``row_number`` cuts ties at ``k``. The filter sits directly on the
    window output so Spark inserts a partial group limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.desc(count), F.asc(item))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("long").alias("rank"), item, count))


def top_products(counts: DataFrame, k: int = 5) -> DataFrame:
    """Each client's ``k`` most ordered products, ranked 1..k."""
    return rank_top(counts, k)


def product_popularity(elements: DataFrame) -> DataFrame:
    """Per product: elements ordered, distinct orders and distinct clients.

    Takes the rows of ``valid_elements``.
    """
    return (elements.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.countDistinct("client_id").alias("client_count")))


def together_counts(valid: DataFrame) -> DataFrame:
    """Orders that hold both products, for each ordered pair: ``product_id``, ``partner_id``, ``order_count``.

    A re-sent order counts once: its records meet as distinct product sets, of
    which there is normally one, and a pair found in an earlier set of the
    order is left out. The pairs of an order then need no shuffle of their own
    before they are counted, and counting folds them on the map side.
    """
    baskets = (valid.select("order_id", F.array_sort(F.array_distinct("products.product_id")).alias("basket"))
               .where(F.size("basket") > 1)
               .groupBy("order_id").agg(F.collect_set("basket").alias("baskets")))
    seen = F.exists(F.slice("baskets", 1, F.col("nth")),
                    lambda b: F.array_contains(b, F.col("one")) & F.array_contains(b, F.col("other")))
    pairs = (baskets.select("baskets", F.posexplode("baskets").alias("nth", "basket"))
             .select("baskets", "nth", "basket", F.posexplode("basket").alias("at", "one"))
             .select("baskets", "nth", "one",
                     F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("other"))
             .where(~seen)
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("order_count")))
    both = pairs.select("order_count", F.explode(F.array(
        F.struct(F.col("one").alias("product_id"), F.col("other").alias("partner_id")),
        F.struct(F.col("other").alias("product_id"), F.col("one").alias("partner_id")))).alias("p"))
    return both.select("p.product_id", "p.partner_id", "order_count")


def products_ordered_together(valid: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products found most often in the same order."""
    return rank_top(together_counts(valid), k, group="product_id", item="partner_id", count="order_count")


def approx_distinct_products(valid: DataFrame) -> DataFrame:
    """Distinct products per client, counted exactly in two hash aggregations.

    A per-client sketch would keep a fixed-size register set for every
    client in every task (kilobytes each) while most clients order few
    distinct products; shuffling the distinct (client, product) pairs is
    smaller, spreads a very large client over its products, and is exact,
    so it meets any accuracy bound. Repeats do not change the count, so
    replays need no removal. Clients whose arrays are all empty get 0.
    """
    pairs = valid.select("client_id", F.explode_outer("products.product_id").alias("product_id")).distinct()
    return pairs.groupBy("client_id").agg(F.count("product_id").alias("est_distinct"))


def delivery_days_quantiles(valid: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of delivery days; rank error is 1/accuracy."""
    days = F.datediff("delivered_date", "placed_date").cast("long")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (valid.agg(F.percentile_approx(days, qs, accuracy).alias("v"))
            .select(F.posexplode("v").alias("i", "delivery_days"))
            .select(qs[F.col("i")].alias("quantile"), F.col("delivery_days").cast("long")))


def rekey(records: DataFrame) -> DataFrame:
    """Replace each record's key with its client id as decimal text."""
    return (distinct_records(records, ["order_id", "rec_key", "client_id"])
            .select(*RECORD_ID, "order_id", F.col("rec_key").alias("old_key"),
                    F.col("client_id").cast("string").alias("new_key")))


def order_log_lines(with_days: DataFrame) -> DataFrame:
    """One labelled text line per order record, for a text or console sink."""
    return with_days.select(F.format_string(
        "order %d client %d placed %s delivered %s delivery_days %d [%d@%d]",
        "order_id", "client_id", F.col("placed_date").cast("string"),
        F.col("delivered_date").cast("string"), "delivery_days",
        "rec_partition", "rec_offset").alias("value"))


def assemble_orders(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Nested orders from flat order, line and part tables.

    Lines join parts on the part key, are folded into one sorted product
    array per order key (an order's lines form a small, bounded group), and
    the result joins the order headers on the order key.
    """
    usable = (lineitem.where(F.col("l_shipdate").isNotNull() & F.col("l_extendedprice").isNotNull())
              .select("l_orderkey", "l_partkey", "l_shipdate", "l_extendedprice")
              .join(part.select(F.col("p_partkey").alias("l_partkey"), "p_name"), "l_partkey"))
    per_order = (usable.groupBy("l_orderkey")
                 .agg(F.sort_array(F.collect_list(F.struct(
                     F.col("l_partkey").alias("product_id"),
                     F.col("p_name").alias("name"),
                     F.col("l_extendedprice").alias("price")))).alias("products"),
                      F.max("l_shipdate").alias("last_ship")))
    heads = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
                         & F.col("o_totalprice").isNotNull())
    return (heads.join(per_order, heads["o_orderkey"] == per_order["l_orderkey"])
            .select(F.col("o_orderkey").alias("order_id"),
                    F.col("o_custkey").alias("client_id"),
                    "products",
                    F.to_date("o_orderdate").alias("placed_date"),
                    F.to_date("last_ship").alias("delivered_date"),
                    F.col("o_totalprice").alias("total_price")))


def client_summary(valid: DataFrame) -> DataFrame:
    """Per client: records, distinct orders, product elements, spend and delivery days.

    One aggregation over distinct valid records; the distinct order count
    is planned as a shuffle on (client, order) first, so a very large client
    is spread over its orders.
    """
    days = F.datediff("delivered_date", "placed_date")
    return (valid.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("order_id").alias("orders"),
                 F.sum(F.size("products")).cast("long").alias("product_elements"),
                 F.sum("total_price").alias("total_spend"),
                 F.avg(days).alias("avg_delivery_days"),
                 F.min("placed_date").alias("first_placed"),
                 F.max("placed_date").alias("last_placed")))


# Delivery-day buckets: name and inclusive bounds (None: open).
DELIVERY_BUCKETS = [
    ("negative", None, -1),
    ("same day", 0, 0),
    ("1-7", 1, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("over 90", 91, None),
]


def delivery_days_histogram(valid: DataFrame) -> DataFrame:
    """Valid records per client and delivery-day bucket."""
    days = F.datediff("delivered_date", "placed_date")
    bucket = None
    for name, lo, hi in DELIVERY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (valid.select("client_id", bucket.alias("bucket"))
            .groupBy("client_id", "bucket").agg(F.count(F.lit(1)).alias("records")))
