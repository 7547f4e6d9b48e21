"""Questions about clients over valid order records.

No result here depends on repeats of a record, so replays need no removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.orders import products_ordered_together, rank_top

# Registers per summary, as a power of two: a standard error of about 1.6 %.
SKETCH_SIZE = 12


def client_retention(valid: DataFrame) -> DataFrame:
    """Per month of a first order: how many of those clients ordered in each later month.

    A client's months are folded into one set, which the calendar bounds, so
    a client with very many orders is mostly folded before the shuffle.
    """
    months = (valid.groupBy("client_id").agg(F.collect_set(F.trunc("placed_date", "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("long")
    active = months.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("clients"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("clients"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("clients") / F.col("cohort_size"))


def client_suggestions(valid: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` products that a client hasn't ordered, by how often they go with its own.

    Each own product brings its ``k`` best partners and itself with a mark.
    One aggregation then adds up the scores and leaves out what is marked, so
    no second join with the own products is needed.
    """
    partners = (products_ordered_together(valid, k).groupBy("product_id")
                .agg(F.collect_list(F.struct(F.col("partner_id").alias("product_id"), F.col("order_count").alias("score"),
                                             F.lit(False).alias("own"))).alias("partners")))
    own = valid.select("client_id", F.explode("products.product_id").alias("product_id")).distinct()
    itself = F.array(F.struct("product_id", F.lit(0).cast("long").alias("score"), F.lit(True).alias("own")))
    offers = (own.join(partners, "product_id", "left")
              .select("client_id", F.explode(F.concat(itself, F.coalesce("partners", F.array()))).alias("offer")))
    scores = (offers.groupBy("client_id", "offer.product_id")
              .agg(F.sum("offer.score").alias("score"), F.max("offer.own").alias("own")).where(~F.col("own")))
    return rank_top(scores, k, count="score")


def summarize_clients(valid: DataFrame) -> DataFrame:
    """One small summary of the clients of each day (``placed_date``, ``clients``)."""
    return valid.groupBy("placed_date").agg(F.hll_sketch_agg("client_id", SKETCH_SIZE).alias("clients"))


def store_client_summaries(valid: DataFrame, path: str) -> None:
    """Add the summaries of new orders to those stored at ``path``.

    Summaries of one day merge when they are read. Orders that are added
    twice, as after a failed run, change nothing.
    """
    summarize_clients(valid).write.mode("append").parquet(path)


def clients_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimate the different clients in each range of days, both ends included.

    ``ranges`` holds ``from_date`` and ``to_date``. Only summaries are read,
    merged to one per day first. Ranges without orders have no row.
    """
    days = summaries.groupBy("placed_date").agg(F.hll_union_agg("clients").alias("clients"))
    wanted = (ranges.select("from_date", "to_date").distinct()
              .withColumn("placed_date", F.explode(F.sequence("from_date", "to_date"))))
    return (wanted.join(days, "placed_date").groupBy("from_date", "to_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("est_clients")))
