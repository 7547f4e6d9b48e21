"""Products across all clients: how they tie the range together, and in which order they are bought.

Both jobs go in rounds. Each round is written under ``path``, a folder that
every executor can reach, and read back, so a lost executor costs one round
at most and no plan grows with the rounds. Repeats of a record change nothing,
so replays need no removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.orders import together_counts


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def product_importance(valid: DataFrame, path: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Score every product by the products it is ordered with, links to important ones counting for more.

    A product passes ``damping`` of its score on to its partners, by how many
    orders they share, and all products get an equal part of the rest. Scores
    add up to 1. Products that are never ordered with another have no row.

    Links count alike in both directions, so without the equal part a score
    would be the product's share of all links. What is worked out here is the
    ratio to that share: its limit is where averaging the partners' ratios
    changes nothing more. Rounds go beyond the plain average by Chebyshev's
    weights, which takes a third of the rounds where products form separate
    groups. They end when no score can be further than ``tolerance``, as a part
    of itself, from its limit.
    """
    links = _written(together_counts(valid), f"{path}/links")
    ratios = _written(links.groupBy("product_id").agg(F.sum("order_count").alias("total"))
                      .select("product_id", "total", F.lit(1.0).alias("ratio"), F.lit(1.0).alias("before")), f"{path}/round-0")
    size = ratios.agg(F.count(F.lit(1)).alias("products"), F.sum("total").alias("links")).first()
    if not size["products"]:
        return ratios.select("product_id", F.col("ratio").alias("score"))
    equal_part = (1 - damping) * size["links"] / size["products"]
    rounds, weight = 0, 1.0
    while True:
        rounds += 1
        partners = ratios.select(F.col("product_id").alias("partner_id"), F.col("ratio").alias("partner"))
        passed = links.join(partners, "partner_id").groupBy("product_id").agg(
            F.sum(F.col("order_count") * F.col("partner")).alias("passed"))
        averaged = _written(ratios.join(passed, "product_id").select(
            "product_id", "total", "ratio", "before", ((equal_part + damping * F.col("passed")) / F.col("total")).alias("average")),
            f"{path}/round-{rounds}")
        furthest = averaged.agg(F.max(F.abs(F.col("average") - F.col("ratio"))).alias("change"), F.min("ratio").alias("least")).first()
        if furthest["change"] * damping / (1 - damping) <= tolerance * furthest["least"]:
            return averaged.select("product_id", (F.col("average") * F.col("total") / size["links"]).alias("score"))
        ratios = averaged.select("product_id", "total", (weight * (F.col("average") - F.col("before")) + F.col("before")).alias("ratio"),
                                 F.col("ratio").alias("before"))
        weight = 1 / (1 - damping**2 * weight / (2 if rounds == 1 else 4))


def product_sequences(valid: DataFrame, path: str, percent: int = 2, least: int = 5) -> DataFrame:
    """Sequences of two or more different products that many clients order one after the other.

    A client follows a sequence if it has orders of ever later dates that hold
    its products in turn; ``clients`` counts them. Sequences of at least
    ``percent`` per cent of all clients, and of ``least`` clients, are kept.

    Sequences grow by one product a round. A client's earliest date for the
    end of a sequence says all about what may follow, so one row per client
    and sequence is carried on. From the second round on, only sequences are
    tried whose parts without the first and without the last product are both
    frequent.
    """
    clients = valid.select("client_id").distinct().count()
    needed = max(least, -(-clients * percent // 100))
    # a client's dates of one product are bounded by the calendar
    dates = (valid.select("client_id", "placed_date", F.explode("products.product_id").alias("product_id"))
             .groupBy("client_id", "product_id").agg(F.collect_set("placed_date").alias("dates")))
    common = dates.groupBy("product_id").agg(F.count(F.lit(1)).alias("clients")).where(F.col("clients") >= needed)
    dates = _written(dates.join(common.select("product_id"), "product_id", "left_semi"), f"{path}/dates")
    followed = dates.select("client_id", F.array("product_id").alias("product_ids"), F.array_min("dates").alias("reached"))
    later = F.array_min(F.filter("dates", lambda day: day > F.col("reached")))
    found, length, tried = None, 1, followed.join(dates, "client_id").where(~F.array_contains("product_ids", F.col("product_id")))
    while True:
        length += 1
        followed = _written(tried.select("client_id", F.concat("product_ids", F.array("product_id")).alias("product_ids"),
                                         later.alias("reached")).where("reached IS NOT NULL"), f"{path}/followed-{length}")
        frequent = _written(followed.groupBy("product_ids").agg(F.count(F.lit(1)).alias("clients"))
                            .where(F.col("clients") >= needed), f"{path}/frequent-{length}")
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found
        starts = frequent.select("product_ids", F.slice("product_ids", 2, length - 1).alias("shared"))
        ends = frequent.select(F.slice("product_ids", 1, length - 1).alias("shared"),
                               F.element_at("product_ids", -1).alias("product_id"))
        longer = starts.join(ends, "shared").where(~F.array_contains("product_ids", F.col("product_id"))).drop("shared")
        tried = followed.join(longer, "product_ids").join(dates, ["client_id", "product_id"])
