"""Mix sources to target weights by Poisson replication.

Every source gets a mean repetition rate, its target share over its present
share. A document is repeated as often as a Poisson variable with that mean
says, whose uniform number is a hash of the document, so a run can be repeated
and no task needs to know about another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import stored
from tributary.sources.tables import read_table

#: Largest mean inverted at once; a larger rate is a sum of draws with smaller means.
MEAN_PER_DRAW = 16.0
#: Steps of the distribution function kept; beyond them lies less than 1e-16 at the largest mean.
STEPS = 80


def uniform(*key: Column) -> Column:
    """A number in (0, 1) that only the key decides."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def distribution(mean: Column) -> Column:
    """Poisson distribution function at 0, 1, 2, ... as an array."""
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)), first,
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums")),
        lambda s: s["sums"])


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                     temperature: float = 0.5) -> DataFrame:
    """Per source: rows, target share of the output, and mean repetitions that keep the table's size.

    Without weights, a source's target is its share to the power of
    ``temperature``, which lifts small sources and lowers large ones. A source
    that ``weights`` doesn't name gets the weight 0.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow("rows", F.lit(temperature)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        known = F.try_element_at(named, F.coalesce("source", F.lit(""))) if weights else F.lit(None)
        counts = counts.withColumn("weight", F.coalesce(known.cast("double"), F.lit(0.0)))
    total = counts.agg(F.sum("weight"), F.sum("rows")).first()
    share = F.col("weight") / F.lit(total[0] or 1.0)
    return counts.select("source", "rows", share.alias("share"), (share * F.lit(total[1] or 0) / F.col("rows")).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Documents repeated so that the sources' shares of rows meet their targets, in random order.

    All columns stay, and ``copy`` (replaced if the input has one) numbers a
    document's repetitions from 1. A null source is a source of its own; pass
    its weight under the empty name. Null and empty texts count like others.
    Rows that repeat a doc_id are repeated alike.
    """
    rates = repetition_rates(documents, weights, temperature)
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1))
    plan = stored(rates.select(F.col("source").alias("_source"), draws.alias("_draws"),
                               distribution(F.col("rate") / draws).alias("_sums")), "repetition-rates")
    times = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.col("_draws")), F.lit(0),
        lambda total, draw: total + F.size(F.filter(
            "_sums", lambda s: s < uniform(F.col("doc_id"), draw, F.lit(seed)))))
    copies = (documents.drop("copy").join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_times", times).where("_times > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
              .drop("_source", "_draws", "_sums", "_times"))
    place = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return copies.repartition(place).sortWithinPartitions(F.xxhash64("doc_id", "copy", F.lit(seed + 2)))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the shares of their sources drawn together by the square root."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
