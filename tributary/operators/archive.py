"""An order archive whose files are narrow in client and date alike.

Clients are cut into slots of about equal numbers of orders, as many as the
square root of the number of files. Files then follow each other through the
slots by date, forwards in one slot and backwards in the next, so that a file
which spans two slots still covers few dates. All files have about the same
number of orders, also those of a client or day that holds very many.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.orders import valid_records
from tributary.schemas import RECORD_ID

#: Orders per file of a large archive.
FILE_ORDERS = 1_000_000
#: Files of a small one, so that lookups skip most of it too.
FEWEST_FILES = 64


def archive_orders(records: DataFrame, path: str, file_orders: int = FILE_ORDERS, fewest_files: int = FEWEST_FILES) -> None:
    """Write all valid records to ``path``, each once."""
    valid = valid_records(records, distinct=False)
    orders = valid.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    files = max(fewest_files, math.ceil(orders / file_orders))
    slots = max(1, round(math.sqrt(files)))
    cuts = valid.agg(F.percentile_approx("client_id", [i / slots for i in range(1, slots)] or [0.5], 100 * slots)
                     .alias("cuts")).first()["cuts"] or []
    # the number of cuts below a client: array_position would need the client itself among them
    slot = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]), lambda c: c < F.col("client_id")))
    day = F.unix_date("placed_date")
    placed = valid_records(records).withColumn("_slot", slot).withColumn("_day", F.when(F.col("_slot") % 2 == 0, day).otherwise(-day))
    (placed.repartitionByRange(files, "_slot", "_day", "client_id", *RECORD_ID)
     .sortWithinPartitions("client_id", "placed_date").drop("_slot", "_day").write.parquet(path))


def file_ranges(archive: DataFrame) -> DataFrame:
    """The smallest and largest client and date of every file."""
    return archive.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[f(c).alias(f"{name}_{c}") for c in ("client_id", "placed_date") for name, f in (("min", F.min), ("max", F.max))])


def lookup_costs(archive: DataFrame, ranges: DataFrame, column: str, k: int = 10) -> DataFrame:
    """What a lookup costs for the ``k`` values of ``column`` with the most orders: the share of files that it opens."""
    busiest = archive.groupBy(column).agg(F.count(F.lit(1)).alias("orders")).orderBy(F.desc("orders"), column).limit(k)
    opened = F.col(column).between(F.col(f"min_{column}"), F.col(f"max_{column}")).cast("int")
    return (ranges.join(F.broadcast(busiest)).groupBy(column, "orders").agg(F.avg(opened).alias("share_of_files"))
            .select(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"), "orders", "share_of_files"))
