"""Record-frame operators: scan, route, merge, log lines and partition extents.

A record is identified by ``(topic, partition, offset)``; landing replays are
exact copies. A batch removes them as distinct rows of the columns it needs
(a hash aggregate, no sort); a stream keeps state per identity only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.json import is_array, is_object, parse_json_value, strict_utf8_text, utf8_text
from tributary.schemas import TOPIC_RECORD_ID

# Offsets per chunk when scanning a partition in offset order; bounds the rows
# one window task sorts, however large a partition grows.
OFFSET_CHUNK = 1 << 20


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record identity, keeping ``columns`` (all when None)."""
    cols = log.columns if columns is None else TOPIC_RECORD_ID + [c for c in columns if c not in TOPIC_RECORD_ID]
    if log.isStreaming:
        return log.dropDuplicates(TOPIC_RECORD_ID).select(*cols)
    return log.select(*cols).distinct()


def select_topics(log: DataFrame, topics: list[str] | None) -> DataFrame:
    """Records of the listed topics; the filter reaches the scan."""
    return log.where(F.col("topic").isin(topics)) if topics else log


def as_text(log: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text (invalid bytes become U+FFFD)."""
    return log.withColumn("key", utf8_text("key")).withColumn("value", utf8_text("value"))


def topic_scan(log: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Distinct records of the listed topics with text keys and values and their metadata."""
    return (as_text(distinct_records(select_topics(log, topics)))
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def route_target(value: str = "value"):
    """The topic a value belongs in by its format."""
    v = F.col(value)
    text = strict_utf8_text(v)
    parsed = parse_json_value(text)
    return (F.when(v.isNull() | (F.length(v) == 0), F.lit("route-empty"))
            .when((F.length(v) >= 5) & (F.substring(v, 1, 1) == F.unhex(F.lit("00"))), F.lit("route-avro"))
            .when(parsed.isNotNull() & (is_object(parsed) | is_array(parsed)), F.lit("route-json"))
            .otherwise(F.lit("route-text")))


def route(log: DataFrame) -> DataFrame:
    """Each distinct record with the topic its value's format belongs in."""
    return (distinct_records(log, ["key", "value"])
            .select("topic", "partition", "offset", route_target().alias("target"), "key", "value"))


def merge(*frames: DataFrame) -> DataFrame:
    """Union all records of several frames; keys and repeats are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_topics(log: DataFrame, topics: list[str]) -> DataFrame:
    """Records of several topics as one frame, with their source identity."""
    return (distinct_records(select_topics(log, topics), ["key", "value"])
            .select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), "key", "value"))


def log_line():
    """``topic[partition@offset] key: value`` over text keys and values; nulls print as null."""
    return F.format_string("%s[%d@%d] %s: %s", "topic", "partition", "offset",
                           F.coalesce("key", F.lit("null")), F.coalesce("value", F.lit("null")))


def log_lines(log: DataFrame) -> DataFrame:
    """One labelled line per record."""
    return as_text(log).select("partition", "offset", log_line().alias("line"))


def partition_extents(log: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per topic partition: records, offset range, gaps, time range, late records.

    A record is late when an earlier offset of its partition carries a later
    timestamp. Partitions are cut into offset chunks: each chunk is scanned
    in order by one task (running maximum of earlier timestamps), and the
    maxima of earlier chunks come from a small per-chunk aggregate, so no
    task ever holds a whole partition. Replays sit next to their original in
    offset order and are dropped during the same scan.
    """
    keys = ["topic", "partition"]
    recs = log.select(*keys, "offset", "timestamp").withColumn(
        "chunk", F.floor(F.col("offset") / F.lit(chunk)))
    ordered = Window.partitionBy(*keys, "chunk").orderBy("offset")
    scanned = (recs
               .withColumn("first_copy", F.lag("offset").over(ordered).isNull()
                           | (F.lag("offset").over(ordered) != F.col("offset")))
               .withColumn("prev_max", F.max("timestamp").over(
                   ordered.rowsBetween(Window.unboundedPreceding, -1))))
    chunk_max = recs.groupBy(*keys, "chunk").agg(F.max("timestamp").alias("chunk_max"))
    before = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier_chunks = chunk_max.select(*keys, "chunk", F.max("chunk_max").over(before).alias("earlier_max"))
    flagged = (scanned.where("first_copy")
               .join(earlier_chunks, keys + ["chunk"])
               .withColumn("late", F.col("timestamp") < F.greatest("prev_max", "earlier_max")))
    return (flagged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("late"))
            .select(*keys, "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    "first_ts", "last_ts", "late"))


def reader_lag(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Per reader and topic partition: last delivered offset, end offset and records still to deliver.

    A reader follows every partition of each topic that it has had a record
    from. Deliveries meet the log on the whole record identity, which spreads
    a busy reader or partition over all tasks; what is left has one row per
    reader and partition.
    """
    records = distinct_records(log, TOPIC_RECORD_ID)
    partitions = (records.groupBy("topic", "partition")
                  .agg(F.max("offset").alias("end_offset"), F.count(F.lit(1)).alias("records")))
    delivered = (deliveries.select("reader", *TOPIC_RECORD_ID).distinct()
                 .join(records.withColumn("stored", F.lit(1)), TOPIC_RECORD_ID, "left")
                 .groupBy("reader", "topic", "partition")
                 .agg(F.max("offset").alias("last_offset"), F.count("stored").alias("done")))
    followed = deliveries.select("reader", "topic").distinct().join(partitions, "topic")
    return (followed.join(delivered, ["reader", "topic", "partition"], "left")
            .select("reader", "topic", "partition", "last_offset", "end_offset",
                    (F.col("records") - F.coalesce("done", F.lit(0))).alias("undelivered")))
