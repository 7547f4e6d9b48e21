"""Running topic jobs: relay, merge, and named readers that resume.

Sinks are Spark's file sink (exactly once with the checkpoint) or a Kafka
topic when the connector is present (at least once; a failed write fails the
micro-batch, which is then retried, never skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import topics as ops
from tributary.schemas import TOPIC_RECORD, TOPIC_RECORD_ID
from tributary.streaming.runtime import read_parquet_stream, start


def read_topic_stream(spark: SparkSession, topics: list[str], store: str | None = None,
                      kafka_servers: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Records of the topics as a stream from the earliest one on.

    They come from a Kafka cluster, or from record frames that arrive as
    Parquet files under ``store``.
    """
    if kafka_servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load()
                .select(*TOPIC_RECORD.fieldNames()))
    return ops.select_topics(read_parquet_stream(spark, store, TOPIC_RECORD, files_per_batch), topics)


def _topic_sink(records: DataFrame, store: str, topic: str, kafka_servers: str | None):
    """A file sink owns its folder, so each topic is written to ``store/topic=<name>``."""
    if kafka_servers:
        return (records.withColumn("topic", F.lit(topic)).select("key", "value", "topic").writeStream
                .format("kafka").option("kafka.bootstrap.servers", kafka_servers))
    return records.writeStream.format("parquet").option("path", f"{store}/topic={topic}")


def start_relay(records: DataFrame, source: str, target: str, store: str, checkpoint: str,
                kafka_servers: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Copy each record's value of ``source`` to ``target``; the key is dropped."""
    values = (records.where(F.col("topic") == source).dropDuplicates(TOPIC_RECORD_ID)
              .select(F.lit(None).cast("binary").alias("key"), "value"))
    return start(_topic_sink(values, store, target, kafka_servers), checkpoint, trigger)


def start_merge(records: DataFrame, sources: list[str], target: str, store: str, checkpoint: str,
                kafka_servers: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Merge several topics into one, keys kept, each record once."""
    merged = ops.merge_topics(records, sources)
    return start(_topic_sink(merged, store, target, kafka_servers), checkpoint, trigger)


def start_reader(records: DataFrame, reader: str, out: str, checkpoints: str, topics: list[str] | None = None,
                 log: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """A named reader: its checkpoint is its saved position.

    Delivered records (and, with ``log``, their labelled log lines) go to
    ``out/<reader>``; a restarted reader continues after what it delivered.
    """
    picked = ops.select_topics(records, topics).dropDuplicates(TOPIC_RECORD_ID)
    text = ops.as_text(picked)
    delivered = text.select(F.lit(reader).alias("reader"), "topic", "partition", "offset", "key", "value")
    if log:
        delivered = delivered.withColumn("line", ops.log_line())
    sink = delivered.writeStream.format("parquet").option("path", f"{out}/{reader}")
    return start(sink, f"{checkpoints}/{reader}", trigger)
