"""Running text jobs over a stream of lines ``(path, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.text import split_line
from tributary.operators import text as ops
from tributary.streaming.runtime import VersionedTable, start


def occurrences_table(out: str) -> VersionedTable:
    """The running count of the word."""
    return VersionedTable(f"{out}/occurrences", ["word"])


def start_word_occurrences(lines: DataFrame, word: str, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the running count of one word; every line is counted once."""
    per_line = F.size(F.filter(split_line("line", "whitespace"), lambda t: t == F.lit(word)))
    running = (lines.select(F.lit(word).alias("word"), per_line.alias("n"))
               .groupBy("word").agg(F.sum("n").cast("long").alias("occurrences")))
    table = occurrences_table(out)
    return start(running.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: table.write(df, batch_id)), checkpoint, trigger)


def read_occurrences(spark, out: str, word: str) -> DataFrame:
    """The current count of ``word``; 0 before any line mentions it."""
    current = occurrences_table(out).read(spark)
    base = spark.createDataFrame([(word,)], "word string")
    if current is None:
        return base.select("word", F.lit(0).cast("long").alias("occurrences"))
    return (base.join(current, "word", "left")
            .select("word", F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences")))


def start_stopword_removal(lines: DataFrame, stop_tokens: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Drop stop-list tokens from streamed lines; write kept tokens per batch.

    The stop list is a static table joined to every micro-batch. Each batch
    writes its positioned tokens and a text folder of the tokens, both
    named by batch id, so a replay overwrites rather than repeats. The text
    is written from the stored tokens, so lines are cut up once and no batch
    has to be held in memory.
    """
    kept = ops.remove_stopwords(ops.tokenize(lines, "delimiters"), stop_tokens)

    def write(batch: DataFrame, batch_id: int) -> None:
        tokens = f"{out}/tokens/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(tokens)
        stored = batch.sparkSession.read.schema(batch.schema).parquet(tokens)
        stored.select(F.col("token").alias("value")).write.mode("overwrite").text(f"{out}/text/batch_id={batch_id}")

    return start(kept.writeStream.foreachBatch(write), checkpoint, trigger)
