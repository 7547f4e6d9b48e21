"""Streaming sources, triggers and result tables shared by the running jobs.

Every query keeps its position and state in its own checkpoint folder, so a
stopped query resumes where it left off and a named reader is just a
checkpoint. Results that readers query while the stream runs are *versioned
tables*: each micro-batch writes the rows it changes into a folder named by
its batch id (overwriting that folder, so a replayed batch is harmless), and
readers take the latest version of each key.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.sources.marks import load_mark, save_mark


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start(writer, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    The default trigger processes everything available, in as many batches
    as the source limits allow, then stops; pass for example
    ``{"processingTime": "500 milliseconds"}`` to run continuously.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class VersionedTable:
    """A keyed result table written one micro-batch version at a time.

    ``keys`` identify the unit a version replaces: with ``("client_id",)``
    a version holds the complete row set of each client it mentions.

    Every ``compact_every`` batches the current table is written once as a
    snapshot and a mark records it, so readers take that snapshot plus only
    the later versions (pruned by ``batch_id``). Every read looks the mark up,
    so a reader may stay open as long as it likes. Versions and snapshots that
    this object wrote are deleted once they have been superseded for
    ``keep_seconds``, so a query that began on them has that long to finish.
    """

    MARK = T.StructType([T.StructField("upto", T.LongType())])

    def __init__(self, path: str, keys: list[str], compact_every: int = 20, keep_seconds: float = 600):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.snapshots = f"{self.path}-snapshots"
        self.marks = f"{self.path}-snapshot-mark"
        self.keep_seconds = keep_seconds
        self._written: set[str] = set()
        self._superseded: list[tuple[float, str]] = []

    def _snapshot_upto(self, spark: SparkSession) -> int | None:
        """The batch that the latest snapshot covers."""
        mark = load_mark(spark, self.marks)
        return mark["upto"] if mark is not None else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        version = f"{self.path}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(version)
        self._written.add(version)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = rows.sparkSession
            upto = self._snapshot_upto(spark)
            if upto is not None and upto >= batch_id:
                return  # a replayed batch whose snapshot is already saved
            current = self.read(spark)
            snapshot = f"{self.snapshots}/upto={batch_id}"
            current.write.mode("overwrite").parquet(snapshot)
            save_mark(spark, self.marks, self.MARK, (batch_id,))
            self._superseded += [(time.monotonic(), folder) for folder in sorted(self._written)]
            self._written = {snapshot}
            self._delete_old(spark)

    def _delete_old(self, spark: SparkSession) -> None:
        """Delete what this object wrote and what has been superseded for long enough."""
        limit = time.monotonic() - self.keep_seconds
        for _, folder in (s for s in self._superseded if s[0] <= limit):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        self._superseded = [s for s in self._superseded if s[0] > limit]

    def versions(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest version of every key; None before the first batch.

        With ``before``, versions from that batch on are left out, so a
        replayed batch doesn't read the version that it replaces.
        """
        all_rows = self.versions(spark)
        upto = self._snapshot_upto(spark)
        if all_rows is None:
            return None if upto is None else spark.read.parquet(f"{self.snapshots}/upto={upto}")
        if before is not None:
            all_rows = all_rows.where(F.col("batch_id") < before)
        if upto is not None:
            snapshot = (spark.read.parquet(f"{self.snapshots}/upto={upto}")
                        .withColumn("batch_id", F.lit(upto).cast(all_rows.schema["batch_id"].dataType)))
            all_rows = snapshot.unionByName(all_rows.where(F.col("batch_id") > upto))
        latest = all_rows.groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id"))
        return all_rows.join(latest, self.keys + ["batch_id"], "left_semi").drop("batch_id")


def batch_writer(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function so its input is computed once."""
    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            fn(df, batch_id)
        finally:
            df.unpersist()
    return run
