"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpoint_root, scratch_path


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit("")).alias("text")


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, so a lost executor loses nothing."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``limit`` bytes, or one text if that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def stored(frame: DataFrame, name: str) -> DataFrame:
    """A small result written to the shared folder and read back, so that joins are planned by its real size."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches anew so that no run of equal numbers in a column is divided."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        changes = np.flatnonzero(values[1:] != values[:-1])
        new = bool(waiting) and batch.num_rows > 0 and waiting[-1].column(column)[-1].as_py() != values[0]
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut or new:
            yield pa.concat_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        if batch.num_rows:
            waiting.append(batch.slice(cut))
    if waiting:
        yield pa.concat_batches(waiting)
