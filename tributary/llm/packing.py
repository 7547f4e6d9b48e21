"""Pack token sequences into windows of equal length by multiway differencing.

A document longer than a window fills whole windows first. What remains of each
document is dealt out by the Karmarkar-Karp method: every remainder starts as a
partition of its own into k windows, and the two partitions with the largest
imbalance are merged so that the fullest windows of one meet the emptiest of the
other. If the fullest window ends up above the capacity, k rises by one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import slices, whole_text
from tributary.llm.tokens import encoder
from tributary.sources.tables import read_table

WINDOW = 4096
END_ID = 2
#: Remainders dealt out together; more of them fill windows better and take longer.
GROUP = 1024

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Window of each item after differencing into k windows, and the fullest window's total."""
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(k, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a, fuller = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        sums = fuller + other[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    windows = {heap[0][1]: np.arange(k)}
    for at in range(len(merges) - 1, -1, -1):
        a, b, order = merges[at]
        final = windows.pop(len(sizes) + at)
        windows[a], windows[b] = np.empty(k, np.int64), np.empty(k, np.int64)
        windows[a][order] = final
        windows[b][k - 1 - order] = final
    return np.array([windows[i][0] for i in range(len(sizes))]), int(heap[0][2][0])


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item, with as few windows as differencing can keep within the capacity."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    k = -(-int(sizes.sum()) // capacity)
    while True:
        windows, fullest = difference(sizes, k)
        if fullest <= capacity:
            return windows
        k += 1


def pack(batches: Iterator[pa.RecordBatch], vocabulary: str, window: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a task's documents with their places in its windows."""
    words = encoder(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()
    next_id = TaskContext.get().partitionId() << 40
    rest: list[tuple[int, int, bytes, int]] = []

    def placed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    def deal(pieces: list[tuple[int, int, bytes, int]]) -> list[tuple]:
        nonlocal next_id
        windows = near_equal_windows(np.array([len(p[2]) // 4 for p in pieces]), window)
        filled: dict[int, int] = {}
        rows = []
        for piece, at in zip(pieces, windows.tolist(), strict=True):
            rows.append((*piece, next_id + at, filled.get(at, 0)))
            filled[at] = filled.get(at, 0) + len(piece[2]) // 4
        next_id += max(filled, default=-1) + 1
        return rows

    for batch in slices(batches):
        rows = []
        ids = words.encode(batch.column("text").to_pylist())
        for doc_id, body in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
            body += end
            n = len(body) // 4
            whole = n - n % window
            for start in range(0, whole, window):
                rows.append((doc_id, start, body[4 * start : 4 * (start + window)], n, next_id, 0))
                next_id += 1
            if n > whole:
                rest.append((doc_id, whole, body[4 * whole :], n))
        while len(rest) >= GROUP:
            rows += deal(rest[:GROUP])
            rest = rest[GROUP:]
        yield placed(rows)
    yield placed(deal(rest))


def pack_documents(documents: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Cut documents into pieces and place every piece in a window of ``window`` tokens.

    ``vocabulary`` is the path of the vocabulary file on every machine. Returns
    per piece doc_id, start (the document's tokens before it), ids (unsigned
    32-bit little-endian token ids), doc_tokens (with the end id), sequence_id
    and offset, the piece's place in its window; offsets have no gaps. A null
    or empty text is the end id alone. Rows that repeat a doc_id are packed one
    by one. Other columns are ignored. Every task packs its own documents, so
    only the last windows of a task may be less full.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    return texts.mapInArrow(partial(pack, vocabulary=vocabulary, window=window), PIECES)


def packed_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in windows of 4096 tokens; each piece's ids are given as their length and CRC-32."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
