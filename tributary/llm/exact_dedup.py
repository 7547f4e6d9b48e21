"""Exact de-duplication of texts with compressed radix tries.

Texts are equal when they are the same after all white space is deleted. Each
task first folds its own documents into tries, so that a text that fills a
third of the table crosses the network once per task and not once per copy.
What is left is dealt out by length and content hash; the tries there hold full
byte strings, and the end node of each text names the document that stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import whole_text
from tributary.sources.tables import read_table

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text that a task's tries hold before their subtrees are handed on.
HELD_BYTES = 32 << 20

OWNED = "length long, content long, body binary, points long, keep_id long, group_size long"


def shared_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class RadixTrie:
    """A trie whose edges hold byte strings; an end node holds (code points, smallest id, rows)."""

    def __init__(self) -> None:
        self.root: list = [{}, None]

    def insert(self, body: bytes, points: int, doc_id: int | None, rows: int) -> bool:
        """Add rows of a text; true if the text is new."""
        node, at = self.root, 0
        while at < len(body):
            edge = node[0].get(body[at])
            if edge is None:
                child = [{}, None]
                node[0][body[at]] = (body[at:], child)
                node = child
                break
            label, child = edge
            if not body.startswith(label, at):
                shared = shared_prefix(label, body[at : at + len(label)])
                child = [{label[shared]: (label[shared:], child)}, None]
                label = label[:shared]
                node[0][body[at]] = (label, child)
            node, at = child, at + len(label)
        old = node[1]
        if old is None:
            node[1] = (points, doc_id, rows)
        else:
            best = min(old[:2], (points, doc_id), key=lambda x: (-x[0], x[1] is None, x[1]))
            node[1] = (*best, old[2] + rows)
        return old is None

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with its end node."""
        stack = [(b"", self.root)]
        while stack:
            prefix, (edges, end) = stack.pop()
            if end is not None:
                yield prefix, end
            stack += [(prefix + label, child) for label, child in edges.values()]


def owned_texts(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
    """A row for every text of a trie, with the length and content hash that it is dealt out by."""
    rows = [(len(body), xxhash.xxh3_64_intdigest(body) - (1 << 63), body, *end) for body, end in trie.items()]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["length", "content", "body", "points", "keep_id", "group_size"]
    if rows:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names)


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a task, or more if it had to hand on its subtrees in between."""
    trie, held = RadixTrie(), 0
    for batch in batches:
        points = pc.utf8_length(batch.column("text")).to_pylist()
        for doc_id, text, n in zip(batch.column("doc_id").to_pylist(), batch.column("text"), points, strict=True):
            body = text.as_buffer().to_pybytes().translate(None, SPACES)
            if trie.insert(body, n, doc_id, 1):
                held += len(body)
            if held > HELD_BYTES:
                yield from owned_texts(trie)
                trie, held = RadixTrie(), 0
    yield from owned_texts(trie)


def merge_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from a partition's rows, which are sorted by length and content hash.

    All texts of the partition share a trie. Once it holds enough, its subtrees
    are complete as soon as the next length or hash begins, and leave.
    """
    trie, held, last = RadixTrie(), 0, None

    def complete() -> pa.RecordBatch:
        rows = [(hashlib.sha256(body).hexdigest(), end[1], end[2]) for body, end in trie.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
            ["text_sha256", "keep_id", "group_size"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("length", "content", "points", "keep_id", "group_size")]
        for body, length, content, *end in zip(batch.column("body"), *columns, strict=True):
            if held > HELD_BYTES and (length, content) != last:
                yield complete()
                trie, held = RadixTrie(), 0
            last = (length, content)
            if trie.insert(body.as_buffer().to_pybytes(), *end):
                held += length
    yield complete()


def digest_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of every text without its white space."""
    for batch in batches:
        digests = [hashlib.sha256(x.as_buffer().to_pybytes().translate(None, SPACES)).hexdigest()
                   for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())],
                                         ["doc_id", "text_sha256"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every document, which one of its equals stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256. The document with
    the most code points in its original text stays, then the smallest doc_id;
    a null doc_id comes last. Null texts are empty, and empty texts are equal.
    Rows that repeat a doc_id with equal texts are returned once, but count in
    group_size. Columns other than doc_id and text are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text())
    owners = (texts.mapInArrow(fold_documents, OWNED)
              .repartition("length", "content")
              .sortWithinPartitions("length", "content")
              .mapInArrow(merge_owners, "text_sha256 string, keep_id long, group_size long"))
    members = texts.mapInArrow(digest_documents, "doc_id long, text_sha256 string").distinct()
    return members.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
