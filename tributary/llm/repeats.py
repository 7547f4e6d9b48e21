"""Remove long passages that occur earlier in the corpus, byte by byte.

Every 100-byte string is known by its anchor, the run of bytes inside it with the
smallest hash, so equal strings meet wherever they stand. Neighbouring strings
with one anchor form a stretch. Stretches that are equal as a whole are settled
by their hashes; where an anchor has different stretches, their texts are
gathered, their Burrows-Wheeler transforms merged, and the strings that share an
interval are equal. An anchor inside a passage that very many documents quote has
more stretches than one task should merge; their strings are dealt out by hashes
of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.bwt import equal_substrings
from tributary.llm.common import slices, whole_text
from tributary.llm.words import mix, power_tables, span_hashes, text_bytes
from tributary.sources.tables import read_table

SIZE, ANCHOR = 100, 32
#: Stands for a null doc_id while documents are put in order; it comes first.
NO_ID = -(1 << 63)
#: Bytes of different stretches whose transforms are merged at once, or one anchor's stretches if they are longer.
#: So few stay in the processor's cache, and 16 bits number all their short runs of symbols.
MERGED_BYTES = 1 << 16
#: Different stretches of one anchor that are merged; if it has more, each of their strings is settled by its own hash.
CROWD = 4096

STRETCH = "anchor long, body long, id long, start long, strings long, settled boolean"
SPAN = "id long, start long, stop long, anchor long, crowded boolean"
CUT = "anchor long, id long, start long, body binary, repeated boolean"


def stretches(raw: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, anchor hash and content hash of each stretch of the texts."""
    lengths = np.maximum(np.diff(starts) - size + 1, 0)
    if not lengths.sum():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    edge = np.zeros(len(raw) + 1, np.int32)
    np.add.at(edge, starts[:-1], (lengths > 0).astype(np.int32))
    np.add.at(edge, starts[:-1] + lengths, -(lengths > 0).astype(np.int32))
    inside = np.cumsum(edge[: len(raw) - size + 1]) > 0
    up, down = power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(raw) - ANCHOR + 1])
    # the smallest hash in every string and where it is first; the place takes the low bits
    bits = np.uint64(max(len(raw), 2).bit_length())
    least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, size - ANCHOR + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(raw) - size + 1], least[width - reach :][: len(raw) - size + 1])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    new[starts[:-1][lengths > 0]] = True
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return first, ends - first + 1, grams[place[first]], span_hashes(raw, first, ends + size)


def find_stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Stretches of a task's texts; those that repeat an earlier one of the same piece of work are settled at once."""
    for batch in slices(batches, limit=1 << 20):
        order = pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable"))
        ids, texts = batch.column("id").take(order).to_numpy(), batch.column("text").take(order)
        raw, starts = text_bytes(texts)
        first, strings, anchor, body = stretches(raw, starts, size)
        owner = np.searchsorted(starts, first, "right") - 1
        settled = np.ones(len(first), bool)
        settled[np.unique(np.stack([anchor, body], axis=1), axis=0, return_index=True)[1] if len(first) else []] = False
        # settled stretches that follow each other are one span, dealt out by where it starts
        joined = np.zeros(len(first), bool)
        joined[1:] = settled[1:] & settled[:-1] & (owner[1:] == owner[:-1])
        heads = np.flatnonzero(~joined)
        stop = (first + strings)[np.append(heads[1:], len(first)) - 1] if len(first) else first
        key = np.where(settled[heads], mix(first[heads].astype(np.uint64) + ids[owner[heads]].astype(np.uint64)), anchor[heads])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(body[heads].view(np.int64)), pa.array(ids[owner[heads]]),
             pa.array(first[heads] - starts[owner[heads]]), pa.array(stop - first[heads]), pa.array(settled[heads])],
            ["anchor", "body", "id", "start", "strings", "settled"])


def settle(batches: Iterator[pa.RecordBatch], size: int, open_only: bool, crowd: int = CROWD) -> Iterator[pa.RecordBatch]:
    """Spans to remove because an equal stretch is earlier, or the first of each kind where an anchor has several."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None:
        return
    anchor, body, ids, start, strings, settled = (rows[c].to_numpy() for c in rows.column_names)
    order = np.lexsort((start, ids, body, anchor, settled))
    anchor, body, ids, start, strings, settled = (x[order] for x in (anchor, body, ids, start, strings, settled))
    same_anchor = np.append(False, (anchor[1:] == anchor[:-1]) & ~settled[1:])
    repeated = settled | (same_anchor & np.append(False, body[1:] == body[:-1]))
    if open_only:
        lead = np.flatnonzero(~repeated)
        heads = np.flatnonzero(np.append(True, anchor[lead][1:] != anchor[lead][:-1])[: len(lead)])
        kinds = np.diff(np.append(heads, len(lead)))
        kinds = np.repeat(kinds, kinds)
        chosen, crowded = lead[kinds > 1], kinds[kinds > 1] > crowd
    else:
        chosen = np.flatnonzero(repeated)
        crowded = np.zeros(len(chosen), bool)
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(x[chosen]) for x in (ids, start, start + strings + size - 1, anchor)), pa.array(crowded)],
        ["id", "start", "stop", "anchor", "crowded"])


def single_strings(ids: np.ndarray, start: np.ndarray, bodies: list[bytes], size: int) -> pa.RecordBatch:
    """Every string of some stretches under its own hash, without its bytes; ``repeated`` if an earlier one is here too."""
    lengths = np.array([len(b) for b in bodies])
    strings = lengths - size + 1
    owner = np.repeat(np.arange(len(bodies)), strings)
    offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    first = (np.cumsum(lengths) - lengths)[owner] + offset
    key = span_hashes(np.frombuffer(b"".join(bodies), np.uint8), first, first + size)
    ids, start = ids[owner], start[owner] + offset
    order = np.lexsort((start, ids, key))
    key, ids, start = key[order], ids[order], start[order]
    repeated = np.append(False, key[1:] == key[:-1])
    # repeated strings need no partner any more, so they are spread evenly
    key = np.where(repeated, mix(ids.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64)), key)
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(ids), pa.array(start), pa.nulls(len(ids), pa.binary()), pa.array(repeated)],
        ["anchor", "id", "start", "body", "repeated"])


def cut_stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that each text is asked for, or the single strings of those with a crowded anchor."""
    for batch in batches:
        spans = batch.column("spans")
        at, flat = spans.offsets.to_numpy() - spans.offsets[0].as_py(), spans.flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(at))
        start, stop = flat.field("start"), flat.field("stop")
        texts = [t.as_buffer().to_pybytes() for t in batch.column("text")]
        bodies = [texts[k][a:b] for k, a, b in zip(owner.tolist(), start.to_pylist(), stop.to_pylist(), strict=True)]
        crowded = flat.field("crowded").to_numpy(zero_copy_only=False)
        rows = pa.RecordBatch.from_arrays(
            [flat.field("anchor"), batch.column("id").take(pa.array(owner)), start, pa.array(bodies, pa.binary()),
             pa.array(np.zeros(len(owner), bool))], ["anchor", "id", "start", "body", "repeated"])
        yield rows.filter(pa.array(~crowded))
        many = np.flatnonzero(crowded)
        for some in np.array_split(many, len(many) // CROWD + 1) if len(many) else []:
            yield single_strings(rows.column("id").to_numpy()[some], start.to_numpy()[some], [bodies[k] for k in some], size)


def joined_spans(ids: np.ndarray, start: np.ndarray, size: int) -> pa.RecordBatch:
    """Spans that strings cover; strings that start one after another are one span."""
    order = np.lexsort((start, ids))
    ids, start = ids[order], start[order]
    head = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1))[: len(ids)])
    stop = start[np.append(head[1:], len(ids)) - 1] + size if len(ids) else start
    return pa.RecordBatch.from_arrays([pa.array(ids[head]), pa.array(start[head]), pa.array(stop)], ["id", "start", "stop"])


def merge_stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Strings of different stretches, sorted by anchor and place, that an earlier stretch also has."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    previous = None

    def merged(rows: pa.Table) -> pa.RecordBatch:
        string, offset, interval = equal_substrings([b.as_buffer().to_pybytes() for b in rows["body"]], size)
        ids, start = rows["id"].to_numpy()[string], rows["start"].to_numpy()[string] + offset
        order = np.lexsort((start, ids, interval))
        later = order[1:][interval[order[1:]] == interval[order[:-1]]]
        return joined_spans(ids[later], start[later], size)

    for batch in batches:
        single = batch.filter(batch.column("body").is_null())
        batch = batch.filter(batch.column("body").is_valid())
        if single.num_rows:
            key, ids, start = (single.column(c).to_numpy() for c in ("anchor", "id", "start"))
            later = np.append(key[0] == previous, key[1:] == key[:-1]) | single.column("repeated").to_numpy(zero_copy_only=False)
            previous = key[-1]
            yield joined_spans(ids[later], start[later], size)
        if not batch.num_rows:
            continue
        at = 0
        anchors = batch.column("anchor").to_numpy()
        for to in [*np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, batch.num_rows]:
            if held > MERGED_BYTES and (at or waiting[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield merged(pa.Table.from_batches(waiting))
                waiting, held = [], 0
            if to > at:
                waiting.append(batch.slice(at, to - at))
                held += (to - at) * (2 * size)
            at = to
    if waiting:
        yield merged(pa.Table.from_batches(waiting))


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that any of their spans cover."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            body = text.as_buffer().to_pybytes()
            kept, removed, at = [], [], 0
            pairs = np.stack([spans.values.field("start").to_numpy(), spans.values.field("stop").to_numpy()], 1) \
                if spans.values is not None and len(spans.values) else np.zeros((0, 2), np.int64)
            for start, stop in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist():
                if removed and start <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], stop)
                else:
                    removed.append({"start": start, "stop": stop})
            for span in removed:
                kept.append(body[at : span["start"]])
                at = span["stop"]
            rows.append((len(body), removed, b"".join([*kept, body[at:]])))
        spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        columns = zip(*rows, strict=True) if rows else [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, [pa.int64(), spans, pa.binary()], strict=True))],
            ["id", "n_bytes", "removed", "remaining"])


def remove_repeats(documents: DataFrame, size: int = SIZE, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that a string of ``size`` bytes covers which also starts earlier in the corpus.

    Earlier is in a document with a smaller doc_id, or further left in the same
    one. Strings never cross documents, may overlap, and are judged on the input.
    Returns doc_id, n_bytes, removed (maximal spans of byte offsets) and
    remaining (the other bytes joined). Null texts are empty and a null doc_id
    comes first. doc_id must not repeat; of rows that repeat one, a string
    counts as earlier by its place alone. Other columns are ignored. ``crowd``
    changes how the work is dealt out, not the result.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), whole_text())
    placed = texts.repartition("id")
    found = texts.mapInArrow(partial(find_stretches, size=size), STRETCH).repartition("anchor")
    whole = found.mapInArrow(partial(settle, size=size, open_only=False), SPAN).select("id", "start", "stop")
    asked = (found.mapInArrow(partial(settle, size=size, open_only=True, crowd=crowd), SPAN)
             .groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "stop", "crowded")).alias("spans")))
    partly = (placed.join(asked, "id").select("id", "text", "spans")
              .mapInArrow(partial(cut_stretches, size=size), CUT)
              .repartition("anchor").sortWithinPartitions("anchor", "id", "start")
              .mapInArrow(partial(merge_stretches, size=size), "id long, start long, stop long"))
    spans = whole.union(partly).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return placed.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        remove_spans, "id long, n_bytes long, removed array<struct<start: long, stop: long>>, remaining binary"
    ).select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "removed", "remaining")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of 100 bytes or more from all documents; the remaining bytes are given by their digest."""
    lengths = F.transform("removed", lambda s: s["stop"] - s["start"])
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))
