"""The corpus jobs over whole tables that the tests write, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tributary.llm import chat, exact_dedup, fingerprints, packing, personal_data, quality, repeats

# made up: numbers and addresses in the reserved example ranges, whole and damaged
PERSONAL = ["ann@example.com", "a@b", "x.y@mail.example.org.", "192.0.2.7", "999.0.2.7", "1.2.3.4.5", "4111 1111 1111 1111",
            "4111 1111 1111 1112", "+1 (555) 555-0100", "+12 34", "+44 20 5550 0123", "-", "é", "\U0001f600"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Every full form in a text, by the patterns as they are."""
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((match.start(), k, match.end()))
    return [(a, b, k) for a, k, b in sorted(found)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    chooser = random.Random(11)
    vocabulary = ["".join(chooser.choice("abcdeéo") for _ in range(chooser.randint(2, 8))) for _ in range(400)]
    passage = " ".join(chooser.choices(vocabulary, k=40))
    found: dict[int, str | None] = {3: None, 4: "", 5: " \n", 6: "x"}
    for i in range(10, 90):
        words = chooser.choices(vocabulary + PERSONAL, k=chooser.randint(1, 300))
        found[i] = " ".join(words[:100]) + (passage if i % 4 == 0 else "") + " ".join(words[100:])
    found |= {i + 100: found[i] for i in range(10, 30)}
    found |= {i + 200: f"{found[i]} more" for i in range(40, 60)}
    return found


@pytest.fixture(scope="module")
def tables(spark, texts) -> str:
    folder = tempfile.mkdtemp(prefix="tributary-corpus-")
    rows = [(i, t, "en", "ab"[i % 3 == 0], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(
        3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*PERSONAL, *"@.+- 17(a%", "25", "255", "."]), max_size=25).map("".join))
def test_exact_spans_follow_the_patterns(text):
    assert personal_data.exact_spans(text) == plain_spans(text)


def test_personal_data_digests(spark, tables, texts):
    for row in personal_data.personal_data_job(spark, tables).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        named = [f"{personal_data.KINDS[k]}:{a}:{b}" for a, b, k in spans]
        assert row.base_sha256 == sha256(",".join(named))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[2] == k for s in spans) for k in range(4)]
        assert set(named) <= set(row.spans.split(",")) or not named


def test_removed_passages_digests(spark, tables, texts):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in repeats.remove_repeats_job(spark, tables).collect()}
    assert len(found) == len(texts)
    for i in sorted(texts):
        body = (texts[i] or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(body[at : at + 100])
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        assert tuple(found[i])[:5] == (i, len(body), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept))


def test_edited_copies_are_compared(spark, tables, texts):
    order = sorted(texts)
    rows = {r.doc_id: r for r in fingerprints.edited_likeness_job(spark, tables).collect()}
    assert sorted(rows) == order
    prints = collections.defaultdict(set)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), sha256(edited))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        prints[text].add(rows[i].fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_packed_pieces_digests(spark, tables, texts):
    lengths = collections.Counter()
    for row in packing.packed_pieces_job(spark, tables).collect():
        lengths[row.doc_id] += row.length
        assert row.start + row.length <= row.doc_tokens and row.offset + row.length <= packing.WINDOW
    assert lengths.keys() == texts.keys() and lengths[3] == lengths[4] == 1


def test_held_out_documents_are_marked(spark, tables, texts):
    rows = quality.quality_scores_job(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= quality.THRESHOLD) for r in rows)


def test_conversation_digests(spark):
    schema = "conv_id long, turn long, role string, text string, turns string"
    # made up: turns that hold pieces of the template
    turns = [(1, 0, "user", "### a: </turn>", "x"), (1, 1, "assistant", "\\", "x"), (1, 2, "assistant", None, "x"),
             (1, 3, "user", "\U0001f600\n", "x"), (1, 4, "assistant", "</turn>é", "x"), (2, 0, "user", None, None)]
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, schema)).collect()}
    for conversation in (1, 2):
        own = [(role, text or "") for c, _, role, text, _ in turns if c == conversation]
        learned = "".join(text for role, text in own if role == "assistant")
        assert tuple(rows[conversation])[1:5] == (
            len(own), sha256("".join(f"{role}\n{text}\n" for role, text in own)), len(learned), sha256(learned))
    assert chat.conversation_digests(spark.createDataFrame([], schema)).collect() == []


def test_pipeline_keeps_one_of_each_text(spark, tables, texts):
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality classifier"](spark, documents, tables).count() == len(texts)  # all labels say good
    distinct = stages["exact dedup"](spark, documents, tables)
    assert distinct.columns == documents.columns
    kept = {r.doc_id for r in distinct.collect()}
    owners = {r.doc_id for r in exact_dedup.exact_duplicates(documents).where("kept").collect()}
    assert kept == owners and not kept & set(range(110, 130))
    near = {r.doc_id for r in stages["near dedup"](spark, distinct, tables).collect()}
    long = [i for i in range(40, 60) if len((texts[i] or "").split()) > 60]
    assert long and all(i in near and i + 200 not in near for i in long)
    pieces = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= near


def test_pipeline_stages_take_odd_documents(spark, tables):
    rows = [(1, "one text that is here twice", 1), (1, "another text of the same id", 2), (2, "one text that  is here twice", 3),
            (None, "no id", 4), (None, "no  id", 5), (3, None, 6), (4, "", 7)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").selectExpr(
        "*", "'en' AS lang", "'a' AS source", "'x' AS kept", "'x' AS size", "'x' AS id")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where("false"), tables).collect() == [], name
        found = stage(spark, odd, tables)
        if name != "packing":
            assert found.columns == odd.columns, name
            # mixing draws how often each document comes; no other stage adds rows
            assert found.count() <= len(rows) or name == "source mixing", name
    kept = corpus_pipeline.drop_exact_duplicates(spark, odd, tables).collect()
    assert sorted((r.n_chars for r in kept)) in ([2, 3, 5, 6], [2, 3, 5, 7])
