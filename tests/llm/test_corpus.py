"""The corpus operators on small made-up texts, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import (bwt, chat, components, dart_minhash, exact_dedup, fingerprints, language_model, linking, mixing,
                           packing, personal_data, quality, repeats, shingle_join)

COLUMNS = "doc_id long, text string, source string"


def words(seed: int, n: int) -> list[str]:
    chooser = random.Random(seed)
    return ["".join(chooser.choice("abcdeéou") for _ in range(chooser.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, empty texts, repeated rows, ties, a very long text, and columns with names that operators use."""
    long_text = " ".join(words(1, 30_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, "same text", None), (3, "same text", None), (4, "same  text", "b"),
            (None, "no id at all", "b"), (5, long_text, "b"), (6, long_text, "a"), (7, "!?", "a")]
    return spark.createDataFrame(rows, COLUMNS).select(
        "*", *[F.lit("x").alias(c) for c in ("id", "copy", "label", "score", "part", "body", "kept", "signature", "size")])


OPERATORS = {
    "repeats": repeats.remove_repeats, "exact": exact_dedup.exact_duplicates, "mixing": mixing.mix_sources,
    "near": dart_minhash.near_duplicates, "fingerprints": fingerprints.edited_likeness,
    "similar": fingerprints.similar_documents, "language_model": language_model.pseudo_likelihood,
    "personal_data": personal_data.personal_data, "shingles": shingle_join.shingle_components,
    "quality": lambda docs: quality.quality_scores(docs, np.zeros(quality.BUCKETS)),
    "packing": lambda docs: packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_rows, name):
    found = OPERATORS[name](odd_rows).collect()
    assert name == "mixing" or {1, 2, 3, 4, 5, 6, 7, None} == {r[0] if r[0] != dart_minhash.NO_ID else None for r in found}
    assert OPERATORS[name](odd_rows.where("false")).collect() == []


def test_merged_transforms_find_all_equal_substrings(monkeypatch):
    monkeypatch.setattr(bwt, "SHARD", 60)
    chooser = random.Random(2)
    for size in (1, 2, 3, 5, 8):
        strings = [bytes(chooser.choice(b"ab") for _ in range(chooser.randint(size, 40))) for _ in range(20)]
        wanted = collections.defaultdict(set)
        for i, s in enumerate(strings):
            for at in range(len(s) - size + 1):
                wanted[s[at : at + size]].add((i, at))
        found = collections.defaultdict(set)
        for i, at, interval in zip(*(x.tolist() for x in bwt.equal_substrings(strings, size)), strict=True):
            found[interval].add((i, at))
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_many_anchors_are_merged_in_small_blocks(monkeypatch):
    chooser = random.Random(4)
    rows = []
    for anchor in range(1500):
        passage = chooser.randbytes(120)
        rows += [(anchor, anchor, 0, passage + b"left", False), (anchor, anchor + 1500, 7, b"right" + passage, False)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("anchor", "id", "start", "body", "repeated"), r, strict=True)) for r in rows])
    blocks = []

    def measured(strings, size):
        blocks.append(sum(map(len, strings)))
        return bwt.equal_substrings(strings, size)

    monkeypatch.setattr(repeats, "equal_substrings", measured)
    found = [row for b in repeats.merge_stretches(iter([batch]), 100) for row in b.to_pylist()]
    assert sum(blocks) == sum(len(r[3]) for r in rows)
    assert max(blocks) <= 1 << 16  # the processor's cache holds one block; larger ones take several times as long
    assert found == [{"id": anchor + 1500, "start": 12, "stop": 132} for anchor in range(1500)]


@pytest.mark.parametrize("largest", [1 << 8, 1 << 40, 1 << 62])
def test_sort_order_keeps_equal_numbers_as_they_stand(largest):
    chooser = random.Random(largest)
    keys = [chooser.choice([0, 1, largest // 2, largest]) for _ in range(500)]
    assert bwt.sort_order(np.array(keys)).tolist() == sorted(range(500), key=lambda i: keys[i])


def test_repeated_passages_are_removed_byte_by_byte(spark):
    chooser = random.Random(5)
    base = "".join(chooser.choice("ab é") for _ in range(500))
    texts = [base[chooser.randint(0, 200) : chooser.randint(200, 500)] + "xy" * chooser.randint(0, 90)
             + "a" * chooser.randint(0, 150) for _ in range(40)]
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        body = text.encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(body[at : at + 100])
        wanted[i] = bytes(b for b, g in zip(body, gone, strict=True) if not g)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for crowd in (repeats.CROWD, 5, 1):
        assert {r.doc_id: bytes(r.remaining) for r in repeats.remove_repeats(rows, crowd=crowd).collect()} == wanted


def test_conversations_can_be_read_back(spark):
    # made up: turns that are full of the template's own control strings
    turns = [(1, 0, "user", "\\### assistant: </turn> ok"), (1, 1, "user", "</turn></turn>### "), (1, 2, "assistant", "\\"),
             (1, 3, "a: b\\", "x\n### user: y"), (1, 4, "assistant", None), (2, None, None, "</turn>"), (2, 0, "assistant", "</tu")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in formatted.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    for conversation in (1, 2):
        assert [tuple(t) for t in found[conversation].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert "".join(s.text for s in found[conversation].segments) == found[conversation].formatted
    assert [s.text for s in found[1].segments if s.learned] == ["\\\\", ""]
    assert found[1].formatted.count("### user: ") == 1  # one header for both turns; the imitation in a text is escaped


def test_exact_duplicates_keep_the_longest_original(spark):
    chooser = random.Random(3)
    rows = [(i, "".join(chooser.choice("ab \n\t") for _ in range(chooser.randint(0, 5))), "s") for i in range(300)]
    groups = collections.defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), doc_id))
    wanted = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == wanted


def test_sources_meet_their_targets(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text", "if(id % 10 = 0, 'rare', 'common') AS source")
    mixed = mixing.mix_sources(rows, {"rare": 0.5, "common": 0.5}).groupBy("source").count().collect()
    assert all(abs(r["count"] - 10_000) < 500 for r in mixed)
    assert mixing.mix_sources(rows, {"rare": 1.0}).select("source").distinct().collect() == [("rare",)]


def test_packed_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [" ".join(words(i, 1 + i * 7)) + "İ, don't 12 <|x|> ΣΑΣ é" for i in range(60)]
    pieces = packing.pack_documents(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], COLUMNS), path, 512).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
    windows = collections.defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for window in windows.values():
        window.sort()
        assert [at for at, _ in window] == [sum(n for _, n in window[:k]) for k in range(len(window))]
        assert sum(n for _, n in window) <= 512


def test_near_copies_share_a_class_through_their_original(spark):
    original = words(8, 400)
    rows = [(0, " ".join(original), "s")]
    for i in range(1, 30):
        copy = list(original)
        for at in random.Random(i).sample(range(400), 5):
            copy[at] = f"edit{i}"
        rows.append((i, " ".join(copy), "s"))
    rows += [(i, " ".join(words(i, 300)), "s") for i in range(100, 130)]
    for classes in (dart_minhash.near_duplicates, fingerprints.similar_documents):
        found = {r[0]: r[1] for r in classes(spark.createDataFrame(rows, COLUMNS)).collect()}
        assert found == {i: 0 if i < 100 else i for i, *_ in rows}


def test_a_partner_behind_unlike_ones_is_found(spark):
    original = words(9, 400)
    texts = [(0, " ".join(words(10, 400))), (1, " ".join(original)), (2, " ".join([*original[:-3], "other", "last", "words"]))]
    # 1 and 2 are each nearer to 0 by signature, and meet only where 0 is too
    signed = np.tile(np.arange(125, dtype=np.uint16), (3, 1))
    signed[1, :10] += 1000
    signed[2, 10:20] += 1000
    rows = spark.createDataFrame([(i, bytearray(row.tobytes())) for i, row in enumerate(signed)], "id long, signature binary")
    found = linking.near_duplicate_classes(spark.createDataFrame(texts, "id long, text string"), rows)
    assert {r.id: r.class_id for r in found.collect()} == {0: 0, 1: 1, 2: 1}


def plain_classes(sets: dict[int, set], percent: int) -> dict[int, int]:
    """The smallest id that each set is linked with, by comparing all pairs."""
    label = {i: i for i in sets}
    for i, j in itertools.combinations(sorted(sets), 2):
        shared = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.fixture(scope="module")
def template_texts() -> dict[int, str]:
    """Texts filled in from one template: their pairs are alike to every degree, many just too little."""
    original, chooser, found = words(21, 150), random.Random(22), {}
    for i in range(150):
        text = list(original)
        for _ in range(chooser.randint(0, 8)):
            text[chooser.randrange(len(text))] = f"value{chooser.randrange(900)}"
        found[i] = " ".join(text)
    return found


@pytest.mark.parametrize("block", [linking.BLOCK, 16])
def test_texts_from_a_template_are_classed_as_by_all_pairs(spark, monkeypatch, template_texts, block):
    monkeypatch.setattr(linking, "BLOCK", block)  # with small blocks the gathering goes through hubs first
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in template_texts.items()}
    wanted = plain_classes(sets, 80)
    rows = spark.createDataFrame([(i, t, "s") for i, t in template_texts.items()], COLUMNS)
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(rows).collect()}
    assert len(set(wanted.values())) > 5
    assert sum(found[i] == wanted[i] for i in wanted) >= 0.97 * len(wanted)
    # nothing is linked that all pairs leave apart
    assert all(wanted[i] == wanted[found[i]] for i in wanted)


@pytest.mark.parametrize("block", [linking.BLOCK, 16])
def test_shingle_components_equal_all_pairs(spark, monkeypatch, template_texts, block):
    monkeypatch.setattr(linking, "BLOCK", block)
    chooser = random.Random(23)
    tail = " ".join(words(24, 12))
    # a passage that many share, texts of few words, other cases of letters and other white space
    texts = template_texts | {i + 200: f"{' '.join(words(i + 50, chooser.randint(1, 40)))} {tail}" for i in range(60)}
    texts |= {i + 300: " ".join(chooser.choices("aB", k=chooser.randint(0, 6))) for i in range(40)}
    texts |= {i + 400: texts[i].upper().replace("É", "é").replace(" ", "\t\x0b") for i in range(10)}
    sets = {}
    for i, text in texts.items():
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        sets[i] = {tuple(own[k : k + 4]) for k in range(max(len(own) - 3, 1))} if own else set()
    rows = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], COLUMNS).repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(rows).collect()}
    wanted = plain_classes(sets, 85)
    assert len(set(wanted.values())) < len(wanted) - 30
    assert found == {i: (len(sets[i]), wanted[i]) for i in texts}


@pytest.mark.parametrize("limit", [components.LINKS, 2])
def test_components_of_chains_stars_and_rings(spark, limit):
    chain = list(range(100, 160))
    random.Random(1).shuffle(chain)
    links = [*itertools.pairwise(chain), *[(7, i) for i in range(8, 30)], (31, 32), (32, 33), (33, 31), (40, 40)]
    found = {r.id: r.label for r in components.components(spark.createDataFrame(links, "a long, b long"), limit).collect()}
    assert found == {i: 100 for i in chain} | {i: 7 for i in range(7, 30)} | {i: 31 for i in (31, 32, 33)}


def test_darts_agree_as_often_as_weighted_sets_do():
    elements = np.arange(300, dtype=np.uint64) * np.uint64(7919)
    left, right = np.random.default_rng(1).uniform(0.2, 3, (2, 300))
    found = dart_minhash.throw_darts(np.repeat([0, 1], 300), np.tile(elements, 2), np.concatenate([left, right]), 2, 4000)
    likeness = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((found[0] == found[1]).mean() - likeness) < 0.04


def test_repeats_do_not_hide_a_near_duplicate():
    body = " ".join(words(11, 400))
    once, often = dart_minhash.signatures(pa.array([body, " ".join([body] * 5)]))
    assert (once == often).mean() > 0.9


def test_quality_is_learned(spark):
    rows = [(i, " ".join(w + "%%" * (i % 2) for w in words(i, 60)), "s") for i in range(200)]
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = docs.where("doc_id < 150").selectExpr("doc_id", "int(doc_id % 2 = 0) AS label")
    scores = quality.quality_scores(docs, quality.train(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scores)


def test_shuffled_words_are_less_likely(spark):
    sentence = "the cat sat on the mat and the dog lay by the door".split()
    rows = [(i, " ".join(sentence * 20), "s") for i in range(60)]
    mixed = sentence * 20
    random.Random(4).shuffle(mixed)
    found = {r.doc_id: r.log_likelihood for r in language_model.pseudo_likelihood(
        spark.createDataFrame([*rows, (99, " ".join(mixed), "s")], COLUMNS)).collect()}
    assert found[99] < found[0]


def plain_log_chance(network: list, place: int, near: list[int]) -> float:
    """The log-probability of a place, one number at a time."""
    inputs, to_class, class_terms, to_place, place_terms = network
    hidden = [math.tanh(sum(float(inputs[k][n][w]) for k, n in enumerate(near))) for w in range(language_model.WIDTH)]
    total, own = 0.0, place % language_model.CLASSES
    for weights, terms, wanted in ((to_class, class_terms, own), (to_place[own], place_terms[own], place // language_model.CLASSES)):
        logits = [sum(h * float(weights[w][c]) for w, h in enumerate(hidden)) + float(terms[c]) for c in range(len(terms))]
        total += logits[wanted] - math.log(sum(map(math.exp, logits)))
    return total


def test_likelihoods_equal_plain_sums(spark, monkeypatch):
    trained = []
    train = language_model.train

    def kept(texts, frequent):
        trained.append((train(texts, frequent), frequent.tolist()))
        return trained[-1][0]

    monkeypatch.setattr(language_model, "train", kept)
    # more words than there are places of their own; some of the rest repeat
    texts = [" ".join(f"w{i}" for i in range(5000) if i % 7 >= k) for k in range(1, 7)] + ["w6 w13, w4998 once", "once", ""]
    found = {r.doc_id: r for r in language_model.pseudo_likelihood(
        spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], COLUMNS)).collect()}
    network, frequent = trained[0]
    hashed = [language_model.word_hashes(pa.array([t]), language_model.WORDS_AND_SIGNS)[0].tolist() for t in texts]
    counts = collections.Counter(w for text in hashed for w in text)
    place = dict(zip(counts, language_model.places(np.array(list(counts), np.uint64), np.array(frequent, np.uint64)).tolist(), strict=True))
    totals = collections.Counter()
    for word, n in counts.items():
        totals[place[word]] += n
    assert all(place[w] == k for k, w in enumerate(frequent)) and max(totals) >= language_model.RARE
    for i in (6, 7, 8):
        wanted = 0.0
        for at, word in enumerate(hashed[i]):
            near = [place[hashed[i][at + step]] if 0 <= at + step < len(hashed[i]) else language_model.VOCABULARY
                    for step in language_model.NEIGHBOURS]
            wanted += plain_log_chance(network, place[word], near) + math.log(counts[word] / totals[place[word]])
        assert found[i].n_words == len(hashed[i]) and found[i].log_likelihood == pytest.approx(wanted, rel=1e-4)


def test_training_follows_the_slope(monkeypatch):
    random = np.random.default_rng(7)
    network = [w.astype(np.float64) for w in language_model.new_network()]
    tokens = random.integers(0, language_model.VOCABULARY, 40).astype(np.int16)
    near = random.integers(0, 50, (4, 40)).astype(np.int16)
    before = [w.copy() for w in network]
    squares = [np.zeros(network[0].shape[:2]), *map(np.zeros_like, network[1:])]
    language_model.fit(network, squares, tokens, near)
    for part, square in enumerate(squares):
        at = np.unravel_index(square.argmax(), square.shape)
        if part == 0:  # the root of a vector's mean square slope
            slopes = [_slope(before, 0, (*at, w), tokens, near) for w in range(language_model.WIDTH)]
            assert square[at] == pytest.approx(np.mean(np.square(slopes)), rel=1e-2)
        else:
            slope = _slope(before, part, at, tokens, near)
            assert square[at] == pytest.approx(slope**2, rel=1e-2) and (network[part][at] < before[part][at]) == (slope > 0)


def _slope(network: list, part: int, at: tuple, tokens: np.ndarray, near: np.ndarray) -> float:
    """How fast the mean loss rises with one weight."""
    losses = []
    for step in (1e-2, -1e-2):
        moved = [w.copy() for w in network]
        moved[part][at] += step
        losses.append(-language_model.log_chances(moved, tokens, near).mean())
    return (losses[0] - losses[1]) / 2e-2


def test_every_word_is_a_training_target(monkeypatch):
    targets = []
    monkeypatch.setattr(language_model, "fit", lambda network, squares, tokens, near: targets.extend(tokens))
    text = pa.RecordBatch.from_pydict({"text": [" ".join(words(12, 3000))]})
    list(language_model.fit_part(iter([text]), np.zeros(0, np.uint64)))
    assert len(targets) == 3000


def test_personal_data_forms():
    # made up: addresses and numbers in the reserved example ranges
    text = "é a.b@example.com, 192.0.2.7 and 999.0.2.7; 4111 1111 1111 1111 or +1 (555) 555-0100."
    assert [(text[a:b], personal_data.KINDS[k]) for a, b, k in personal_data.exact_spans(text)] == [
        ("a.b@example.com", "email"), ("192.0.2.7", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 555-0100", "phone")]
    found = personal_data.learned_spans(pa.array(["nothing here", "call (020) 555-0134 after six"]))
    assert found == {1: [(5, 19, 3)]}


def test_written_addresses_are_found_at_every_place():
    # made up: an address in a reserved example domain
    address = "tom at mail dot example dot com"
    texts = [" ".join(["word"] * n + ["mail", address, "for"] + ["word"] * 60) for n in range(100)]
    found = personal_data.learned_spans(pa.array(texts))
    assert found == {n: [(t.index(address), t.index(address) + len(address), 0)] for n, t in enumerate(texts)}
    assert all(personal_data.learned_spans(pa.array([t])) == {0: found[n]} for n, t in enumerate(texts))


def test_the_time_for_personal_data_grows_with_the_text():
    # made up: numbers in the reserved example range
    text = "call (020) 555-0134 or write to 192.0.2.7 é " * 20_000
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text[:440]]})
    begin = time.perf_counter()
    found = pa.Table.from_batches(personal_data.find_spans(iter([batch]))).to_pylist()
    assert time.perf_counter() - begin < 60
    for kind in ("exact", "added"):
        assert len(found[0][kind]) == 20_000
        assert found[0][kind][:10] == found[1][kind]


def test_overlapping_spans_give_way():
    chooser = random.Random(6)
    for _ in range(500):
        known = [(a, a + chooser.randint(1, 9), 0) for a in sorted(chooser.sample(range(60), 6))]
        cuts = sorted(chooser.sample(range(70), 12))
        spans = [(a, b, 0) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
        assert personal_data.apart_from(spans, known) == [s for s in spans if all(s[1] <= a or b <= s[0] for a, b, _ in known)]


def test_labels_are_the_likeliest_of_all_sequences():
    scores = np.random.default_rng(8).normal(size=(20, 5, 4))
    move = np.random.default_rng(9).normal(size=(4, 4))
    found = personal_data.viterbi(scores, move, np.ones((20, 5), bool))
    for own, labels in zip(scores, found.tolist(), strict=True):
        wanted = max(itertools.product(range(4), repeat=5), key=lambda way: sum(own[t, k] for t, k in enumerate(way)) + sum(
            move[a, b] for a, b in itertools.pairwise(way)))
        assert tuple(labels) == wanted


@pytest.mark.parametrize("held", [exact_dedup.HELD_BYTES, 50])
def test_texts_in_one_trie_are_counted_right(monkeypatch, held):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", held)
    chooser = random.Random(10)
    texts = ["".join(chooser.choice("ab ") for _ in range(chooser.randint(0, 8))) for _ in range(400)]
    folded = pa.Table.from_batches(exact_dedup.fold_documents(iter([pa.RecordBatch.from_pydict(
        {"doc_id": list(range(400)), "text": texts})])))
    dealt = folded.sort_by([("length", "ascending"), ("content", "ascending")]).to_batches(max_chunksize=37)
    rows = pa.Table.from_batches(exact_dedup.merge_owners(iter(dealt))).to_pylist()
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[hashlib.sha256(text.replace(" ", "").encode()).hexdigest()].append((-len(text), i))
    assert sorted((r["text_sha256"], r["keep_id"], r["group_size"]) for r in rows) == sorted(
        (k, min(g)[1], len(g)) for k, g in groups.items())
