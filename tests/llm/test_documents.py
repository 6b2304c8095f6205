"""Training-data operators over small tables with odd rows, against brute force or the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tallerflow.llm import (
    elias_fano,
    line_deduplication,
    near_duplicates,
    packing,
    piece_tokens,
    quality_rules,
    sharding,
    token_files,
)
from tallerflow.llm.word_tokens import WordTokens

SCHEMA = "doc_id long, text string, lang string, n_lines string, row string, size string"
WORDS = [f"w{i}" for i in range(300)]


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: near copies, exact copies, shared lines, null, empty, blank and very long ones."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(120)]
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, "One  two"), (6, "one two")]
    for i in range(10, 40):
        words = list(base)
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    rows += [(50, rows[10][1]), (50, rows[10][1]), (None, "no id"), (None, rows[12][1])]
    rows += [(i, f"A Shared Line of text \n own {i}\n\nshort\n  a shared line OF text") for i in range(60, 66)]
    return rows + [(70, " ".join(rng.choice(WORDS) for _ in range(30_000))), (71, "a b c a b c\nx | y\nx | y\n É é #")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in made_up_texts()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [2, near_duplicates.BLOCK_DOCUMENTS])
def test_near_duplicates_equal_brute_force(documents, empty, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(near_duplicates, "BRANCHES", 2 if block == 2 else near_duplicates.BRANCHES)
    rows = made_up_texts()
    found = near_duplicates.near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((i, len(shingles(t))) for i, t in rows)
    known = [(i, shingles(t)) for i, t in rows if i is not None]
    reach = {i: i for i, _ in known}
    links = [(a, b) for a, s in known for b, t in known if s and t and 100 * len(s & t) >= 75 * len(s | t)]
    for _ in known:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert all(r.component_id == reach[r.doc_id] and r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert {(r.component_id, r.kept) for r in found if r.doc_id is None} == {(None, True), (reach[16], False)}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize(("first", "second", "shared"), [(64, 64, 55), (64, 62, 54), (64, 63, 55), (60, 64, 54), (64, 85, 64), (64, 65, 56)])
def test_small_sets_are_linked(first, second, shared):
    """Sets about as large as a sketch, just similar enough."""
    assert shared >= 0.75 * (first + second - shared)
    for seed in range(300):
        values = np.random.default_rng(seed).integers(0, 2**63, first + second - shared, np.uint64)
        sets = [np.sort(values[:first]), np.sort(values[first - shared :])]
        assert near_duplicates.link_sets(np.array([1, 2]), sets, np.array([1, 2])) == [(1, 2)]


def test_shortened_copies_are_linked(spark):
    """Each short text is the start of an earlier, longer one, and shares no word with the rest."""
    rows = []
    for pair in range(400):
        words = [f"{pair}w{i}" for i in range(82 + pair % 8)]
        short = max(-(-3 * (len(words) - 4) // 4) + 4, 66)
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:short]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_copies_without_own_ids_leave_the_corpus(spark):
    texts = [" ".join(f"{t}{i}" for i in range(20)) for t in "abc"]
    rows = [(1, texts[0]), (None, texts[0]), (2, texts[1]), (2, texts[1]), (2, texts[2]), (None, texts[2]), (None, ""), (3, "alone")]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in kept) == sorted([*texts, "", "alone"])


def test_repeated_lines(documents, empty):
    out = line_deduplication.drop_repeated_lines(documents)
    rows = {r.doc_id: r for r in out.collect()}
    assert out.count() == documents.count()
    assert set(out.columns) == set(documents.columns) | {"n_dropped"}
    assert rows[60].text == "A Shared Line of text \n own 60\n\nshort\n  a shared line OF text"
    assert (rows[61].text, rows[61].n_lines, rows[61].n_dropped) == (" own 61\n\nshort", 5, 2)
    assert (rows[1].text, rows[1].n_lines, rows[1].n_dropped) == ("", 1, 0)
    assert rows[50].text == ""  # a copy of document 14
    assert line_deduplication.drop_repeated_lines(empty).count() == 0


def test_shards_are_even_and_gapless(documents, empty):
    rows = sharding.shard_documents(documents, shards=3).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in made_up_texts())
    for shard in range(3):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert sharding.shard_documents(empty).count() == 0


def test_slot_map_moves_few_slots(spark):
    sizes = spark.range(400).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 7 + 100).alias("bytes"))
    first = sharding.balanced_map(sizes, 4)
    second = sharding.balanced_map(sizes, 5, first)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    assert {r.version for r in second.collect()} == {2}
    assert sum(before[s] != after[s] for s in before) <= 400 / 5 + 8
    totals = Counter()
    for row in sizes.collect():
        totals[after[row.virtual_slot]] += row.bytes
    assert max(totals.values()) - min(totals.values()) < 400


def test_token_files_round_trip(spark, documents, empty, tokenizer_path):
    path = token_files.write_token_files(documents, tokenizer_path, file_ids=5_000)
    rows = token_files.read_token_files(spark, path).orderBy("file", "place").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in made_up_texts())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert token_files.read_token_files(spark, token_files.write_token_files(empty, tokenizer_path)).count() == 0


@pytest.mark.parametrize("top", [0, 1, 900, 2**40, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, 2, 700])
def test_elias_fano(top, count):
    rng = random.Random(count)
    values = sorted(rng.randint(0, top) for _ in range(count))
    coded = elias_fano.Sequence(elias_fano.encode(np.array(values, np.uint64)))
    assert coded.all().tolist() == values == [coded[i] for i in range(len(coded))]


def test_packing_keeps_every_id(documents, empty, tokenizer_path):
    rows = packing.pack_documents(documents.where("doc_id <> 50 or doc_id is null"), tokenizer_path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in made_up_texts():
        if doc_id not in (None, 50):
            own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
            joined = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
            assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 256
    assert packing.pack_documents(empty, tokenizer_path).count() == 0


def test_differencing_is_near_equal():
    rng = random.Random(1)
    sizes = [rng.randint(1, 1000) for _ in range(400)]
    sums = np.bincount(packing.difference(sizes, 50), sizes, minlength=50)
    assert sums.sum() == sum(sizes)
    assert sums.max() - sums.min() < 20


def test_statistics_and_rules(spark, documents, empty):
    rows = {r.row.doc_id: r for r in quality_rules.with_statistics(documents).collect()}
    assert [rows[71][c] for c in quality_rules.STATISTICS] == [15, 15, 3, 1, 12, 9, 0]
    assert [rows[1][c] for c in quality_rules.STATISTICS] == [0] * 7
    # Invented texts: bad ones hold bars.
    texts = [(i, " ".join(f"{WORDS[(i * j) % 299]}" + (" |" if i % 4 == 0 else "") for j in range(1, 90))) for i in range(1, 240)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in texts] + [(None, 0), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.reject_low_quality(docs, labels).collect()}
    passing = {r.row.doc_id for r in quality_rules.with_statistics(docs).where(~quality_rules.base_failed()).collect()}
    assert kept == {i for i in passing if i % 4}
    assert quality_rules.rules_from_labels(docs, labels.limit(0)) == []
    assert quality_rules.reject_low_quality(empty, labels).columns == documents.columns


PARTS = ["a", "The", "the", "  ", " ", "\n", "\t", ".", "!?", "é", "É", "İ", "̇", "́", "Σ", "日本", "😀", "▁", "<s>", "<|endoftext|>",
         "'s", "don't", "1", "23", "\x00", "\xa0", "\x1c", "ing", " " * 17, "<0x41>",
         "ÀB", "÷", "×.", "é?!", "…", "<|ENDOFTEXT|>", "'S", "--", "x)", "'"]


def test_encoders_equal_their_libraries(tokenizer_path):
    """Texts are made up of characters that tokenizers treat in special ways."""
    rng = random.Random(3)
    words, tokenizer = WordTokens(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, library = piece_tokens.PieceTokens(model), SentencePieceProcessor(model_file=model)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    for text, encoded in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(encoded, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(pieces.encode(text), "<u4")
        assert ids.tolist() == library.encode(text)
        assert pieces.decode(ids) == library.decode(ids.tolist())


def test_long_words_are_not_remembered(tokenizer_path):
    """Unspaced text is a single word, so memory would grow with the texts; these are made-up paragraphs."""
    words, rng = WordTokens(tokenizer_path), random.Random(7)
    texts = ["".join(rng.choice("天地玄黄宇宙洪荒日月") for _ in range(400)) for _ in range(50)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert [np.frombuffer(i, "<u4").tolist() for i in words.encode([*texts, "a word"])] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in [*texts, "a word"]]
    assert sorted(words.words) == [b"a", b"word"]


@pytest.mark.parametrize("signs", ["0123456789", "天地玄黄宇宙洪荒日月", "กขคงจฉชซ", "1a天.ก"])
def test_long_words_equal_the_library(signs):
    """Unspaced text is a single word, however long it is."""
    rng = random.Random(6)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    word = "".join(rng.choice(signs) for _ in range(5000))
    pieces, library = piece_tokens.PieceTokens(model), SentencePieceProcessor(model_file=model)
    for text in (word, f"a   {word} b"):
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == library.encode(text)


def test_piece_round_trip_over_odd_rows(documents, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = piece_tokens.decode_pieces(piece_tokens.encode_pieces(documents, model), model).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t in made_up_texts())
    assert {r.id_text for r in rows if r.doc_id == 1} == {"2"}
    assert piece_tokens.encode_pieces(empty, model).count() == 0
