"""Vector codes, fingerprints and spelling variants against brute force, over small made-up tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallerflow.llm import fingerprints, spelling_variants, vector_codes


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


@pytest.mark.parametrize("spread", [1, 3, 1000, 2**24])
def test_equal_average_search_equals_brute_force(spread):
    """Small numbers give many ties."""
    rng = np.random.default_rng(spread)
    for entries in (1, 2, 16, 100):
        vectors, book = (rng.integers(-spread, spread + 1, (n, 8)) for n in (500, entries))
        for got, want in zip(vector_codes.nearest_entries(vectors, book), nearest(vectors, book), strict=True):
            assert got.tolist() == want.tolist()


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 16)).round(1)
    odd = [None, [], [1.0] * 15, [1.0] * 8, [float("nan")] * 16, [float("-inf")] * 16, [None] * 16]
    rows = [(299 - i, v.tolist(), "x", i % 3) for i, v in enumerate(vectors)] + [(400 + i, v, "x", 1) for i, v in enumerate(odd)]
    rows += [(None, [0.5] * 16, "x", None), (7, rows[292][1], "y", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, row int")
    found = vector_codes.compress_vectors(table.repartition(5), parts=4, entries=5, rounds=3)

    usable = [r for r in rows if r[1] and len(r[1]) == 16 and np.isfinite(np.array(r[1], float)).all()]
    whole = np.floor(4096 * np.array([r[1] for r in usable])).astype(np.int64).reshape(-1, 4, 4)
    first = sorted(range(len(usable)), key=lambda i: (usable[i][0] is None, usable[i][0] or 0))[:5]
    codes, errors = [], 0
    for part in range(4):
        own, book = whole[:, part], whole[first, part].copy()
        for _ in range(3):
            index, _ = nearest(own, book)
            for entry in set(index.tolist()):
                book[entry] = own[index == entry].sum(axis=0) // (index == entry).sum()
        index, distance = nearest(own, book)
        codes.append(index)
        errors = errors + distance
        assert found.codebooks[part].tolist() == book.tolist()
    want = Counter((r[0], r[3], bytes(code), error) for r, code, error in zip(usable, np.stack(codes, 1).tolist(), errors.tolist(), strict=True))
    assert Counter((r.vec_id, r.row, bytes(r.code), r.error) for r in found.codes.collect()) == want
    none = vector_codes.compress_vectors(table.where("vec_id >= 400 and vec_id <> 403"), parts=4)
    assert (none.codes.count(), none.codes.columns, none.codebooks) == (0, ["vec_id", "row", "code", "error"], [])


def test_very_large_numbers_are_held(spark):
    table = spark.createDataFrame([(i, [1e300 * (-1) ** i] * 16) for i in range(4)], "vec_id long, embedding array<double>")
    rows = vector_codes.compress_vectors(table, entries=1).codes.collect()
    assert len(rows) == 4 and all(r.error > 0 for r in rows)


def terms(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_likeness_estimates_generalised_jaccard(spark):
    """Made-up texts that share some of their words, with phrases repeated so that weights differ."""
    rng = random.Random(8)
    rows = []
    for i in range(300):
        phrases = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(60)]
        both = [rng.choice(phrases[:20]) for _ in range(20)]
        texts = [" ".join(both + [rng.choice(phrases) for _ in range(rng.randrange(25))]) for _ in "ab"]
        rows.append((i, *texts, "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, other string, f0 string")
    found = fingerprints.with_fingerprints(table, {"text": "a", "other": "b"}).withColumn("near", fingerprints.likeness("a", "b"))
    errors = []
    for row in found.collect():
        a, b = terms(row.text), terms(row.other)
        errors.append(row.near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.01
    assert np.sqrt(np.mean(np.square(errors))) < 1.2 * 0.5 / fingerprints.SAMPLES**0.5
    assert found.columns == ["doc_id", "text", "other", "f0", "a", "b", "near"]


def test_fingerprints_of_odd_texts(spark, monkeypatch):
    long = " ".join(f"w{i}" for i in range(70_000))
    texts = [None, "", " \n", "One two", "one  TWO", "one", long, long, f"{long} end", "É a b c d", "é a b c d"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = [r.f for r in fingerprints.with_fingerprints(table, {"text": "f"}).orderBy("doc_id").collect()]
    assert {len(f) for f in prints} == {4 * fingerprints.SAMPLES}
    assert prints[0] == prints[1] == prints[2] == "0" * len(prints[0])
    assert prints[3] == prints[4] != prints[5]
    assert prints[6] == prints[7]
    assert prints[9] != prints[10]
    monkeypatch.setattr(fingerprints, "HELD", 1000)
    assert fingerprints.fingerprints([t or "" for t in texts]) == prints
    near = table.select(fingerprints.likeness(F.lit(prints[6]), F.lit(prints[8])).alias("n"),
                        fingerprints.likeness(F.lit(None).cast("string"), F.lit(prints[8])).alias("none")).first()
    assert near.n > 0.95 and near.none is None
    assert fingerprints.with_fingerprints(table.limit(0), {"text": "text"}).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_scan_finds_all_words_one_edit_away():
    rng = random.Random(9)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(600)})
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b))) for a, b in zip(words, words[1:], strict=False)]
    for word in [*words, "", "bbbbbbbb"]:
        assert [words[i] for i in spelling_variants.scan(word, words, shared)] == [w for w in words if one_edit(word, w)]


@pytest.mark.parametrize("list_words", [3, spelling_variants.LIST_WORDS])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, list_words):
    """Made-up words of few letters, so that many are near and counts tie; short ones and numbers lie between."""
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (list_words,))
    rng = random.Random(10)
    words = ["".join(rng.choice("aBÉ") for _ in range(rng.randint(5, 7))) for _ in range(300)]
    texts = [None, "", "aaaaaaa1aaaaaab aaaaaa×aaaaaa"] + [" ".join(rng.choice(words[: 2 ** rng.randrange(9)]) + rng.choice(["", ".", "1"]) for _ in range(200)) for _ in range(80)]
    texts.append("oooooo " * 200 + "ooooov " * 30 + "oooovv " * 6 + "ooovvvv " * 6)
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts: Counter[str] = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() or c == "×" else " " for c in text or "").replace("É", "\0").lower().replace("\0", "É").split():
            counts[word] += len(word) >= 6
    counts = Counter({w: n for w, n in counts.items() if n >= 5})
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    found = spelling_variants.spelling_variants(table).collect()
    assert len(forms) > 10 and any(f in forms for f in forms.values())
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == sorted(
        (w, forms.get(w, ""), root(w), n, len(near[w]), counts[forms[w]] if w in forms else 0) for w, n in counts.items())
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0
