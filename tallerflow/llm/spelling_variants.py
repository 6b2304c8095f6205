"""Spelling variants: frequent words, each with the more frequent word that it most likely stands for.

Two words are near if one inserted, deleted or replaced character makes them equal.  Such words share their
first or their second half, so words meet in groups of equal halves.  A group's other halves are sorted, and each
word is compared with the sorted list in one scan: edit distances are computed character by character in a band
of three, those of a prefix that a word shares with the one before are kept, and words whose shared prefix is
already more than one edit away are skipped together.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallerflow.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word's form is at least so many times as frequent as the word.
RATIO = 5
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Larger groups are cut into several lists, and each word scans every one of them.
LIST_WORDS = 50_000

_LAST = chr(0x10FFFF)


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word``, ``n``: occurrences of every run of Latin letters in ``text``, with A-Z lower-cased.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  Words shorter than ``min_length`` are left out.
    """
    # A shorter run holds no match, and a longer one is matched whole.
    find = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                if text:
                    # Bytes change only A-Z to lower case.
                    counts.update(find(text.encode().lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield result()
                    counts.clear()
        yield result()

    return documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def scan(word: str, listed: list[str], shared: list[int]) -> Iterator[int]:
    """Places in the sorted list ``listed`` of the words exactly one edit away from ``word``.

    ``shared`` holds the length of the prefix that each word of the list has in common with the one before.
    """
    size = len(word)
    own = f"\0{word}\0\0\0"
    # After j characters of a listed word: distances to the first j - 1, j and j + 1 characters of the word.
    rows = [(2, 0, 1)] * (size + 3)
    at = known = 0
    while at < len(listed):
        other = listed[at]
        a, b, c = rows[known]
        for sign in other[known:]:
            known += 1
            a = min(a + (own[known - 1] != sign), b + 1)
            b = min(b + (own[known] != sign), a + 1, c + 1)
            c = min(c + (own[known + 1] != sign), b + 1)
            rows[known] = a, b, c
            if a > 1 and b > 1 and c > 1:
                at += 1
                if at < len(listed) and shared[at] >= known:
                    at = bisect_right(listed, other[:known] + _LAST, at)
                break
        else:
            shorter = size - len(other)
            if shorter < 2 and (a, b, c)[shorter + 1] == 1:
                yield at
            at += 1
        if at < len(listed):
            known = min(known, shared[at])


def _scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group, summed up for each word."""
    names = ["word", "n_near", "form_n", "form"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    found: dict[str, tuple[int, int, str]] = {}

    def add(word: str, near: str, n: int) -> None:
        count, best, form = found.get(word, (0, 0, ""))
        found[word] = (count + 1, n, near) if n > best or (n == best and near < form) else (count + 1, best, form)

    def result() -> pa.RecordBatch:
        columns = zip(*((word, *rest) for word, rest in found.items()), strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    listed, of = [], None
    for (half, part, is_listed), members in groupby(rows, key=itemgetter(0, 1, 2)):
        if is_listed:
            # These come first in each group.
            members = list(members)
            listed, of = sorted((rest, word, n) for *_, rest, word, n in members), (half, part)
            rests = [rest for rest, _, _ in listed]
            shared = [0] + [len(commonprefix(pair)) for pair in zip(rests, rests[1:], strict=False)]
        elif of != (half, part):
            continue
        for *_, rest, word, n in members:
            for at in scan(rest, rests, shared):
                _, near, near_n = listed[at]
                first = len(near) // 2
                # Words with both halves in common, as a double letter has it, meet by the first one already.
                if half[0] == "2" and word[:first] == near[:first]:
                    continue
                add(word, near, near_n)
                if len(word) > len(near):
                    add(near, word, n)
            if len(found) >= COUNTED_WORDS:
                yield result()
                found.clear()
    yield result()


def _halves(word: Column, length: Column) -> list[Column]:
    """The two halves of a word of ``length`` as found in ``word``, each with what else there is."""
    first = F.floor(length / 2).cast("int")
    second = length - first
    rest = F.char_length(word) - second
    return [F.struct(F.concat_ws(":", F.lit("1"), length, F.substring(word, F.lit(1), first)).alias("half"),
                     F.substring(word, first + 1, F.char_length(word)).alias("rest")),
            F.struct(F.concat_ws(":", F.lit("2"), length, F.substring(word, rest + 1, second)).alias("half"),
                     F.reverse(F.substring(word, F.lit(1), rest)).alias("rest"))]


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``word``, ``n_near``, ``form_n``, ``form`` for each of ``words`` (``word``, ``n``; distinct) that has near words.

    ``form`` is the near word with the largest ``n``, of several the smallest in code-point order.
    """
    length = F.char_length("word")
    # A word is listed with those of its length, and also looks at those that are one shorter.
    keys = F.array(*_halves(F.col("word"), length), *_halves(F.col("word"), length - 1))
    met = words.where(length > 1).select("word", "n", F.posexplode(keys).alias("key", "of")) \
        .select("of.half", "of.rest", "word", "n", (F.col("key") < 2).alias("own"))
    large = met.groupBy("half").agg(F.count("*").alias("words")).where(F.col("words") > list_words)
    large = materialize(large.select("half", F.ceil(F.col("words") / list_words).alias("lists")), "large_word_groups")
    lists = F.coalesce("lists", F.lit(1))
    cut = met.join(large, "half", "left").select("*", F.explode(F.sequence(F.lit(0).cast("long"), lists - 1)).alias("list")) \
        .select("half", "list", (F.col("own") & (F.pmod(F.xxhash64("word"), lists) == F.col("list"))).alias("listed"), "rest", "word", "n")
    found = cut.repartition("half", "list").sortWithinPartitions("half", "list", F.desc("listed")) \
        .mapInArrow(_scan_groups, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")) \
        .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: where the forms of each word (``word``, ``form``) end.

    Each pass doubles the steps taken.  Forms get more frequent by a factor each, so a few passes do.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        step = materialize(roots.join(ahead, "root", "left"), "form_steps")
        if step.where("ahead is not null").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("ahead", "root").alias("root"))


def spelling_variants(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """All words of ``text`` with at least ``min_length`` letters and ``min_count`` occurrences, grouped by spelling.

    Returns ``word``, ``form`` (the near word with the largest count, if that is at least ``ratio`` times the word's;
    else null), ``root`` (where forms lead to in the end; the word itself if it has none), ``n`` (occurrences),
    ``n_near`` (near words) and ``form_n``.  Null and empty texts hold no words, repeated rows count again, and other
    columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    words = materialize(count_words(documents, min_length).where(F.col("n") >= min_count), "frequent_words")
    found = words.join(near_words(words), "word", "left")
    likely = F.col("form_n") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(likely, F.col("form")).alias("form"), F.when(likely, F.col("form_n")).alias("form_n")), "near_words")
    return found.join(_roots(found.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
