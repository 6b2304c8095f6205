"""Learned decision lists over text statistics.

Statistics of a text come from built-in functions.  Rules are learned from labelled documents by
sequential covering: a rule grows threshold by threshold while that makes it purer, loses its last
thresholds again where held-out documents are better off without them, and takes the documents it covers
out of play for the next rule.  The result is a short ordered list that reads like a hand-written filter,
and it is applied as one conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.session import materialize
from tallerflow.sources.tables import read_table

#: Labelled documents that rules are learned from, at most.
FIT_ROWS = 20_000
MAX_RULES = 10
MAX_CONDITIONS = 4
#: Share of rejected documents that must be bad ones, on those held out, for a rule to be taken.
MIN_PRECISION = 0.95
#: Bad documents that a rule must catch, on those held out.
MIN_COVERED = 5
THRESHOLDS = 40

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals"]

_SPACE = "[\\x20\\x09-\\x0D]"


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def features() -> dict[str, Column]:
    """What rules may compare with a threshold, by name."""
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": _ratio("word_chars", "n_words"),
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "duplicate_lines_per_word": _ratio("n_dup_lines", "n_words"),
        "repeated_share": _ratio("n_repeat_words", "n_words"),
        "distinct_share": _ratio("n_distinct_words", "n_words"),
        "capital_share": _ratio("n_capitals", "word_chars"),
    }


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""

    def count(low: Column) -> Column:
        # A window is a number: its high bits are a hash, the low ones (enough for all words) its position.
        windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda word, i: F.xxhash64(
            word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))

        def places(found: Column) -> Column:
            def same(window: Column, i: Column) -> Column:
                return window.bitwiseOR(low) == F.get(found, i).bitwiseOR(low)

            repeated = F.filter(found, lambda window, i: same(window, i + 1) | same(window, i - 1))
            return F.sort_array(F.transform(repeated, lambda window: window.bitwiseAND(low)))

        def covered(at: Column) -> Column:
            new = F.transform(at, lambda place, i: F.least(F.coalesce(F.get(at, i + 1) - place, F.lit(3)), F.lit(3)))
            return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

        return _with(_with(F.sort_array(windows), places), covered)

    return _with(F.pow(F.lit(2.0), F.length(F.bin(F.size(words)))).cast("long") - 1, count)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` as struct ``row``, with the ``STATISTICS`` of its whole ``text`` (null: none) beside it.

    Words are runs between ASCII white space.  ``word_chars``: their characters; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words
    inside three-word windows that occur twice or more in the text, the first occurrence included.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACE + "+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def without(pattern: str) -> Column:
        return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))

    statistics = _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        without("[#*$%&|<>]").cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        without("[A-Z]").cast("long").alias("n_capitals")))
    # As a generator's output the statistics are computed once; filters on them stay above it.
    return documents.select(F.struct("*").alias("row")).select("row", F.inline(F.array(statistics)))


def base_failed() -> Column:
    """Whether a text is too short or mostly repetition, which needs no learning."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A feature at most, or above, a threshold."""

    feature: str
    above: bool
    threshold: float
    bin: int

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _purity(bad: int, good: int) -> float:
    return math.log2((bad + 1) / (bad + good + 2))


class _Counts:
    """Counts labelled documents by feature and bin; only these totals reach the Spark driver."""

    def __init__(self, labelled: DataFrame) -> None:
        self.names = list(features())
        values = labelled.select("bad", "held_out", *[c.alias(n) for n, c in features().items()])
        steps = [i / THRESHOLDS for i in range(THRESHOLDS)]
        grid = values.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in self.names]).first()
        self.grid = {n: sorted(set(grid[n] or [])) for n in self.names}
        self.rows = materialize(values.select("bad", "held_out", *[self._bin(n).alias(n) for n in self.names]).groupBy("bad", "held_out", *self.names).count(), "bins")

    def _bin(self, name: str) -> Column:
        """The number of thresholds below the value."""
        grid = F.array(*[F.lit(t) for t in self.grid[name]]).cast("array<double>")
        return F.size(F.filter(grid, lambda threshold: threshold < F.col(name)))

    def _where(self, rule: Rule, taken: list[Rule]) -> DataFrame:
        def covers(conditions: Rule) -> Column:
            out = F.lit(True)
            for c in conditions:
                out &= F.col(c.feature) > c.bin if c.above else F.col(c.feature) <= c.bin
            return out

        rows = self.rows.where(covers(rule))
        for other in taken:
            rows = rows.where(~covers(other))
        return rows

    def best_condition(self, rule: Rule, taken: list[Rule]) -> Condition | None:
        """The condition that gains most when it is added to ``rule``, if any does."""
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("bin")) for n in self.names]))
        counts = self._where(rule, taken).where("not held_out").select("bad", "count", pairs.alias("p")) \
            .groupBy("p.feature", "p.bin", "bad").agg(F.sum("count").alias("n")).collect()
        best, most = None, 1e-9
        for name in self.names:
            own = {(r["bin"], r["bad"]): r["n"] for r in counts if r["feature"] == name}
            all_bad, all_good = (sum(n for (_, b), n in own.items() if b == bad) for bad in (True, False))
            bad = good = 0
            for i, threshold in enumerate(self.grid[name]):
                bad, good = bad + own.get((i, True), 0), good + own.get((i, False), 0)
                for above, p, n in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                    gain = p * (_purity(p, n) - _purity(all_bad, all_good))
                    if p + n < all_bad + all_good and gain > most:
                        best, most = Condition(name, above, threshold, i), gain
        return best

    def held_out(self, rule: Rule, taken: list[Rule]) -> list[tuple[int, int]]:
        """Bad and good held-out documents that the first 1, 2, ... conditions of ``rule`` cover."""
        sums = []
        for size in range(1, len(rule) + 1):
            row = self._where(rule[:size], taken).where("held_out").agg(
                F.sum(F.when(F.col("bad"), F.col("count"))), F.sum(F.when(~F.col("bad"), F.col("count")))).first()
            sums.append((row[0] or 0, row[1] or 0))
        return sums


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rules that reject documents.

    ``labelled`` has the ``STATISTICS``, ``bad`` (boolean) and ``held_out`` (boolean; for pruning).  Without bad
    documents, or where none stands out, the list is empty.
    """
    counts = _Counts(labelled)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS and (found := counts.best_condition(rule, rules)):
            rule += (found,)
        if not rule:
            break
        covered = counts.held_out(rule, rules)
        size = max(range(len(rule)), key=lambda i: ((covered[i][0] - covered[i][1]) / max(1, sum(covered[i])), -i))
        bad, good = covered[size]
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule[: size + 1])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept, as one ordered conditional expression: the first rule that fits rejects it."""
    out = F.when(base_failed(), False)
    for rule in rules:
        fits = rule[0].column()
        for condition in rule[1:]:
            fits &= condition.column()
        out = out.when(fits, False)
    return out.otherwise(True)


def rules_from_labels(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from ``documents`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) names.

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their id; a third is held out.
    Labels without id or quality are ignored; of several for one document, the lowest holds.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg((F.min("quality") == 0).alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    held_out = F.pmod(F.xxhash64("row.doc_id", F.lit(1)), F.lit(3)) == 0
    rows = with_statistics(texts).where(~base_failed()) \
        .select(*STATISTICS, F.col("row.bad").alias("bad"), held_out.alias("held_out"))
    return learn_rules(materialize(rows, "labelled_statistics"))


def reject_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the base limits and the learned rules, with their columns unchanged.

    A null, empty or very short text fails the base limits.  Repeated rows are judged one by one.
    """
    rules = rules_from_labels(documents, labels)
    return with_statistics(documents).where(verdict(rules)).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every row of the ``documents`` table, by rules learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    rules = rules_from_labels(documents, read_table(spark, data_dir, "labels"))
    return with_statistics(documents.select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), *STATISTICS[:5], base_failed().alias("base_failed"), verdict(rules).alias("kept"),
        *STATISTICS[5:])
