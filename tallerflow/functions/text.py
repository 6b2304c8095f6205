"""Text normalisation expressions.

``canonical_text`` gives the upper-case ASCII form used for every category and
free-text comparison; ``nested_text`` is the lighter form used inside nested
part and supply lists (accents kept).  Both are Spark SQL expressions.
Unicode compatibility decomposition (NFKD) works through tables that Python's
``unicodedata`` gives when a plan is built.  The expressions are deterministic,
so filters that follow them still reach the scan.

The ``*_sql`` builders take a SQL expression and return SQL text; the Column
helpers take a column name.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallerflow.columns import MISSING, PLAN_FAMILIES, PLAN_PASSTHROUGH


def q(name: str) -> str:
    """Quote a column name for use inside SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit_sql(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_sql(x: str) -> str:
    """Remove leading and trailing white space, Unicode spaces included."""
    return f"regexp_replace({x}, '(?U)^\\\\s+|\\\\s+$', '')"


@functools.cache
def _ascii_forms() -> dict[str, str]:
    """ASCII part of the compatibility decomposition (NFKD) of every other character that has one."""
    chars = (chr(c) for c in range(0x80, sys.maxunicode + 1))
    forms = {c: unicodedata.normalize("NFKD", c).encode("ascii", "ignore").decode()
             for c in chars if unicodedata.decomposition(c)}
    return {c: form for c, form in forms.items() if form}


@functools.cache
def _ascii_tables() -> tuple[str, str, str]:
    """SQL literals: characters with a one-character form, these forms in the same order, and the characters with a
    longer form, each with it, as ``str_to_map`` text."""
    forms = _ascii_forms()
    single = {c: form for c, form in forms.items() if len(form) == 1}
    longer = "\n".join(f"{c}\t{form}" for c, form in forms.items() if len(form) > 1)
    return lit_sql("".join(single)), lit_sql("".join(single.values())), lit_sql(longer)


_NON_ASCII = "'[^\\\\x00-\\\\x7F]'"


def ascii_sql(x: str) -> str:
    """The ASCII characters of a string's NFKD (null -> empty string); ASCII text is returned as is."""
    single, forms, longer = _ascii_tables()
    # Few texts hold more than accents, and those few different characters.
    left = "array_distinct(split(regexp_replace(t, '[\\\\x00-\\\\x7F]+', ''), ''))"
    spelled = f"aggregate({left}, t, (s, c) -> replace(s, c, coalesce(try_element_at(str_to_map({longer}, '\n', '\t'), c), '')))"
    return (f"CASE WHEN {x} RLIKE {_NON_ASCII} "
            f"THEN transform(array(translate({x}, {single}, {forms})), t -> CASE WHEN t RLIKE {_NON_ASCII} THEN {spelled} ELSE t END)[0] "
            f"ELSE coalesce({x}, '') END")


def canonical_sql(x: str) -> str:
    """null -> MISSING; NFKD and drop non-ASCII; upper-case; every run of
    characters other than A-Z, 0-9, '+' and space -> one space (line breaks
    included); collapse spaces; trim; empty -> MISSING."""
    s = f"regexp_replace(upper({ascii_sql(x)}), '[^A-Z0-9+ ]+', ' ')"
    s = f"trim(regexp_replace({s}, ' {{2,}}', ' '))"
    return f"coalesce(nullif({s}, ''), '{MISSING}')"


def nested_text_sql(x: str) -> str:
    """null -> ''; white-space runs (line breaks included) -> one space; trim; upper-case."""
    return f"upper(trim(regexp_replace(coalesce({x}, ''), '(?U)\\\\s+', ' ')))"


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR {strip_sql(x)} = '')"


def canonical_text(name: str) -> Column:
    """Canonical upper-case ASCII form of a text column (see ``canonical_sql``)."""
    return F.expr(canonical_sql(q(name)))


def nested_text(name: str) -> Column:
    return F.expr(nested_text_sql(q(name)))


def strip_unicode(name: str) -> Column:
    return F.expr(strip_sql(q(name)))


def is_blank(name: str) -> Column:
    """True for null or for text that is empty after trimming white space."""
    return F.expr(blank_sql(q(name)))


def plan_text(executed: str | None, scheduled: str | None) -> Column:
    """The executed plan text unless it is null or blank, else the scheduled one."""
    ex = q(executed) if executed else "CAST(NULL AS STRING)"
    sc = q(scheduled) if scheduled else "CAST(NULL AS STRING)"
    return F.expr(f"CASE WHEN {blank_sql(ex)} THEN {sc} ELSE {ex} END")


_KM = "'(\\\\d{4,6}KM)'"
_PASS = ", ".join(lit_sql(v) for v in PLAN_PASSTHROUGH)


def plan_family(canonical_name: str) -> Column:
    """Vehicle family of a canonical plan text: MISSING/VARIOS pass; first
    family label contained; else 4-6 digits + KM; else the second token; else
    the text."""
    n = q(canonical_name)
    labels = " ".join(f"WHEN contains({n}, {lit_sql(v)}) THEN {lit_sql(v)}" for v in PLAN_FAMILIES)
    return F.expr(
        f"CASE WHEN {n} IN ({_PASS}) THEN {n} {labels} "
        f"WHEN regexp_extract({n}, {_KM}, 1) <> '' THEN regexp_extract({n}, {_KM}, 1) "
        f"WHEN size(split({n}, ' ')) > 1 THEN split({n}, ' ')[1] ELSE {n} END")


def plan_stage(canonical_name: str) -> Column:
    """Plan stage of a canonical plan text: SMn[+SARTn], SARTn, nnnnKM, S or GENERAL."""
    n = q(canonical_name)
    sm = f"regexp_extract({n}, '(SM\\\\d(?:\\\\+SART\\\\d+)?)', 1)"
    sart = f"regexp_extract({n}, '(SART\\\\d+)', 1)"
    km = f"regexp_extract({n}, {_KM}, 1)"
    return F.expr(
        f"CASE WHEN {n} IN ({_PASS}) THEN {n} WHEN {sm} <> '' THEN {sm} "
        f"WHEN {sart} <> '' THEN {sart} WHEN {km} <> '' THEN {km} "
        f"WHEN endswith({n}, ' S') THEN 'S' ELSE 'GENERAL' END")


def keyword_flag(canonical_name: str, substrings: list[str]) -> Column:
    """1 if the canonical text contains any of the substrings, else 0."""
    n = f"coalesce({q(canonical_name)}, '{MISSING}')"
    cond = " OR ".join(f"contains({n}, {lit_sql(s)})" for s in substrings)
    return F.expr(f"CAST(({cond}) AS INT)")


def pipe_tokens_sql(x: str) -> str:
    """Split ' | '-joined text into canonical tokens, dropping MISSING ones."""
    return (f"filter(transform(split(coalesce({x}, ''), '\\\\|'), t -> {canonical_sql('t')}), "
            f"t -> t <> '{MISSING}')")


def pipe_tokens(name: str) -> Column:
    return F.expr(pipe_tokens_sql(q(name)))
