"""Numeric and time expressions that never fail on dirty input.

Spark runs with ANSI semantics, where division by zero and bad casts raise.
The helpers here give IEEE results instead (x/0 = +-Infinity, 0/0 = NaN) and
turn unparsable or out-of-range values into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallerflow.columns import MAX_ABS_SECONDS

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# A plain decimal number, optionally signed, with optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(a, b) -> Column:
    """a / b with IEEE semantics; null if either side is null."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b != 0, a / b)
            .when(F.isnan(a) | (a == 0), F.lit(float("nan")))
            .when(a > 0, F.lit(float("inf")))
            .otherwise(F.lit(float("-inf"))))


def decimal_sql(x: str) -> str:
    """SQL: text -> double when, after trimming, it is wholly a decimal number."""
    s = f"regexp_replace(CAST({x} AS STRING), '(?U)^\\\\s+|\\\\s+$', '')"
    pattern = DECIMAL_PATTERN.replace("\\", "\\\\")
    return f"CASE WHEN {s} RLIKE '{pattern}' THEN try_cast({s} AS DOUBLE) END"


def parse_decimal(name: str) -> Column:
    """Text column -> double when, after trimming, it is wholly a decimal number."""
    return F.expr(decimal_sql("`" + name + "`"))


def is_finite(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def truncate_to_long(c) -> Column:
    """Finite double -> bigint truncated toward zero; null otherwise."""
    c = _col(c)
    return F.when(is_finite(c), c.try_cast("bigint"))


def seconds_to_timestamp(c) -> Column:
    """Unix seconds (double) -> UTC timestamp, kept to the microsecond.

    Null when the value is null, not finite or beyond +-9.2e9 s.
    """
    c = _col(c).cast("double")
    ok = is_finite(c) & (F.abs(c) <= MAX_ABS_SECONDS)
    return F.when(ok, F.timestamp_micros(F.round(c * 1_000_000).cast("bigint")))


def nan_to_null(c) -> Column:
    """NaN -> null so that averages and maxima skip it, as pandas does."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def micros(ts) -> Column:
    """Timestamp -> microseconds since the epoch (bigint)."""
    return F.unix_micros(_col(ts))


def days_between_micros(later, earlier) -> Column:
    """Fractional days between two microsecond counts."""
    return (_col(later) - _col(earlier)) / float(MICROS_PER_DAY)


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR).cast("bigint") * MICROS_PER_HOUR)
