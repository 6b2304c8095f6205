"""Per-entity window primitives over an event table.

All primitives partition by the entity key and order by the event time in
microseconds (``_us``), so every feature built from them shares one shuffle
and one sort.  Time ranges are compared in integer microseconds:

* ``(t - N days, t]`` (rolling counts and sums) is ``rangeBetween(-N*day + 1, 0)``
* ``[t - N days, t]`` (rolling distinct counts) is ``rangeBetween(-N*day, 0)``

After day consolidation an entity has at most one event per day, so a
partition holds at most (days in the history) rows whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallerflow.columns import PLATE
from tallerflow.functions.numeric import MICROS_PER_DAY

US = "_us"
RN = "_rn"


def with_position(ev, key: str = PLATE):
    """Add ``_rn``, the 1-based position of each event within its entity."""
    return ev.withColumn(RN, F.row_number().over(entity_window(key)))


def entity_window(key: str = PLATE, order: str = US) -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def running(key: str = PLATE, order: str = US) -> WindowSpec:
    return entity_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(key: str = PLATE, order: str = US) -> WindowSpec:
    return entity_window(key, order).rowsBetween(Window.unboundedPreceding, -1)


def whole(key: str = PLATE, order: str = US) -> WindowSpec:
    return entity_window(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def last_days(days: float, key: str = PLATE, order: str = US, include_start: bool = False) -> WindowSpec:
    """Frame of the entity's events in (t - days, t], or [t - days, t]."""
    span = int(round(days * MICROS_PER_DAY))
    lower = -span if include_start else -span + 1
    return entity_window(key, order).rangeBetween(lower, 0)


def rolling_count(days: float, key: str = PLATE) -> Column:
    return F.count(F.lit(1)).over(last_days(days, key)).cast("int")


def rolling_sum(c, days: float, key: str = PLATE) -> Column:
    """Sum of c over (t - days, t], nulls counted as 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(F.coalesce(c, F.lit(0))).over(last_days(days, key))


def rolling_distinct(c, days: float, key: str = PLATE) -> Column:
    """Distinct non-null values of c over [t - days, t] (both bounds included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.size(F.collect_set(c).over(last_days(days, key, include_start=True))).cast("int")


def days_since_flag(flag, key: str = PLATE) -> Column:
    """Fractional days since the latest strictly earlier event whose flag is truthy."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    last_hit = F.last(F.when(F.coalesce(flag, F.lit(0)) != 0, F.col(US)), ignorenulls=True).over(before(key))
    return (F.col(US) - last_hit) / float(MICROS_PER_DAY)


def previous_gap(key: str = PLATE) -> Column:
    return (F.col(US) - F.lag(US).over(entity_window(key))) / float(MICROS_PER_DAY)


def same_value_gap(c: str, key: str = PLATE) -> Column:
    """Days since the entity's previous event with an equal, non-null value of c."""
    w = Window.partitionBy(key, c).orderBy(US)
    return F.when(F.col(c).isNotNull(), (F.col(US) - F.lag(US).over(w)) / float(MICROS_PER_DAY))


def change_marker(c: str, key: str = PLATE) -> Column:
    """Row number of rows that start a run of equal values (null-safe), else null.

    Needs ``_rn`` (``with_position``); pair with ``streak_from_marker`` in a
    following projection.
    """
    w = entity_window(key)
    same = F.col(c).eqNullSafe(F.lag(c).over(w))
    return F.when((F.col(RN) == 1) | ~same, F.col(RN))


def streak_from_marker(marker: str, key: str = PLATE) -> Column:
    """Length of the current run given the run-start marker column."""
    return (F.col(RN) - F.max(marker).over(running(key)) + 1).cast("int")


def positive_streak(flag, key: str = PLATE) -> Column:
    """Consecutive events ending here with a non-zero flag; 0 when the flag is 0."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    off = F.coalesce(flag, F.lit(0)) == 0
    last_zero = F.coalesce(F.max(F.when(off, F.col(RN))).over(running(key)), F.lit(0))
    return F.when(~off, F.col(RN) - last_zero).otherwise(0).cast("int")


def future_within(days: int, key: str = PLATE) -> Column:
    """True if the entity's next event is within floor-days <= days; false for its last."""
    nxt = F.lead(US).over(entity_window(key))
    whole_days = F.floor((nxt - F.col(US)) / float(MICROS_PER_DAY))
    return F.coalesce(whole_days <= days, F.lit(False))
