"""Per-event history feature families and future-failure targets.

Each family adds columns to the event table (one row per plate and day) using
the window primitives of ``windows``; all of them share the plate partitioning,
so the whole feature table costs one shuffle of the events.  Category counts
are indexed by the rank of the category (1 = most frequent) rather than by a
name derived from the value, which keeps the table schema fixed whatever the
data holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallerflow.columns import (EVENT_TIME, KEYWORDS, PLATE, ROLLING_COUNT_WINDOWS,
                                TARGET_HORIZONS)
from tallerflow.functions.numeric import utc_date
from tallerflow.operators.topk import kept_values_map, ranked_values
from tallerflow.operators.windows import (RN, US, change_marker, days_since_flag, future_within,
                                          positive_streak, previous_gap, rolling_count,
                                          rolling_distinct, rolling_sum, same_value_gap,
                                          streak_from_marker, whole, with_position)


def event_order() -> Column:
    """First-appearance order of events sorted by plate, then time."""
    return F.struct(F.col(PLATE), F.col(US))


def top_categories(ev: DataFrame, col: str, k: int = 5) -> Column:
    """Scalar-subquery array of the k most frequent values of an event column,
    MISSING and OTHER excluded, ties by first appearance."""
    return ranked_values(ev.withColumn("_ev_order", event_order()), col, "_ev_order", k)


def with_top(out: DataFrame, col: str, name: str, k: int = 5, source: DataFrame | None = None) -> DataFrame:
    """Bind the top-k array of ``col`` over ``source`` (default ``out``) once, as ``name``."""
    return out.withColumn(name, top_categories(out if source is None else source, col, k))


def with_profiles(out: DataFrame, cols: list[str], k: int = 5, source: DataFrame | None = None) -> DataFrame:
    """Bind, in two subqueries for all ``cols``: ``_tops`` (col -> its k most
    frequent values, MISSING and OTHER excluded) and ``_distinct`` (col -> number
    of distinct non-null values)."""
    src = out if source is None else source
    tops = kept_values_map(src.withColumn("_ev_order", event_order()), {c: k for c in cols}, "_ev_order",
                           ("MISSING", "OTHER"))
    distinct = src.agg(F.create_map(*[x for c in cols for x in (F.lit(c), F.count_distinct(c))])).scalar()
    return out.withColumn("_tops", tops).withColumn("_distinct", distinct)


def with_variety(out: DataFrame, col: str, name: str, source: DataFrame | None = None) -> DataFrame:
    """Bind once whether ``col`` holds more than one distinct non-null value over ``source``."""
    src = out if source is None else source
    return out.withColumn(name, src.agg(F.count_distinct(col)).scalar() > 1)


def add_streak(ev: DataFrame, col: str, name: str) -> DataFrame:
    """Run length of equal consecutive values of ``col`` (null equals null)."""
    marker = f"_chg_{name}"
    out = ev.withColumn(marker, change_marker(col))
    return out.withColumn(name, streak_from_marker(marker)).drop(marker)


def history_features(ev: DataFrame, windows=ROLLING_COUNT_WINDOWS) -> DataFrame:
    """Gap, prior count, rolling event counts and plate statistics."""
    gap = "dias_desde_correctivo_anterior"
    out = ev.withColumn(gap, previous_gap())
    out = out.withColumn("correctivos_previos", (F.col(RN) - 1).cast("int"))
    out = out.withColumns({f"correctivos_ult_{n}d": rolling_count(n) for n in windows})
    w = whole()
    return out.withColumns({
        f"{gap}_mean": F.avg(gap).over(w),
        f"{gap}_std": F.stddev_samp(gap).over(w),
        f"{gap}_min": F.min(gap).over(w),
        f"{gap}_max": F.max(gap).over(w),
        "correctivos_previos_max": (F.count(F.lit(1)).over(w) - 1).cast("int"),
    })


def calendar_features(ev: DataFrame) -> DataFrame:
    """Month, weekday (Monday 0) and month-end flag (day >= 25), UTC."""
    day = utc_date(EVENT_TIME)
    return ev.withColumns({
        "mes": F.month(day),
        "dia_semana": F.weekday(day),
        "fin_mes": F.coalesce(F.dayofmonth(day) >= 25, F.lit(False)).cast("int"),
    })


def target_features(ev: DataFrame, horizons=TARGET_HORIZONS) -> DataFrame:
    """correctivo_prox_<N>d: the plate's next event lies within N whole days."""
    return ev.withColumns({f"correctivo_prox_{n}d": future_within(n) for n in horizons})


def category_rank_counts(col: str, top: Column, ranks: int, windows) -> dict[str, Column]:
    """Rolling counts, per window, of events whose ``col`` equals the i-th top value."""
    out = {}
    for n in windows:
        for i in range(1, ranks + 1):
            hit = (F.col(col) == F.try_element_at(top, F.lit(i))).cast("int")
            out[(i, n)] = F.coalesce(rolling_sum(hit, n), F.lit(0)).cast("int")
    return out


def cause_features(ev: DataFrame, cause: str = "causa_origen_grouped", windows=ROLLING_COUNT_WINDOWS,
                   diversity_days: int = 30, top_k: int = 5) -> DataFrame:
    """Same-cause gap, cause streak, cause diversity and top-cause rolling counts."""
    out = with_top(ev, cause, "_top_causa", top_k)
    top = F.col("_top_causa")
    out = add_streak(out, cause, "racha_misma_causa")
    out = out.withColumn(f"num_causas_distintas_ult_{diversity_days}d",
                         rolling_distinct(cause, diversity_days))
    counts = category_rank_counts(cause, top, top_k, windows)
    out = out.withColumns({f"count_causa_{i}_ult_{n}d": c for (i, n), c in counts.items()}).drop("_top_causa")
    # The gap sorts each plate's events by cause: last, so that the windows above share one sort by time.
    gap = "dias_desde_ultima_misma_causa"
    return out.withColumn(gap, same_value_gap(cause)).select(*dict.fromkeys([*ev.columns, gap, *out.columns]))


SYSTEM_DIMENSIONS = {
    "sistema": "sistema_componente_grouped",
    "taller": "taller_planta_grouped",
    "unidad": "unidad_negocio_norm",
}


def system_features(ev: DataFrame, windows=(7, 30), top_k: int = 5) -> DataFrame:
    """Top system / workshop / unit rolling counts, same-workshop gap and streak.

    A dimension contributes counts only when its column holds more than one
    distinct non-null value over all events.
    """
    out = with_profiles(ev, list(SYSTEM_DIMENSIONS.values()), top_k)
    for prefix, col in SYSTEM_DIMENSIONS.items():
        counts = category_rank_counts(col, F.col("_tops")[col], top_k, windows)
        varied = F.coalesce(F.col("_distinct")[col], F.lit(0)) > 1
        out = out.withColumns({f"count_{prefix}_{i}_ult_{n}d": F.when(varied, c) for (i, n), c in counts.items()})
    out = out.drop("_tops", "_distinct")
    out = out.withColumn("dias_desde_ultimo_mismo_taller", same_value_gap("taller_planta_grouped"))
    return add_streak(out, "taller_planta_grouped", "racha_mismo_taller")


INVENTORY_SOURCES = {
    "repuestos_count_evento": "repuestos_count",
    "repuestos_cantidad_total_evento": "repuestos_cantidad_total",
    "uuid_gestion_count_evento": "uuid_gestion_count",
    "filas_correctivo_evento": "filas_correctivo",
}


def inventory_features(ev: DataFrame, windows=(7, 30)) -> DataFrame:
    """Rolling sums of part / id / row counters and durations; parts recency and streak."""
    cols = {}
    for n in windows:
        for src, prefix in INVENTORY_SOURCES.items():
            if src in ev.columns:
                cols[f"{prefix}_ult_{n}d"] = rolling_sum(src, n).cast("bigint")
    for n in windows:
        cols[f"duracion_ot_horas_prom_evento_ult_{n}d"] = rolling_sum(
            "duracion_ot_horas_prom_evento", n).cast("double")
    cols["dias_desde_ultimo_evento_con_repuestos"] = days_since_flag("tiene_repuestos_evento")
    cols["racha_eventos_con_repuestos"] = positive_streak("tiene_repuestos_evento")
    return ev.withColumns(cols)


def keyword_features(ev: DataFrame, windows=(7, 30), keywords=None,
                     recency=("keyword_motor", "keyword_freno", "keyword_bateria")) -> DataFrame:
    """Rolling keyword counts and days since the last motor / brake / battery work."""
    keywords = [k for k in (keywords or KEYWORDS) if k in ev.columns]
    cols = {}
    for n in windows:
        cols[f"num_keywords_tecnicos_ult_{n}d"] = rolling_sum("num_keywords_tecnicos_evento", n).cast("bigint")
        for k in keywords:
            cols[f"count_{k}_ult_{n}d"] = rolling_sum(k, n).cast("bigint")
    for k in recency:
        cols[f"dias_desde_ultimo_{k}"] = days_since_flag(k)
    return ev.withColumns(cols)


def feature_table(ev: DataFrame) -> DataFrame:
    """Every feature family plus targets, in one pass over the plate partitions."""
    out = with_position(ev)
    out = history_features(out)
    out = cause_features(out)
    out = system_features(out)
    out = inventory_features(out)
    out = keyword_features(out)
    out = calendar_features(out)
    return target_features(out)
