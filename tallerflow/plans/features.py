"""Feature jobs: history features, feature families, targets and the model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.columns import BASELINE_FEATURES, EVENT_TIME, PLATE, TARGET_HORIZONS
from tallerflow.functions.numeric import utc_month_start
from tallerflow.functions.text import canonical_text
from tallerflow.operators.features import (SYSTEM_DIMENSIONS, add_streak, calendar_features,
                                           category_rank_counts, cause_features, feature_table,
                                           history_features, inventory_features, keyword_features,
                                           target_features, with_profiles, with_top)
from tallerflow.operators.windows import (US, days_since_flag, positive_streak, rolling_distinct,
                                          rolling_sum, same_value_gap, with_position)
from tallerflow.plans import duckdb_sql as D
from tallerflow.plans.events import events
from tallerflow.session import materialize as materialize_table

KEY = [PLATE, EVENT_TIME]

FEATURE_TABLE_COLUMNS = [
    "placa_patente", "fecha_evento", "dias_desde_correctivo_anterior", "correctivos_previos",
    "correctivos_ult_7d", "correctivos_ult_5d", "correctivos_ult_3d",
    "dias_desde_correctivo_anterior_mean", "dias_desde_correctivo_anterior_std",
    "dias_desde_correctivo_anterior_min", "dias_desde_correctivo_anterior_max",
    "correctivos_previos_max", "mes", "dia_semana", "fin_mes",
    "correctivo_prox_3d", "correctivo_prox_5d", "correctivo_prox_7d",
    "correctivo_prox_10d", "correctivo_prox_14d", "correctivo_prox_30d",
]


def positioned_events(spark: SparkSession, data_dir: str, stored: list[str] | None = None) -> DataFrame:
    """Events with their position per plate.

    With ``stored`` the event table is checkpointed first (into the session's
    shared checkpoint folder): jobs that consult the events several times -
    top-k lists, variety checks, then the windows - read it once instead of
    recomputing it from the raw orders for every use.  All that is written is
    also computed, so ``stored`` names the columns the job reads besides plate
    and time.
    """
    ev = events(spark, data_dir)
    if stored is not None:
        ev = materialize_table(ev.select(*KEY, US, *stored), "events")
    return with_position(ev)


def full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with every feature family and all targets (the written feature table)."""
    ev = materialize_table(events(spark, data_dir).drop("fecha_dia"), "events")
    return feature_table(ev).drop("_rn", "_us")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, plate statistics, calendar features and future-failure targets per event."""
    ev = positioned_events(spark, data_dir)
    out = target_features(calendar_features(history_features(ev)))
    return out.select(*FEATURE_TABLE_COLUMNS)


def rolling_measure_sums(spark: SparkSession, data_dir: str, windows=(7, 30)) -> DataFrame:
    """Per event and window: sums of event measures over the bus's last N days."""
    ev = positioned_events(spark, data_dir)
    measures = {"repuestos_count_sum": ("repuestos_count_evento", "bigint"),
                "repuestos_cantidad_total_sum": ("repuestos_cantidad_total_evento", "bigint"),
                "filas_correctivo_sum": ("filas_correctivo_evento", "bigint"),
                "duracion_prom_sum": ("duracion_ot_horas_prom_evento", "double")}
    ev = ev.withColumns({f"_{name}_{n}": rolling_sum(src, n).cast(t)
                         for n in windows for name, (src, t) in measures.items()})
    per_window = [F.struct(F.lit(n).alias("window_days"),
                           *[F.col(f"_{name}_{n}").alias(name) for name in measures])
                  for n in windows]
    out = ev.select(*KEY, F.explode(F.array(*per_window)).alias("w"))
    return out.select(*KEY, "w.*")


def rolling_distinct_causes(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per event: distinct canonical causes among the bus's events of the last N days."""
    ev = positioned_events(spark, data_dir).withColumn("_cause", canonical_text("causa_origen"))
    return ev.select(*KEY, rolling_distinct("_cause", days).alias("num_causas_distintas"))


def days_since_parts_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: days since the bus's latest earlier event that used spare parts."""
    ev = positioned_events(spark, data_dir)
    return ev.select(*KEY, days_since_flag("tiene_repuestos_evento").alias(
        "dias_desde_ultimo_evento_con_repuestos"))


def cause_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: consecutive events of the bus, ending here, with the same raw cause."""
    ev = add_streak(positioned_events(spark, data_dir), "causa_origen", "racha_misma_causa")
    return ev.select(*KEY, "racha_misma_causa")


def parts_event_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: consecutive events of the bus, ending here, that used spare parts."""
    ev = positioned_events(spark, data_dir)
    return ev.select(*KEY, positive_streak("tiene_repuestos_evento").alias("racha_eventos_con_repuestos"))


def same_cause_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: days since the bus's previous event with the same raw cause."""
    ev = positioned_events(spark, data_dir)
    return ev.select(*KEY, same_value_gap("causa_origen").alias("dias_desde_ultima_misma_causa"))


def cause_window_counts(spark: SparkSession, data_dir: str, windows=(7, 5, 3), top_k: int = 5) -> DataFrame:
    """Per event, top cause and window: recent events of the bus with that cause."""
    cause = "causa_origen_grouped"
    ev = positioned_events(spark, data_dir, stored=[cause])
    ev = with_top(ev, cause, "_top", top_k)
    counts = category_rank_counts(cause, F.col("_top"), top_k, windows)
    ev = ev.withColumns({f"_c_{i}_{n}": c for (i, n), c in counts.items()})
    items = [F.struct(F.try_element_at(F.col("_top"), F.lit(i)).alias("causa"), F.lit(i).alias("rank"),
                      F.lit(n).alias("window_days"), F.col(f"_c_{i}_{n}").alias("count"))
             for (i, n) in counts]
    out = ev.select(*KEY, F.explode(F.array(*items)).alias("x")).select(*KEY, "x.*")
    return out.filter(F.col("causa").isNotNull())


def cause_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cause feature family per event over the grouped cause."""
    cause = "causa_origen_grouped"
    out = cause_features(positioned_events(spark, data_dir, stored=[cause]), cause)
    counts = [f"count_causa_{i}_ult_{n}d" for n in (7, 5, 3) for i in range(1, 6)]
    return out.select(*KEY, "dias_desde_ultima_misma_causa", "racha_misma_causa",
                      "num_causas_distintas_ult_30d", *counts)


def system_features_query(spark: SparkSession, data_dir: str, windows=(7, 30), top_k: int = 5) -> DataFrame:
    """Per event, dimension, top value and window: rolling counts; plus workshop gap and streak."""
    ev = positioned_events(spark, data_dir, stored=list(SYSTEM_DIMENSIONS.values()))
    ev = ev.withColumn("dias_desde_ultimo_mismo_taller", same_value_gap("taller_planta_grouped"))
    ev = add_streak(ev, "taller_planta_grouped", "racha_mismo_taller")
    ev = with_profiles(ev, list(SYSTEM_DIMENSIONS.values()), top_k)
    items = []
    for prefix, col in SYSTEM_DIMENSIONS.items():
        top = F.col("_tops")[col]
        varied = F.coalesce(F.col("_distinct")[col], F.lit(0)) > 1
        counts = category_rank_counts(col, top, top_k, windows)
        ev = ev.withColumns({f"_c_{prefix}_{i}_{n}": c for (i, n), c in counts.items()})
        for (i, n) in counts:
            value = F.when(varied, F.try_element_at(top, F.lit(i)))
            items.append(F.struct(F.lit(prefix).alias("dimension"), value.alias("valor"),
                                  F.lit(n).alias("window_days"), F.col(f"_c_{prefix}_{i}_{n}").alias("count")))
    out = ev.select(*KEY, "dias_desde_ultimo_mismo_taller", "racha_mismo_taller",
                    F.explode(F.array(*items)).alias("x"))
    out = out.filter(F.col("x.valor").isNotNull())
    return out.select(*KEY, "x.dimension", "x.valor", "x.window_days", "x.count",
                      "dias_desde_ultimo_mismo_taller", "racha_mismo_taller")


def inventory_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory feature family per event."""
    out = inventory_features(positioned_events(spark, data_dir))
    cols = [f"{p}_ult_{n}d" for p in ("repuestos_count", "repuestos_cantidad_total",
                                       "uuid_gestion_count", "filas_correctivo") for n in (7, 30)]
    cols += ["duracion_ot_horas_prom_evento_ult_7d", "duracion_ot_horas_prom_evento_ult_30d",
             "dias_desde_ultimo_evento_con_repuestos", "racha_eventos_con_repuestos"]
    return out.select(*KEY, *cols)


def keyword_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword feature family per event (motor, brake, battery)."""
    kws = ["keyword_motor", "keyword_freno", "keyword_bateria"]
    out = keyword_features(positioned_events(spark, data_dir), keywords=kws)
    cols = []
    for n in (7, 30):
        cols.append(f"num_keywords_tecnicos_ult_{n}d")
    for k in kws:
        for n in (7, 30):
            cols.append(f"count_{k}_ult_{n}d")
    order = ["num_keywords_tecnicos_ult_7d", "num_keywords_tecnicos_ult_30d"] + \
        [f"count_{k}_ult_{n}d" for k in kws for n in (7, 30)]
    return out.select(*KEY, *order, *[f"dias_desde_ultimo_{k}" for k in kws])


def design_matrix(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Model input: the 13 baseline features (nulls as 0) and one horizon's 0/1 label."""
    ft = build_feature_table(spark, data_dir)
    return to_design_matrix(ft, horizon)


def to_design_matrix(ft: DataFrame, horizon: int = 7, features=BASELINE_FEATURES) -> DataFrame:
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
    return ft.select(*KEY, feats.alias("features"),
                     F.col(f"correctivo_prox_{horizon}d").cast("int").alias("label"))


def class_weight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon: positive and negative events and the negative/positive weight."""
    ft = build_feature_table(spark, data_dir)
    agg = ft.agg(F.count(F.lit(1)).alias("n"),
                 *[F.count_if(F.col(f"correctivo_prox_{h}d")).alias(f"p{h}") for h in TARGET_HORIZONS])
    rows = F.array(*[F.struct(F.lit(h).alias("window_days"), F.col(f"p{h}").alias("positives"),
                              (F.col("n") - F.col(f"p{h}")).alias("negatives"))
                     for h in TARGET_HORIZONS])
    out = agg.select(F.explode(rows).alias("r")).select("r.*")
    return out.withColumn("ratio", F.when(F.col("positives") > 0,
                                          F.col("negatives") / F.col("positives")).otherwise(F.lit(1.0)))


def repeat_failure_rate_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle system: share of events followed by another event within 7 and 30 days."""
    ev = target_features(positioned_events(spark, data_dir), horizons=(7, 30))
    out = ev.groupBy("sistema_componente_grouped").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("correctivo_prox_7d").alias("repeat_7d"),
        F.count_if("correctivo_prox_30d").alias("repeat_30d"))
    return out.withColumns({"rate_7d": F.col("repeat_7d") / F.col("events"),
                            "rate_30d": F.col("repeat_30d") / F.col("events")})


# DuckDB cross-check statements (tables registered as views under their names).
_W = "PARTITION BY placa_patente ORDER BY us"


def _range(days: int, inclusive: bool = False) -> str:
    span = days * 86_400_000_000 - (0 if inclusive else 1)
    return f"({_W} RANGE BETWEEN {span} PRECEDING AND CURRENT ROW)"


BUILD_FEATURE_TABLE_SQL = f"""
SELECT placa_patente, fecha_evento, dias_desde_correctivo_anterior,
       CAST(row_number() OVER ({_W}) - 1 AS INTEGER) AS correctivos_previos,
       CAST(count(*) OVER {_range(7)} AS INTEGER) AS correctivos_ult_7d,
       CAST(count(*) OVER {_range(5)} AS INTEGER) AS correctivos_ult_5d,
       CAST(count(*) OVER {_range(3)} AS INTEGER) AS correctivos_ult_3d,
       avg(dias_desde_correctivo_anterior) OVER (PARTITION BY placa_patente) AS dias_desde_correctivo_anterior_mean,
       stddev_samp(dias_desde_correctivo_anterior) OVER (PARTITION BY placa_patente) AS dias_desde_correctivo_anterior_std,
       min(dias_desde_correctivo_anterior) OVER (PARTITION BY placa_patente) AS dias_desde_correctivo_anterior_min,
       max(dias_desde_correctivo_anterior) OVER (PARTITION BY placa_patente) AS dias_desde_correctivo_anterior_max,
       CAST(count(*) OVER (PARTITION BY placa_patente) - 1 AS INTEGER) AS correctivos_previos_max,
       CAST(month(fecha_evento) AS INTEGER) AS mes,
       CAST(isodow(fecha_evento) - 1 AS INTEGER) AS dia_semana,
       CAST(day(fecha_evento) >= 25 AS INTEGER) AS fin_mes,
       {", ".join(f"coalesce(floor((lead(us) OVER ({_W}) - us) / 86400000000.0) <= {h}, false) AS correctivo_prox_{h}d"
                  for h in (3, 5, 7, 10, 14, 30))}
FROM ({D.EVENTS_WITH_GAP}) e
"""

ROLLING_MEASURE_SUMS_SQL = f"""
SELECT placa_patente, fecha_evento, w.window_days,
       CAST(CASE w.window_days WHEN 7 THEN r7 ELSE r30 END AS BIGINT) AS repuestos_count_sum,
       CAST(CASE w.window_days WHEN 7 THEN q7 ELSE q30 END AS BIGINT) AS repuestos_cantidad_total_sum,
       CAST(CASE w.window_days WHEN 7 THEN f7 ELSE f30 END AS BIGINT) AS filas_correctivo_sum,
       CASE w.window_days WHEN 7 THEN d7 ELSE d30 END AS duracion_prom_sum
FROM (SELECT placa_patente, fecha_evento,
             sum(repuestos_count_evento) OVER {_range(7)} AS r7, sum(repuestos_count_evento) OVER {_range(30)} AS r30,
             sum(repuestos_cantidad_total_evento) OVER {_range(7)} AS q7,
             sum(repuestos_cantidad_total_evento) OVER {_range(30)} AS q30,
             sum(filas_correctivo_evento) OVER {_range(7)} AS f7, sum(filas_correctivo_evento) OVER {_range(30)} AS f30,
             sum(coalesce(duracion_ot_horas_prom_evento, 0)) OVER {_range(7)} AS d7,
             sum(coalesce(duracion_ot_horas_prom_evento, 0)) OVER {_range(30)} AS d30
      FROM ({D.EVENTS_WITH_GAP}) e) x,
     (VALUES (7), (30)) w(window_days)
"""

DAYS_SINCE_PARTS_EVENT_SQL = f"""
SELECT placa_patente, fecha_evento,
       (us - last(CASE WHEN tiene_repuestos_evento = 1 THEN us END IGNORE NULLS)
              OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 86400000000.0
         AS dias_desde_ultimo_evento_con_repuestos
FROM ({D.EVENTS_WITH_GAP}) e
"""

PARTS_EVENT_STREAK_SQL = f"""
SELECT placa_patente, fecha_evento,
       CAST(CASE WHEN tiene_repuestos_evento = 1
                 THEN rn - coalesce(max(CASE WHEN tiene_repuestos_evento = 0 THEN rn END)
                                    OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
                 ELSE 0 END AS INTEGER) AS racha_eventos_con_repuestos
FROM (SELECT *, row_number() OVER ({_W}) AS rn FROM ({D.EVENTS_WITH_GAP}) e) x
"""

CAUSE_STREAK_SQL = f"""
SELECT placa_patente, fecha_evento,
       CAST(rn - max(chg) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS INTEGER)
         AS racha_misma_causa
FROM (SELECT *, CASE WHEN rn = 1 OR causa_origen IS DISTINCT FROM prev_cause THEN rn END AS chg
      FROM (SELECT *, row_number() OVER ({_W}) AS rn, lag(causa_origen) OVER ({_W}) AS prev_cause
            FROM ({D.EVENTS_WITH_GAP}) e) y) x
"""

SAME_CAUSE_GAP_SQL = f"""
SELECT placa_patente, fecha_evento,
       CASE WHEN causa_origen IS NOT NULL THEN
         (us - lag(us) OVER (PARTITION BY placa_patente, causa_origen ORDER BY us)) / 86400000000.0
       END AS dias_desde_ultima_misma_causa
FROM ({D.EVENTS_WITH_GAP}) e
"""

CLASS_WEIGHT_RATIO_SQL = f"""
WITH f AS ({BUILD_FEATURE_TABLE_SQL}),
h AS (SELECT * FROM (VALUES (3), (5), (7), (10), (14), (30)) v(window_days)),
c AS (
  SELECT h.window_days,
         count(*) FILTER (WHERE CASE h.window_days WHEN 3 THEN correctivo_prox_3d WHEN 5 THEN correctivo_prox_5d
                                WHEN 7 THEN correctivo_prox_7d WHEN 10 THEN correctivo_prox_10d
                                WHEN 14 THEN correctivo_prox_14d ELSE correctivo_prox_30d END) AS positives,
         count(*) AS n
  FROM f, h GROUP BY h.window_days)
SELECT window_days, positives, n - positives AS negatives,
       CASE WHEN positives > 0 THEN (n - positives) / positives ELSE 1.0 END AS ratio
FROM c
"""


def time_between_failures_by_system(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per vehicle system and UTC month: events, buses, and the mean and (approximate,
    rank error <= 1/accuracy) median days since the same bus's previous event."""
    ev = events(spark, data_dir)
    gap = F.col("dias_desde_correctivo_anterior")
    return (ev.groupBy("sistema_componente_grouped", utc_month_start(EVENT_TIME).alias("month"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct(PLATE).alias("buses"),
                   F.count(gap).alias("gaps"),
                   F.avg(gap).alias("mean_gap_days"),
                   F.percentile_approx(gap, F.lit(0.5), accuracy).alias("median_gap_days")))

ROLLING_DISTINCT_CAUSES_SQL = f"""
SELECT placa_patente, fecha_evento,
       CAST(count(DISTINCT cause) OVER {_range(30, inclusive=True)} AS INTEGER) AS num_causas_distintas
FROM (SELECT *, {D.canonical('causa_origen')} AS cause FROM ({D.EVENTS_WITH_GAP}) e) x
"""

_KW3 = ("keyword_motor", "keyword_freno", "keyword_bateria")

# Events with their id counts and the three tracked keyword flags (any row of the event).
_EVENTS_PLUS = f"""
SELECT e.*, x.uuid_gestion_count_evento, {", ".join(f"x.{k}" for k in _KW3)}
FROM ({D.EVENTS_WITH_GAP}) e
JOIN (SELECT placa_patente, min(t) AS fecha_evento, CAST(sum(uuid_n) AS BIGINT) AS uuid_gestion_count_evento,
             {", ".join("CAST(max(CAST((" + " OR ".join(f"contains({D.canonical('desc_text')}, '{s}')"
                                                    for s in D.KEYWORD_SQL[k]) + f") AS INTEGER)) AS INTEGER) AS {k}"
                        for k in _KW3)}
      FROM (SELECT placa_patente, {D.seconds_ts('ot_apertura_timestamp')} AS t,
                   len({D.list_items('uuid_gestion')}) AS uuid_n, {D.sorted_set(D.DESCS)} AS desc_text
            FROM corrective_orders WHERE estado = 1 AND placa_patente IS NOT NULL) r
      WHERE t IS NOT NULL GROUP BY placa_patente, CAST(t AS DATE)) x
  ON e.placa_patente = x.placa_patente AND e.fecha_evento = x.fecha_evento
"""


def _since(flag: str) -> str:
    return (f"(us - last(CASE WHEN {flag} = 1 THEN us END IGNORE NULLS) "
            f"OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 86400000000.0")


INVENTORY_FEATURES_SQL = f"""
SELECT placa_patente, fecha_evento,
       {", ".join(f"CAST(sum(coalesce({src}, 0)) OVER {_range(n)} AS BIGINT) AS {name}_ult_{n}d"
                  for name, src in (("repuestos_count", "repuestos_count_evento"),
                                    ("repuestos_cantidad_total", "repuestos_cantidad_total_evento"),
                                    ("uuid_gestion_count", "uuid_gestion_count_evento"),
                                    ("filas_correctivo", "filas_correctivo_evento"))
                  for n in (7, 30))},
       sum(coalesce(duracion_ot_horas_prom_evento, 0)) OVER {_range(7)} AS duracion_ot_horas_prom_evento_ult_7d,
       sum(coalesce(duracion_ot_horas_prom_evento, 0)) OVER {_range(30)} AS duracion_ot_horas_prom_evento_ult_30d,
       {_since('tiene_repuestos_evento')} AS dias_desde_ultimo_evento_con_repuestos,
       CAST(CASE WHEN tiene_repuestos_evento = 1
                 THEN rn - coalesce(max(CASE WHEN tiene_repuestos_evento = 0 THEN rn END)
                                    OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
                 ELSE 0 END AS INTEGER) AS racha_eventos_con_repuestos
FROM (SELECT *, row_number() OVER ({_W}) AS rn FROM ({_EVENTS_PLUS}) y) z
"""

KEYWORD_FEATURES_SQL = f"""
SELECT placa_patente, fecha_evento,
       CAST(sum(num_keywords_tecnicos_evento) OVER {_range(7)} AS BIGINT) AS num_keywords_tecnicos_ult_7d,
       CAST(sum(num_keywords_tecnicos_evento) OVER {_range(30)} AS BIGINT) AS num_keywords_tecnicos_ult_30d,
       {", ".join(f"CAST(sum({k}) OVER {_range(n)} AS BIGINT) AS count_{k}_ult_{n}d" for k in _KW3 for n in (7, 30))},
       {", ".join(f"{_since(k)} AS dias_desde_ultimo_{k}" for k in _KW3)}
FROM ({_EVENTS_PLUS}) z
"""
