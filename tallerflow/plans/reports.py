"""Report jobs: data-quality checks, category counts, fleet statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.columns import CORRECTIVE, EVENT_TIME, KEYWORDS, KIND, ORDER_ID, PLATE, PREVENTIVE
from tallerflow.functions.nested import normalised_items, part_items_sql, quantity_sql
from tallerflow.functions.numeric import is_finite, seconds_to_timestamp, utc_month_start
from tallerflow.functions.text import nested_text_sql, q
from tallerflow.operators.orders import add_categories
from tallerflow.operators.stats import equal_width_histogram, exact_quantiles
from tallerflow.plans import duckdb_sql as D
from tallerflow.plans.common import base_orders, order_union
from tallerflow.plans.events import build_event_table
from tallerflow.plans.features import build_feature_table, full_feature_table
from tallerflow.session import materialize
from tallerflow.sources.tables import ROW_ORDER, read_orders, read_table


def _checks(df: DataFrame, named: dict) -> DataFrame:
    """One aggregate pass -> long (check, value bigint) rows, in the given order."""
    row = df.agg(*[c.cast("bigint").alias(f"c{i}") for i, c in enumerate(named.values())])
    pairs = F.array(*[F.struct(F.lit(k).alias("check"), F.col(f"c{i}").alias("value"))
                      for i, k in enumerate(named)])
    return row.select(F.explode(pairs).alias("p")).select("p.check", "p.value")


def _duplicates(df: DataFrame, cols: list[str], check: str) -> DataFrame:
    """Rows beyond the first among rows equal in ``cols`` (nulls equal)."""
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("value")) \
                  .select(F.lit(check).alias("check"), "value")


def written_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table as written: every raw column and all derived columns."""
    return base_orders(spark, data_dir).drop(ROW_ORDER)


def base_quality(base: DataFrame) -> DataFrame:
    """Size, missing timestamps, duplicate keys and distinct categories of a written base table."""
    times = [EVENT_TIME, *(f"{c}_timestamp_dt" for c in ("ot_apertura", "ot_cierre", "fecha_creacion", "fecha_proyectada"))]
    categories = ["causa_origen", "sistema_componente", "taller_planta", "pauta_modelo", "pauta_programa"]
    named = {"rows": F.count(F.lit(1)), "columns": F.lit(len(base.columns))}
    named |= {f"missing_{c}": F.count_if(F.col(c).isNull()) for c in times}
    named |= {f"unique_{c}_grouped": F.count_distinct(F.coalesce(f"{c}_grouped", F.lit("MISSING"))) for c in categories}
    return _checks(base, named).unionByName(_duplicates(base, ["firebase_id"], "duplicates_firebase_id")) \
        .unionByName(_duplicates(base, [PLATE, EVENT_TIME], "duplicates_placa_patente_fecha_evento"))


def base_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality of the base table."""
    return base_quality(written_base_table(spark, data_dir))


def feature_quality(ft: DataFrame) -> DataFrame:
    """Size, duplicate bus-time keys, negative gaps and positives per horizon of a written feature table."""
    named = {"rows": F.count(F.lit(1)), "columns": F.lit(len(ft.columns)),
             "negative_dias_desde_correctivo_anterior": F.count_if(F.col("dias_desde_correctivo_anterior") < 0)}
    for h in (7, 5, 3):
        named[f"positives_correctivo_prox_{h}d"] = F.count_if(F.col(f"correctivo_prox_{h}d"))
    return _checks(ft, named).unionByName(_duplicates(ft, [PLATE, EVENT_TIME], "duplicate_bus_timestamp"))


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality of the feature table."""
    return feature_quality(full_feature_table(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rows per raw value of each category field (null its own value), ranked."""
    fields = ["tipo_revision", "causa_origen", "sistema_componente", "taller_planta", "unidad_negocio"]
    base = base_orders(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    counts = (base.select(F.explode(pairs).alias("p")).select("p.field", "p.value")
                  .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), F.asc_nulls_last("value")))
    return counts.withColumn("rank", rank)


def distinct_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw, normalised and grouped values per category field."""
    fields = ["causa_origen", "sistema_componente", "taller_planta", "unidad_negocio", "user_name"]
    u = add_categories(order_union(spark, data_dir))
    triples = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"),
                                 F.col(f"{f}_norm").alias("norm"), F.col(f"{f}_grouped").alias("grouped"))
                        for f in fields])
    long = u.select(F.explode(triples).alias("t")).select("t.*")
    return long.groupBy("field").agg(F.count_distinct("raw").alias("raw_distinct"),
                                     F.count_distinct("norm").alias("norm_distinct"),
                                     F.count_distinct("grouped").alias("grouped_distinct"))


def _all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prev, corr = read_orders(spark, data_dir)
    cols = [ORDER_ID, PLATE, "estado", "ot_numero", "ot_apertura_timestamp"]
    return (prev.select(*cols, F.lit("preventive_orders").alias("source"))
                .unionByName(corr.select(*cols, F.lit("corrective_orders").alias("source"))))


def dataset_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: rows, executed, deleted, null times, time span and buses."""
    rows = _all_rows(spark, data_dir).withColumn(EVENT_TIME, seconds_to_timestamp("ot_apertura_timestamp"))
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("estado") == 1).alias("executed"),
        F.count_if(F.col("estado") == 3).alias("deleted"),
        F.count_if(F.col(EVENT_TIME).isNull()).alias("null_time"),
        F.min(EVENT_TIME).alias("first_time"),
        F.max(EVENT_TIME).alias("last_time"),
        F.count_distinct(PLATE).alias("buses"))


def duplicate_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids stored more than once, with copies, distinct versions and presence in both tables."""
    prev, corr = read_orders(spark, data_dir)

    def fingerprint(df: DataFrame, source: str) -> DataFrame:
        content = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        return df.select(ORDER_ID, F.lit(source).alias("source"),
                         F.sha2(F.concat(F.lit(source + "\u0000"), content), 256).alias("content"))

    versions = (fingerprint(prev, "preventive").unionByName(fingerprint(corr, "corrective"))
                .groupBy(ORDER_ID, "source", "content").agg(F.count(F.lit(1)).alias("n")))
    out = versions.groupBy(ORDER_ID).agg(F.sum("n").cast("bigint").alias("copies"),
                                         F.count(F.lit(1)).alias("versions"),
                                         (F.count_distinct("source") > 1).alias("in_both"))
    return out.filter(F.col("copies") > 1)


def order_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-order numbers carried by two or more distinct order ids."""
    rows = _all_rows(spark, data_dir).filter(F.col("ot_numero").isNotNull())
    out = rows.groupBy("ot_numero").agg(F.count_distinct(ORDER_ID).alias("ids"),
                                        F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct(PLATE).alias("plates"),
                                        F.count_distinct("source").cast("int").alias("kinds"))
    return out.filter(F.col("ids") >= 2)


def workshop_repair_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order type and workshop: volume, buses, repair duration and parts per order."""
    base = base_orders(spark, data_dir)
    dur = F.col("duracion_ot_horas")
    return base.groupBy(KIND, "taller_planta_grouped").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(PLATE).alias("buses"),
        F.count_if(is_finite(dur)).alias("with_duration"),
        F.avg(F.when(is_finite(dur), dur)).alias("mean_hours"),
        F.count_if(dur < 0).alias("negative_durations"),
        F.avg(F.coalesce("repuestos_count", F.lit(0))).alias("parts_per_order"))


def part_usage_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part lines, orders and total quantity per vehicle system and part code."""
    base = base_orders(spark, data_dir).filter(F.col(KIND) == CORRECTIVE)
    items = base.select("sistema_componente_grouped", ORDER_ID,
                        F.explode(F.expr(part_items_sql(q("repuestos")))).alias("x"))
    code = F.expr(f"coalesce(nullif({nested_text_sql('x.repuesto_codigo')}, ''), 'MISSING')")
    qty = F.expr(quantity_sql("x.repuesto_cantidad"))
    return (items.select("sistema_componente_grouped", ORDER_ID, code.alias("repuesto_codigo"), qty.alias("q"))
                 .groupBy("sistema_componente_grouped", "repuesto_codigo")
                 .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(ORDER_ID).alias("orders"),
                      F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("quantity")))


def keyword_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts and shares of executed orders mentioning each keyword group."""
    base = base_orders(spark, data_dir).filter(F.col(EVENT_TIME).isNotNull())
    monthly = base.groupBy(utc_month_start(EVENT_TIME).alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(k).cast("bigint").alias(k) for k in KEYWORDS])
    pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(k).alias("orders")) for k in KEYWORDS])
    out = monthly.select("month", "_rows", F.explode(pairs).alias("p"))
    return out.select("month", "p.keyword", "p.orders", (F.col("p.orders") / F.col("_rows")).alias("share"))


def preventive_km_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometre deviation from the planned interval per vehicle family and plan stage."""
    base = base_orders(spark, data_dir).filter(F.col(KIND) == PREVENTIVE)
    dev = F.col("km_desviacion_relativa")
    return base.groupBy("pauta_modelo_grouped", "pauta_programa_grouped").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_finite(dev)).alias("measured"),
        F.avg(F.when(is_finite(dev), dev)).alias("mean_deviation"),
        F.count_if(is_finite(dev) & (F.abs(dev) <= 0.1)).alias("within_10pct"),
        F.count_if(dev.isNotNull() & ~is_finite(dev)).alias("infinite"))


def supplies_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and orders per supply item and order type."""
    base = base_orders(spark, data_dir).withColumn("_items", normalised_items("insumos"))
    tagged = F.expr("transform(_items, (x, i) -> struct(x AS insumo, array_position(_items, x) = i + 1 AS first))")
    items = base.select(KIND, F.explode(tagged).alias("x")).select(KIND, "x.insumo", "x.first")
    return items.groupBy(KIND, "insumo").agg(F.count(F.lit(1)).alias("lines"),
                                             F.count_if("first").alias("orders"))


def back_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order type and workshop: orders created more than a day after the work opened."""
    v = F.col("horas_desde_creacion_hasta_apertura")
    base = base_orders(spark, data_dir).filter(is_finite(v))
    out = base.groupBy(KIND, "taller_planta_grouped").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(v < -24).alias("late"), F.min(v).alias("worst_hours"))
    return out.select(KIND, "taller_planta_grouped", "orders", "late",
                      (F.col("late") / F.col("orders")).alias("late_share"), "worst_hours")


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def fleet_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet summary as a long (metric, value) table: counts, per-bus load, gap quantiles."""
    # The narrow inputs are written once: every statistic below is a small
    # job over them instead of a rerun of the whole pipeline.
    orders = materialize(base_orders(spark, data_dir).filter(F.col(PLATE).isNotNull())
                         .select(PLATE, EVENT_TIME), "fleet_orders")
    ev = materialize(build_event_table(spark, data_dir).select(PLATE, "dias_desde_correctivo_anterior"),
                     "fleet_events")
    gaps = ev.filter(F.col("dias_desde_correctivo_anterior").isNotNull())
    per_bus_orders = orders.groupBy(PLATE).agg(F.count(F.lit(1)).alias("n"))
    per_bus_events = ev.groupBy(PLATE).agg(F.count(F.lit(1)).alias("n"))
    bus_mean_gap = gaps.groupBy(PLATE).agg(F.avg("dias_desde_correctivo_anterior").alias("g"))

    metrics: dict[str, float | None] = {}
    o = orders.agg(F.count(F.lit(1)).alias("orders"), F.count_distinct(PLATE).alias("buses"),
                   F.unix_micros(F.min(EVENT_TIME)).alias("first"),
                   F.unix_micros(F.max(EVENT_TIME)).alias("last")).first()
    metrics["orders"] = o["orders"]
    metrics["events"] = ev.count()
    metrics["buses"] = o["buses"]
    for name, frame in (("orders_per_bus", per_bus_orders), ("events_per_bus", per_bus_events)):
        s = frame.agg(F.avg("n").alias("mean"), F.max("n").alias("max")).first()
        metrics[f"{name}_mean"] = s["mean"]
        metrics[f"{name}_median"] = exact_quantiles(frame, "n", [0.5])[0.5]
        metrics[f"{name}_max"] = s["max"]
    metrics["gap_mean"] = gaps.agg(F.avg("dias_desde_correctivo_anterior")).first()[0]
    gq = exact_quantiles(gaps, "dias_desde_correctivo_anterior", QUANTILES)
    metrics["gap_median"] = gq[0.5]
    for p in QUANTILES:
        metrics[f"gap_q{int(p * 100)}"] = gq[p]
    bq = exact_quantiles(bus_mean_gap, "g", QUANTILES)
    for p in QUANTILES:
        metrics[f"bus_mean_gap_q{int(p * 100)}"] = bq[p]
    metrics["first_event"] = None if o["first"] is None else o["first"] / 1e6
    metrics["last_event"] = None if o["last"] is None else o["last"] / 1e6
    rows = [(k, None if v is None else float(v)) for k, v in metrics.items()]
    return spark.createDataFrame(rows, "metric string, value double")


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of events per bus (40 bins), gaps (60) and 7-day counts (30)."""
    ev = build_event_table(spark, data_dir)
    per_bus = ev.groupBy(PLATE).agg(F.count(F.lit(1)).alias("n"))
    ft = build_feature_table(spark, data_dir)
    return (equal_width_histogram(per_bus, "events_per_bus", "n", 40)
            .unionByName(equal_width_histogram(ev, "gap_days", "dias_desde_correctivo_anterior", 60))
            .unionByName(equal_width_histogram(ft, "correctivos_ult_7d", "correctivos_ult_7d", 30)))


def approx_gap_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate gap quantiles, global and over per-bus means (rank error <= 1/accuracy)."""
    gaps = build_event_table(spark, data_dir).filter(F.col("dias_desde_correctivo_anterior").isNotNull())
    per_bus = gaps.groupBy(PLATE).agg(F.avg("dias_desde_correctivo_anterior").alias("v"))
    qs = F.array(*[F.lit(p) for p in QUANTILES])

    def scope(df: DataFrame, col: str, name: str) -> DataFrame:
        r = df.agg(F.percentile_approx(col, qs, accuracy).alias("vals"))
        return r.select(F.lit(name).alias("scope"),
                        F.explode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))).alias("z")) \
                .select("scope", "z.q", "z.value")

    return scope(gaps, "dias_desde_correctivo_anterior", "global").unionByName(scope(per_bus, "v", "per_bus"))


def approx_duration_quantiles_by_workshop(spark: SparkSession, data_dir: str,
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile repair duration per workshop."""
    dur = F.col("duracion_ot_horas")
    base = base_orders(spark, data_dir).filter(is_finite(dur))
    r = base.groupBy("taller_planta_grouped").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("duracion_ot_horas", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("p"))
    return r.select("taller_planta_grouped", "orders", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def _normalised_codes(rows: DataFrame, *keep: str) -> DataFrame:
    items = rows.select(*keep, F.explode(F.expr(part_items_sql(q("repuestos")))).alias("x"))
    code = F.expr(nested_text_sql("x.repuesto_codigo"))
    return items.select(*keep, code.alias("code")).filter(F.col("code") != "")


def approx_distinct_parts_by_workshop(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct part codes (HyperLogLog++) and exact items per workshop."""
    base = base_orders(spark, data_dir).filter(F.col(KIND) == CORRECTIVE)
    codes = _normalised_codes(base, "taller_planta_grouped")
    workshops = base.select("taller_planta_grouped").distinct()
    per = codes.groupBy("taller_planta_grouped").agg(
        F.approx_count_distinct("code", rsd).alias("distinct_codes"), F.count(F.lit(1)).alias("items"))
    return (workshops.join(per, "taller_planta_grouped", "left")
                     .select("taller_planta_grouped",
                             F.coalesce("distinct_codes", F.lit(0)).alias("distinct_codes"),
                             F.coalesce("items", F.lit(0)).alias("items")))


def approx_top_part_codes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Part codes making up at least ``share`` of all executed corrective part lines.

    Counts are exact: a partial-aggregated count per code is as cheap as a
    sketch here and needs no error margin.
    """
    corr = read_table(spark, data_dir, "corrective_orders").filter(F.col("estado") == 1)
    codes = _normalised_codes(corr)
    counts = codes.groupBy(F.col("code").alias("repuesto_codigo")).agg(F.count(F.lit(1)).alias("count"))
    total = codes.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("count") >= total * share)


# DuckDB cross-check statements (tables registered as views under their names).
_ALL_ROWS = """
SELECT firebase_id, placa_patente, estado, ot_numero, ot_apertura_timestamp, 'preventive_orders' AS source
FROM preventive_orders
UNION ALL
SELECT firebase_id, placa_patente, estado, ot_numero, ot_apertura_timestamp, 'corrective_orders' AS source
FROM corrective_orders
"""

DATASET_TIME_SPAN_SQL = f"""
SELECT source, count(*) AS rows, count(*) FILTER (WHERE estado = 1) AS executed,
       count(*) FILTER (WHERE estado = 3) AS deleted,
       count(*) FILTER (WHERE ({D.seconds_ts('ot_apertura_timestamp')}) IS NULL) AS null_time,
       min({D.seconds_ts('ot_apertura_timestamp')}) AS first_time,
       max({D.seconds_ts('ot_apertura_timestamp')}) AS last_time,
       count(DISTINCT placa_patente) AS buses
FROM ({_ALL_ROWS}) r GROUP BY source
"""

ORDER_NUMBER_CONFLICTS_SQL = f"""
SELECT ot_numero, count(DISTINCT firebase_id) AS ids, count(*) AS rows,
       count(DISTINCT placa_patente) AS plates, CAST(count(DISTINCT source) AS INTEGER) AS kinds
FROM ({_ALL_ROWS}) r
WHERE ot_numero IS NOT NULL
GROUP BY ot_numero HAVING count(DISTINCT firebase_id) >= 2
"""

DUPLICATE_ORDER_VERSIONS_SQL = """
WITH v AS (
  SELECT firebase_id, 'preventive' AS source, md5(CAST(to_json(p) AS VARCHAR)) AS content FROM preventive_orders p
  UNION ALL
  SELECT firebase_id, 'corrective' AS source, md5(CAST(to_json(c) AS VARCHAR)) AS content FROM corrective_orders c)
SELECT firebase_id, count(*) AS copies, count(DISTINCT (source, content)) AS versions,
       count(DISTINCT source) > 1 AS in_both
FROM v GROUP BY firebase_id HAVING count(*) > 1
"""
