"""Event-level jobs: one technical event per bus and day, and reports over events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.columns import CORRECTIVE, EVENT_TIME, KIND, ORDER_ID, PLATE
from tallerflow.functions.numeric import MICROS_PER_DAY, utc_month_start
from tallerflow.functions.privacy import pseudonym
from tallerflow.functions.text import MISSING, pipe_tokens
from tallerflow.operators.events import DAY, US, add_token_sets, corrective_rows, form_events
from tallerflow.plans import duckdb_sql as D
from tallerflow.plans.common import base_orders
from tallerflow.session import materialize
from tallerflow.sources.tables import read_orders

EVENT_COLUMNS = [
    "placa_patente", "fecha_evento", "causa_origen", "sistema_componente", "taller_planta",
    "dias_desde_correctivo_anterior", "filas_correctivo_evento", "repuestos_count_evento",
    "repuestos_cantidad_total_evento", "duracion_ot_horas_prom_evento", "tiene_repuestos_evento",
    "num_keywords_tecnicos_evento",
]


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executed corrective orders with plate and time, fully enriched, with their day."""
    return corrective_rows(base_orders(spark, data_dir))


def events(spark: SparkSession, data_dir: str, with_sets: bool = False) -> DataFrame:
    """The event table with every event-level column (token sets optional)."""
    rows = event_rows(spark, data_dir)
    ev = form_events(rows)
    return add_token_sets(ev, rows) if with_sets else ev


def build_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executed corrective orders consolidated into one technical event per bus and day."""
    return events(spark, data_dir).select(*EVENT_COLUMNS)


def event_part_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: merged distinct part codes, descriptions, ids and supplies with counts."""
    ev = events(spark, data_dir, with_sets=True)
    return ev.select(PLATE, EVENT_TIME, "uuid_gestion_count_evento", "uuid_gestion_unique_count_evento",
                     "insumos_count_evento", "insumos_unique_count_evento",
                     "repuestos_codigos_unicos_evento", "repuestos_descripciones_unicas_evento",
                     "repuestos_codigo_texto_evento", "repuestos_descripcion_texto_evento_clean")


def event_category_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: normalised categories of its earliest order with a non-blank value."""
    return events(spark, data_dir).select(
        PLATE, EVENT_TIME, "causa_origen_grouped", "sistema_componente_grouped",
        "taller_planta_grouped", "pauta_modelo_grouped", "pauta_programa_grouped",
        "unidad_negocio_norm")


def event_measures_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: duration maximum, mean delays and deviations, combined keyword flags."""
    return events(spark, data_dir).select(
        PLATE, EVENT_TIME, "duracion_ot_horas_max_evento",
        "horas_desde_creacion_hasta_apertura_prom_evento", "km_desviacion_relativa_prom_evento",
        "keyword_motor", "keyword_freno", "keyword_bateria", "tiene_uuid_gestion_evento")


def workshop_rework_rate(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per workshop: events, and those followed by another of the same bus and system within ``days`` whole days.

    A high share points to repairs that did not hold.  An event takes workshop and system from its earliest
    order that names one; MISSING is no system, so such events are never reworked and rework none.
    """
    def earliest(column: str):
        named = F.col(column) != MISSING
        first = F.min(F.when(named, F.struct(US, ORDER_ID, column)))[column]
        return F.coalesce(first, F.lit(MISSING)).alias(column)

    ev = event_rows(spark, data_dir).groupBy(PLATE, DAY).agg(
        F.min(US).alias(US), earliest("taller_planta_norm"), earliest("sistema_componente_norm"))
    following = F.lead(US).over(Window.partitionBy(PLATE, "sistema_componente_norm").orderBy(US))
    reworked = (F.col("sistema_componente_norm") != MISSING) & (following - F.col(US) < (days + 1) * MICROS_PER_DAY)
    return (ev.withColumn("again", F.coalesce(reworked, F.lit(False)))
              .groupBy("taller_planta_norm").agg(F.count(F.lit(1)).alias("events"), F.count_if("again").alias("reworked"))
              .withColumn("rework_rate", F.col("reworked") / F.col("events")))


def part_replacement_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part code: uses, buses and the days between successive uses on one bus.

    ``ratio_to_peers`` compares the code's median with the median of all codes' medians; well below 1 marks a
    part that is replaced early.  Several orders of a bus and day are one use.
    """
    uses = events(spark, data_dir, with_sets=True).select(
        PLATE, US, F.explode(pipe_tokens("repuestos_codigo_texto_evento")).alias("repuesto_codigo"))
    before = F.lag(US).over(Window.partitionBy("repuesto_codigo", PLATE).orderBy(US))
    days = (F.col(US) - before) / float(MICROS_PER_DAY)
    codes = materialize(uses.withColumn("days", days).groupBy("repuesto_codigo").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if(F.col("days").isNull()).alias("buses"),
        F.count("days").alias("intervals"), F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"), F.min("days").alias("min_days")), "part_intervals")
    peers = codes.agg(F.median("median_days")).scalar()
    return codes.withColumn("ratio_to_peers", F.try_divide("median_days", peers))


def orders_per_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executed orders, corrective orders, events and mean event gap per bus."""
    base = base_orders(spark, data_dir).filter(F.col(PLATE).isNotNull())
    per_orders = base.groupBy(PLATE).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col(KIND) == CORRECTIVE).alias("corrective_orders"))
    per_events = build_event_table(spark, data_dir).groupBy(PLATE).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("dias_desde_correctivo_anterior").alias("mean_gap_days"))
    out = per_orders.join(per_events, PLATE, "full")
    return out.select(PLATE,
                      F.coalesce("orders", F.lit(0)).alias("orders"),
                      F.coalesce("corrective_orders", F.lit(0)).alias("corrective_orders"),
                      F.coalesce("events", F.lit(0)).alias("events"),
                      "mean_gap_days")


def top_buses_by_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n buses with the most technical events (a top-k report)."""
    counts = build_event_table(spark, data_dir).groupBy(PLATE).agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc(PLATE)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc(PLATE)))
    # The window runs over the n-row top-k result only.
    return top.select(rank.alias("rank"), PLATE, "events")


def monthly_failures_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, buses, orders and events with parts per business unit and month."""
    ev = events(spark, data_dir)
    return (ev.groupBy("unidad_negocio_norm", utc_month_start(EVENT_TIME).alias("month"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct(PLATE).alias("buses"),
                   F.sum("filas_correctivo_evento").cast("bigint").alias("orders"),
                   F.count_if(F.col("tiene_repuestos_evento") == 1).alias("with_parts")))


def anonymize_event_history(spark: SparkSession, data_dir: str, salt: str = "") -> DataFrame:
    """The event history with plates replaced by salted SHA-256 pseudonyms."""
    ev = build_event_table(spark, data_dir)
    return ev.select(pseudonym(PLATE, salt).alias(PLATE), EVENT_TIME, "dias_desde_correctivo_anterior")


def plate_pseudonyms(spark: SparkSession, data_dir: str, salt: str = "") -> DataFrame:
    """Every distinct plate of both order tables with its salted pseudonym."""
    prev, corr = read_orders(spark, data_dir)
    plates = prev.select(PLATE).union(corr.select(PLATE)).filter(F.col(PLATE).isNotNull()).distinct()
    return plates.select(PLATE, pseudonym(PLATE, salt).alias("pseudonym"))


# DuckDB cross-check statements (tables registered as views under their names).
BUILD_EVENT_TABLE_SQL = f"""
SELECT placa_patente, fecha_evento, causa_origen, sistema_componente, taller_planta,
       dias_desde_correctivo_anterior, filas_correctivo_evento, repuestos_count_evento,
       repuestos_cantidad_total_evento, duracion_ot_horas_prom_evento, tiene_repuestos_evento,
       num_keywords_tecnicos_evento
FROM ({D.EVENTS_WITH_GAP}) e
"""

_TRIMMED_PLATE = f"regexp_replace(CAST(placa_patente AS VARCHAR), '^{D.WS}+|{D.WS}+$', '', 'g')"

PLATE_PSEUDONYMS_SQL = f"""
SELECT placa_patente, sha256({_TRIMMED_PLATE}) AS pseudonym
FROM (SELECT placa_patente FROM preventive_orders UNION SELECT placa_patente FROM corrective_orders) p
WHERE placa_patente IS NOT NULL
"""

ANONYMIZE_EVENT_HISTORY_SQL = f"""
SELECT CASE WHEN placa_patente IS NOT NULL THEN sha256({_TRIMMED_PLATE}) END AS placa_patente,
       fecha_evento, dias_desde_correctivo_anterior
FROM ({D.EVENTS_WITH_GAP}) e
"""

ORDERS_PER_BUS_SQL = f"""
WITH o AS (
  SELECT placa_patente, count(*) AS orders, count(*) FILTER (WHERE tipo_revision = 'CORRECTIVO') AS corrective_orders
  FROM ({D.union_rows('placa_patente, estado', 'placa_patente, estado')}) u
  WHERE estado = 1 AND placa_patente IS NOT NULL GROUP BY placa_patente),
e AS (
  SELECT placa_patente, count(*) AS events, avg(dias_desde_correctivo_anterior) AS mean_gap_days
  FROM ({D.EVENTS_WITH_GAP}) x GROUP BY placa_patente)
SELECT coalesce(o.placa_patente, e.placa_patente) AS placa_patente, coalesce(orders, 0) AS orders,
       coalesce(corrective_orders, 0) AS corrective_orders, coalesce(events, 0) AS events, mean_gap_days
FROM o FULL OUTER JOIN e ON o.placa_patente = e.placa_patente
"""

_KW3 = {k: D.KEYWORD_SQL[k] for k in ("keyword_motor", "keyword_freno", "keyword_bateria")}

EVENT_MEASURES_AND_FLAGS_SQL = f"""
WITH r AS (
  SELECT placa_patente, {D.seconds_ts('ot_apertura_timestamp')} AS t,
         (ot_cierre_timestamp - ot_apertura_timestamp) / 3600.0 AS dur,
         (ot_apertura_timestamp - fecha_creacion_timestamp) / 3600.0 AS lead_h,
         len({D.list_items('uuid_gestion')}) AS uuid_n,
         {D.sorted_set(D.DESCS)} AS desc_text
  FROM corrective_orders
  WHERE estado = 1 AND placa_patente IS NOT NULL)
SELECT placa_patente, min(t) AS fecha_evento,
       max(dur) FILTER (WHERE NOT isnan(dur)) AS duracion_ot_horas_max_evento,
       avg(lead_h) FILTER (WHERE NOT isnan(lead_h)) AS horas_desde_creacion_hasta_apertura_prom_evento,
       CAST(NULL AS DOUBLE) AS km_desviacion_relativa_prom_evento,
       {", ".join("CAST(max(CAST((" + " OR ".join(f"contains({D.canonical('desc_text')}, '{s}')" for s in subs)
                  + f") AS INTEGER)) AS INTEGER) AS {name}" for name, subs in _KW3.items())},
       CAST(sum(uuid_n) > 0 AS INTEGER) AS tiene_uuid_gestion_evento
FROM r WHERE t IS NOT NULL
GROUP BY placa_patente, CAST(t AS DATE)
"""
