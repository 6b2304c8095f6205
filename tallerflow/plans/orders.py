"""Order-level jobs: union, conversions, text, categories, lists, keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.columns import CLEAN_TEXT_FIELDS, DEFAULT_COMPANY, KEYWORDS, TIME_FIELDS
from tallerflow.functions.nested import list_summary, parts_summary
from tallerflow.operators.orders import (add_categories, add_clean_text, add_durations, add_keywords,
                                         add_list_summaries, add_plan_norms, add_timestamps)
from tallerflow.plans import duckdb_sql as D
from tallerflow.plans.common import base_orders, order_union

ID_COLS = ["firebase_id", "tipo_revision"]


def union_order_sources(spark: SparkSession, data_dir: str,
                        empresa_id: str = DEFAULT_COMPANY) -> DataFrame:
    """Non-deleted preventive and corrective orders in one table, tagged with
    source, company and event time."""
    u = order_union(spark, data_dir, empresa_id)
    return u.select("firebase_id", "tipo_revision", "empresa_id", "placa_patente", "estado",
                    "fecha_evento", "pauta_proyectada", "pauta_ejecutada")


def order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five unix-second fields of every order as UTC timestamps."""
    out = add_timestamps(order_union(spark, data_dir))
    return out.select(*ID_COLS, *[f"{c}_dt" for c in TIME_FIELDS])


def order_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order durations, planning delays and kilometre ratios (IEEE division)."""
    out = add_durations(order_union(spark, data_dir))
    return out.select(*ID_COLS, "duracion_ot_horas", "horas_desde_creacion_hasta_apertura",
                      "dias_desfase_proyectado_vs_apertura", "km_desviacion_relativa",
                      "km_ratio_ejecucion_vs_proyectado")


def text_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical upper-case ASCII copies of the free-text and category fields."""
    out = add_clean_text(order_union(spark, data_dir), CLEAN_TEXT_FIELDS)
    return out.select(*ID_COLS, *[f"{c}_clean" for c in CLEAN_TEXT_FIELDS])


def category_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised category fields with rare values collapsed to OTHER."""
    out = add_categories(order_union(spark, data_dir))
    return out.select(*ID_COLS,
                      "causa_origen_norm", "causa_origen_grouped",
                      "sistema_componente_norm", "sistema_componente_grouped",
                      "taller_planta_norm", "taller_planta_grouped",
                      "pauta_ejecutada_grouped", "pauta_proyectada_grouped",
                      "unidad_negocio_norm", "unidad_negocio_grouped",
                      "user_name_grouped")


def plan_family_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle family and plan stage of each order's plan text, rare values grouped."""
    out = add_categories(order_union(spark, data_dir))
    return out.select(*ID_COLS, "pauta_modelo_norm", "pauta_modelo_grouped",
                      "pauta_programa_norm", "pauta_programa_grouped")


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical keyword groups found in each order's spare-part descriptions."""
    u = order_union(spark, data_dir)
    out = add_keywords(u.select("*", *parts_summary("repuestos")))
    return out.select(*ID_COLS, *KEYWORDS, "num_keywords_tecnicos")


def part_list_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quantity total and sorted distinct texts of each order's part list."""
    u = order_union(spark, data_dir)
    return u.select(*ID_COLS, *parts_summary("repuestos"))


def simple_list_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct counts and sorted text of the management-id and supply lists."""
    u = order_union(spark, data_dir)
    return u.select(*ID_COLS, *list_summary("uuid_gestion", "uuid_gestion"),
                    *list_summary("insumos", "insumos"))


__all__ = [
    "union_order_sources", "order_timestamps", "order_durations", "text_canonical",
    "category_grouping", "plan_family_stage", "keyword_flags", "part_list_summary",
    "simple_list_summary", "add_list_summaries", "add_plan_norms",
]


BASE_TABLE_COLUMNS = ["firebase_id", "tipo_revision", "empresa_id", "placa_patente", "fecha_evento",
                      "duracion_ot_horas", "repuestos_count", "repuestos_cantidad_total",
                      "causa_origen_grouped", "sistema_componente_grouped", "taller_planta_grouped",
                      "pauta_modelo_norm", "num_keywords_tecnicos"]


def build_base_table(spark: SparkSession, data_dir: str, empresa_id: str = DEFAULT_COMPANY) -> DataFrame:
    """Executed orders of both sources, enriched; categories ranked over all non-deleted orders."""
    return base_orders(spark, data_dir, empresa_id).select(*BASE_TABLE_COLUMNS)


# DuckDB cross-check statements (tables registered as views under their names).
UNION_ORDER_SOURCES_SQL = f"""
SELECT firebase_id, tipo_revision, 'VOY' AS empresa_id, placa_patente, estado, fecha_evento,
       pauta_proyectada, pauta_ejecutada
FROM ({D.union_rows('firebase_id, placa_patente, estado, pauta_proyectada, pauta_ejecutada',
                    'firebase_id, placa_patente, estado, NULL AS pauta_proyectada, pauta_ejecutada')}) u
"""

ORDER_TIMESTAMPS_SQL = f"""
SELECT firebase_id, tipo_revision,
       {D.seconds_ts('fecha_creacion_timestamp')} AS fecha_creacion_timestamp_dt,
       {D.seconds_ts('fecha_actualizacion_timestamp')} AS fecha_actualizacion_timestamp_dt,
       {D.seconds_ts('fecha_proyectada_timestamp')} AS fecha_proyectada_timestamp_dt,
       {D.seconds_ts('ot_apertura_timestamp')} AS ot_apertura_timestamp_dt,
       {D.seconds_ts('ot_cierre_timestamp')} AS ot_cierre_timestamp_dt
FROM ({D.union_rows(
    'firebase_id, fecha_creacion_timestamp, fecha_actualizacion_timestamp, fecha_proyectada_timestamp, '
    'ot_apertura_timestamp, ot_cierre_timestamp',
    'firebase_id, fecha_creacion_timestamp, NULL::DOUBLE, NULL::DOUBLE, ot_apertura_timestamp, ot_cierre_timestamp')}) u
"""


def _ieee_div_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL WHEN {b} <> 0 THEN {a} / {b} "
            f"WHEN isnan({a}) OR {a} = 0 THEN 'nan'::DOUBLE WHEN {a} > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END")


ORDER_DURATIONS_SQL = f"""
SELECT firebase_id, tipo_revision,
       (ot_cierre_timestamp - ot_apertura_timestamp) / 3600.0 AS duracion_ot_horas,
       (ot_apertura_timestamp - fecha_creacion_timestamp) / 3600.0 AS horas_desde_creacion_hasta_apertura,
       (ot_apertura_timestamp - fecha_proyectada_timestamp) / 86400.0 AS dias_desfase_proyectado_vs_apertura,
       {_ieee_div_sql('km_diferencia', 'frecuencia')} AS km_desviacion_relativa,
       {_ieee_div_sql('km_ejecucion', 'km_proyectado')} AS km_ratio_ejecucion_vs_proyectado
FROM ({D.union_rows(
    'firebase_id, ot_apertura_timestamp, ot_cierre_timestamp, fecha_creacion_timestamp, fecha_proyectada_timestamp, '
    'km_diferencia, frecuencia, km_ejecucion, km_proyectado',
    'firebase_id, ot_apertura_timestamp, ot_cierre_timestamp, fecha_creacion_timestamp, NULL::DOUBLE, '
    'NULL::DOUBLE, NULL::DOUBLE, km_ejecucion, NULL::DOUBLE')}) u
"""

PART_LIST_SUMMARY_SQL = f"""
SELECT firebase_id, tipo_revision, {D.PART_SUMMARY}
FROM ({D.union_rows('firebase_id, repuestos', 'firebase_id, repuestos')}) u
"""

SIMPLE_LIST_SUMMARY_SQL = f"""
SELECT firebase_id, tipo_revision,
       CAST(len({D.list_items('uuid_gestion')}) AS INTEGER) AS uuid_gestion_count,
       CAST(len(list_distinct({D.list_items('uuid_gestion')})) AS INTEGER) AS uuid_gestion_unique_count,
       {D.sorted_set(D.list_items('uuid_gestion'))} AS uuid_gestion_texto,
       CAST(len({D.list_items('insumos')}) AS INTEGER) AS insumos_count,
       CAST(len(list_distinct({D.list_items('insumos')})) AS INTEGER) AS insumos_unique_count,
       {D.sorted_set(D.list_items('insumos'))} AS insumos_texto
FROM ({D.union_rows('firebase_id, uuid_gestion, insumos', 'firebase_id, uuid_gestion, insumos')}) u
"""

KEYWORD_FLAGS_SQL = f"""
SELECT firebase_id, tipo_revision, k.*,
       CAST(keyword_motor + keyword_freno + keyword_bateria + keyword_puerta + keyword_aceite + keyword_vidrio
            + keyword_correa + keyword_refrigerante + keyword_sensor + keyword_espejo AS INTEGER) AS num_keywords_tecnicos
FROM (SELECT firebase_id, tipo_revision, {D.sorted_set(D.DESCS)} AS desc_text
      FROM ({D.union_rows('firebase_id, repuestos', 'firebase_id, repuestos')}) u) r,
     LATERAL (SELECT {D.keyword_flags('r.desc_text')}) k
"""
