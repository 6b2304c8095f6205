"""Technical events: executed corrective orders consolidated per bus and UTC day.

One ``groupBy(plate, day)`` does all the work.  Every aggregate used here
(min, sum, avg, max, count, min_by) has a map-side partial form, so a bus
that holds a large share of all orders costs one partial row per map task and
day, not one giant group.  Set unions of part codes and ids are computed on an
exploded, de-duplicated (plate, day, kind, token) table instead of collecting
every row's list into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallerflow.columns import CORRECTIVE, EVENT_TIME, KEYWORDS, KIND, ORDER_ID, PLATE
from tallerflow.functions.numeric import MICROS_PER_DAY, nan_to_null, utc_date
from tallerflow.functions.text import is_blank, pipe_tokens
from tallerflow.functions.nested import SEP

DAY = "fecha_dia"
US = "_us"

# Event-level copies of row categories: first non-blank value in (time, id) order.
CARRIED_CATEGORIES = [
    "causa_origen_norm", "causa_origen_grouped",
    "sistema_componente_norm", "sistema_componente_grouped",
    "taller_planta_norm", "taller_planta_grouped",
    "pauta_ejecutada_norm", "pauta_ejecutada_grouped",
    "pauta_modelo_norm", "pauta_modelo_grouped",
    "pauta_programa_norm", "pauta_programa_grouped",
    "user_name_norm", "unidad_negocio_norm",
]

# Raw categories carried as the first non-null value (an empty string is a value).
RAW_CATEGORIES = ["causa_origen", "sistema_componente", "taller_planta"]

# Token sets merged per event: source text column -> output prefix.
EVENT_SETS = {
    "uuid_gestion_texto": "uuid_gestion",
    "insumos_texto": "insumos",
    "repuestos_codigo_texto": "repuestos_codigo",
    "repuestos_descripcion_texto": "repuestos_descripcion",
}


def corrective_rows(base: DataFrame) -> DataFrame:
    """Executed corrective rows with a plate and a time, plus their UTC day."""
    return (base.filter((F.col(KIND) == CORRECTIVE) & F.col(PLATE).isNotNull()
                        & F.col(EVENT_TIME).isNotNull())
                .withColumn(DAY, utc_date(EVENT_TIME))
                .withColumn(US, F.unix_micros(EVENT_TIME)))


def _row_order():
    return F.struct(F.col(US), F.col(ORDER_ID))


def _first_non_null(c: str):
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), _row_order())).alias(c)


def _first_non_blank(c: str):
    return F.min_by(F.col(c), F.when(~is_blank(c), _row_order())).alias(c)


def _sum_long(c: str, alias: str):
    return F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)).cast("bigint").alias(alias)


def form_events(rows: DataFrame) -> DataFrame:
    """One row per (plate, day) with counters, measures, carried categories and flags.

    ``rows`` comes from ``corrective_rows``.  Columns absent from ``rows`` are
    skipped, so the same builder works for a narrow corrective-only input.
    """
    have = set(rows.columns)
    aggs = [F.min(EVENT_TIME).alias(EVENT_TIME), F.count(F.lit(1)).alias("filas_correctivo_evento")]
    aggs += [_first_non_null(c) for c in RAW_CATEGORIES if c in have]
    for src, alias in (("uuid_gestion_count", "uuid_gestion_count_evento"),
                       ("insumos_count", "insumos_count_evento"),
                       ("repuestos_count", "repuestos_count_evento"),
                       ("repuestos_cantidad_total", "repuestos_cantidad_total_evento")):
        if src in have:
            aggs.append(_sum_long(src, alias))
    if "duracion_ot_horas" in have:
        d = nan_to_null(F.col("duracion_ot_horas"))
        aggs += [F.avg(d).alias("duracion_ot_horas_prom_evento"),
                 F.max(d).alias("duracion_ot_horas_max_evento")]
    if "horas_desde_creacion_hasta_apertura" in have:
        aggs.append(F.avg(nan_to_null(F.col("horas_desde_creacion_hasta_apertura")))
                    .alias("horas_desde_creacion_hasta_apertura_prom_evento"))
    if "km_desviacion_relativa" in have:
        aggs.append(F.avg(nan_to_null(F.col("km_desviacion_relativa")))
                    .alias("km_desviacion_relativa_prom_evento"))
    aggs += [_first_non_blank(c) for c in CARRIED_CATEGORIES if c in have]
    aggs += [F.coalesce(F.max(k), F.lit(0)).cast("int").alias(k) for k in KEYWORDS if k in have]

    ev = rows.groupBy(PLATE, DAY).agg(*aggs)
    flags = {}
    if "repuestos_count_evento" in ev.columns:
        flags["tiene_repuestos_evento"] = (F.col("repuestos_count_evento") > 0).cast("int")
    if "uuid_gestion_count_evento" in ev.columns:
        flags["tiene_uuid_gestion_evento"] = (F.col("uuid_gestion_count_evento") > 0).cast("int")
    kws = [k for k in KEYWORDS if k in ev.columns]
    if kws:
        flags["num_keywords_tecnicos_evento"] = sum((F.col(k) for k in kws), F.lit(0)).cast("int")
    ev = ev.withColumns(flags).withColumn(US, F.unix_micros(EVENT_TIME))
    return add_previous_gap(ev)


def add_previous_gap(ev: DataFrame) -> DataFrame:
    """dias_desde_correctivo_anterior: fractional days since the plate's previous event."""
    w = Window.partitionBy(PLATE).orderBy(US)
    return ev.withColumn("dias_desde_correctivo_anterior",
                         (F.col(US) - F.lag(US).over(w)) / float(MICROS_PER_DAY))


def event_token_sets(rows: DataFrame) -> DataFrame:
    """Per (plate, day): distinct canonical tokens of the pipe-joined set texts.

    Returns <prefix>_unique_count_evento counts and sorted ' | '-joined texts
    for part codes and descriptions.
    """
    def tagged(source: str, kind: str):
        return F.transform(pipe_tokens(source),
                           lambda t: F.struct(F.lit(kind).alias("k"), t.alias("t")))

    pieces = F.concat(*[tagged(src, kind) for src, kind in EVENT_SETS.items()])
    tokens = (rows.select(PLATE, DAY, F.explode(pieces).alias("p"))
                  .select(PLATE, DAY, F.col("p.k").alias("k"), F.col("p.t").alias("t"))
                  .distinct())

    def joined(kind: str):
        return F.array_join(F.array_sort(F.collect_list(F.when(F.col("k") == kind, F.col("t")))), SEP)

    return tokens.groupBy(PLATE, DAY).agg(
        F.count_if(F.col("k") == "uuid_gestion").cast("int").alias("uuid_gestion_unique_count_evento"),
        F.count_if(F.col("k") == "insumos").cast("int").alias("insumos_unique_count_evento"),
        F.count_if(F.col("k") == "repuestos_codigo").cast("int").alias("repuestos_codigos_unicos_evento"),
        F.count_if(F.col("k") == "repuestos_descripcion").cast("int").alias("repuestos_descripciones_unicas_evento"),
        joined("repuestos_codigo").alias("repuestos_codigo_texto_evento"),
        joined("repuestos_descripcion").alias("repuestos_descripcion_texto_evento_clean"),
    )


def add_token_sets(ev: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the per-event token sets onto the events (both keyed by plate and day)."""
    sets = event_token_sets(rows)
    out = ev.join(sets, [PLATE, DAY], "left")
    return out.withColumns({
        "uuid_gestion_unique_count_evento": F.coalesce("uuid_gestion_unique_count_evento", F.lit(0)),
        "insumos_unique_count_evento": F.coalesce("insumos_unique_count_evento", F.lit(0)),
        "repuestos_codigos_unicos_evento": F.coalesce("repuestos_codigos_unicos_evento", F.lit(0)),
        "repuestos_descripciones_unicas_evento": F.coalesce("repuestos_descripciones_unicas_evento", F.lit(0)),
        "repuestos_codigo_texto_evento": F.coalesce("repuestos_codigo_texto_evento", F.lit("")),
        "repuestos_descripcion_texto_evento_clean": F.coalesce("repuestos_descripcion_texto_evento_clean", F.lit("")),
    })
