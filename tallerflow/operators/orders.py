"""Order-level operators: union of both sources and row enrichment.

Everything here is row-local (projections and filters) except the rare
category collapse, which needs one small aggregate to find the most frequent
values (see ``topk``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallerflow.columns import (CATEGORY_TOP_K, CORRECTIVE, DEFAULT_COMPANY, DELETED, EVENT_TIME,
                                KEYWORD_GROUPS, KIND, PLAN_TOP_K, PREVENTIVE, TIME_FIELDS)
from tallerflow.functions.nested import list_summary, parts_summary
from tallerflow.functions.numeric import ieee_div, seconds_to_timestamp
from tallerflow.functions.text import (canonical_text, keyword_flag, plan_family, plan_stage,
                                       plan_text)
from tallerflow.operators.topk import group_rare, kept_values_map
from tallerflow.sources.tables import ROW_ORDER

# Text columns that get a canonical ``<c>_clean`` copy in the enriched table.
ENRICHED_CLEAN_FIELDS = [
    "observacion",
    "repuestos_descripcion_texto",
    "repuestos_codigo_texto",
    "repuestos_tipo_texto",
    "repuestos_marca_texto",
    "uuid_gestion_texto",
    "insumos_texto",
    "pauta_ejecutada",
    "pauta_proyectada",
    "causa_origen",
    "sistema_componente",
    "taller_planta",
    "user_name",
]


def not_deleted(df: DataFrame) -> DataFrame:
    """Drop rows whose estado is 3; a null estado is kept."""
    return df.filter(~F.col("estado").eqNullSafe(DELETED))


def union_orders(prev: DataFrame, corr: DataFrame, empresa_id: str = DEFAULT_COMPANY) -> DataFrame:
    """Stack non-deleted preventive and corrective rows into one order table.

    Adds tipo_revision, empresa_id and fecha_evento (the opening time read as
    UTC seconds).  Columns only one table has are null for the other's rows.
    """
    p = not_deleted(prev).withColumn(KIND, F.lit(PREVENTIVE))
    c = not_deleted(corr).withColumn(KIND, F.lit(CORRECTIVE))
    u = p.unionByName(c, allowMissingColumns=True)
    return (u.withColumn("empresa_id", F.lit(empresa_id))
             .withColumn(EVENT_TIME, seconds_to_timestamp("ot_apertura_timestamp")))


def _num(df: DataFrame, c: str):
    return F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")


def add_timestamps(df: DataFrame) -> DataFrame:
    """<field>_dt timestamps for the five unix-second time fields."""
    return df.withColumns({f"{c}_dt": seconds_to_timestamp(_num(df, c)) for c in TIME_FIELDS})


def add_durations(df: DataFrame) -> DataFrame:
    """Durations, planning delays and kilometre ratios from the raw numbers."""
    opened, closed = _num(df, "ot_apertura_timestamp"), _num(df, "ot_cierre_timestamp")
    created, planned = _num(df, "fecha_creacion_timestamp"), _num(df, "fecha_proyectada_timestamp")
    return df.withColumns({
        "duracion_ot_horas": (closed - opened) / 3600.0,
        "horas_desde_creacion_hasta_apertura": (opened - created) / 3600.0,
        "dias_desfase_proyectado_vs_apertura": (opened - planned) / 86400.0,
        "km_desviacion_relativa": ieee_div(_num(df, "km_diferencia"), _num(df, "frecuencia")),
        "km_ratio_ejecucion_vs_proyectado": ieee_div(_num(df, "km_ejecucion"),
                                                     _num(df, "km_proyectado")),
    })


def add_list_summaries(df: DataFrame) -> DataFrame:
    """Counts, distinct counts and sorted texts of the nested lists."""
    cols = (list_summary("uuid_gestion", "uuid_gestion") + list_summary("insumos", "insumos")
            + parts_summary("repuestos"))
    return df.select("*", *cols)


def add_clean_text(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Canonical ``<c>_clean`` copies of text fields present in ``df``."""
    fields = [c for c in (fields or ENRICHED_CLEAN_FIELDS) if c in df.columns]
    return df.withColumns({f"{c}_clean": canonical_text(c) for c in fields})


def add_plan_norms(df: DataFrame) -> DataFrame:
    """pauta_modelo_norm and pauta_programa_norm from the plan text."""
    executed = "pauta_ejecutada" if "pauta_ejecutada" in df.columns else None
    scheduled = "pauta_proyectada" if "pauta_proyectada" in df.columns else None
    out = df.withColumn("_plan_src", plan_text(executed, scheduled))
    out = out.withColumn("_plan_norm", canonical_text("_plan_src"))
    return (out.withColumn("pauta_modelo_norm", plan_family("_plan_norm"))
               .withColumn("pauta_programa_norm", plan_stage("_plan_norm"))
               .drop("_plan_src", "_plan_norm"))


def category_texts(df: DataFrame, fields: list[str]) -> DataFrame:
    """Each distinct text of the category fields with its rows (``_rows``) and first ``_row_order``.

    The plan texts stay together, as the plan family and stage come from both.
    A row of one field's text has null in the other fields.
    """
    plans = [c for c in ("pauta_ejecutada", "pauta_proyectada") if c in df.columns]
    sets = [[c] for c in fields if c not in plans] + [plans]
    return (df.groupingSets(sets, *[c for texts in sets for c in texts])
              .agg(F.count(F.lit(1)).alias("_rows"), F.min(ROW_ORDER).alias(ROW_ORDER)))


def add_categories(df: DataFrame, ranking_rows: DataFrame | None = None,
                   top_k: dict[str, int] | None = None) -> DataFrame:
    """<c>_norm and <c>_grouped for the category fields and the plan family/stage.

    The kept values are the k most frequent non-MISSING normalised values over
    ``ranking_rows`` (default: ``df`` itself), ties by first appearance in the
    ``_row_order`` column.  The ranking normalises each distinct text once.
    """
    top_k = dict(CATEGORY_TOP_K if top_k is None else top_k)
    fields = {c: k for c, k in top_k.items() if c in df.columns}

    def normalise(frame: DataFrame) -> DataFrame:
        frame = frame.withColumns({f"{c}_norm": canonical_text(c) for c in fields})
        return add_plan_norms(frame)

    out = normalise(df)
    rank_src = normalise(category_texts(df if ranking_rows is None else ranking_rows, list(fields)))
    spec = {f"{c}_norm": k for c, k in fields.items()}
    spec["pauta_modelo_norm"] = PLAN_TOP_K
    spec["pauta_programa_norm"] = PLAN_TOP_K
    # Bind the subquery once; every grouped column reads its own entry.
    out = out.withColumn("_kept", kept_values_map(rank_src, spec, ROW_ORDER, rows="_rows"))
    kept = F.col("_kept")
    grouped = {f"{c}_grouped": group_rare(F.col(f"{c}_norm"), kept[f"{c}_norm"]) for c in fields}
    grouped["pauta_modelo_grouped"] = group_rare(F.col("pauta_modelo_norm"), kept["pauta_modelo_norm"])
    grouped["pauta_programa_grouped"] = group_rare(F.col("pauta_programa_norm"),
                                                   kept["pauta_programa_norm"])
    return out.withColumns(grouped).drop("_kept")


def add_keywords(df: DataFrame, source: str = "repuestos_descripcion_texto") -> DataFrame:
    """keyword_* flags over the canonical part-description text, and their sum."""
    out = df.withColumn("_kw_src", canonical_text(source))
    out = out.withColumns({name: keyword_flag("_kw_src", subs) for name, subs in KEYWORD_GROUPS.items()})
    total = sum((F.col(k) for k in KEYWORD_GROUPS), F.lit(0))
    return out.withColumn("num_keywords_tecnicos", total.cast("int")).drop("_kw_src")


def add_presence_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "tiene_repuestos": (F.coalesce("repuestos_count", F.lit(0)) > 0).cast("int"),
        "tiene_uuid_gestion": (F.coalesce("uuid_gestion_count", F.lit(0)) > 0).cast("int"),
        "tiene_insumos": (F.coalesce("insumos_count", F.lit(0)) > 0).cast("int"),
    })


def enrich_orders(union: DataFrame) -> DataFrame:
    """Full enrichment chain: lists, times, measures, text, categories, keywords, flags.

    ``union`` must carry ``_row_order`` (see ``sources.tables.read_orders``)
    for the category ranking.  Frequencies count every row of ``union``.
    """
    out = add_list_summaries(union)
    out = add_timestamps(out)
    out = add_durations(out)
    out = add_clean_text(out)
    out = add_categories(out)
    out = add_keywords(out)
    return add_presence_flags(out)


def executed_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("estado") == 1)
