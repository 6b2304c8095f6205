"""Shared DuckDB SQL fragments for the cross-check queries of each job.

The cross-check SQL restates a job's result over the raw tables, registered as
views named after them, in plain DuckDB.  These fragments are the row-level
pieces several of those statements share.
"""

# Unicode white space as Python and Java see it.
WS = r"[\s\pZ\x{0B}\x{85}]"

# Unix seconds -> timestamp to the microsecond; null when not finite or beyond 9.2e9 s.
def seconds_ts(x: str) -> str:
    return (f"CASE WHEN isfinite({x}) AND abs({x}) <= 9.2e9 "
            f"THEN make_timestamp(CAST(round({x} * 1000000) AS BIGINT)) END")


# Nested-list text: white-space runs -> one space, trim, upper-case (accents kept).
def nested_text(x: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({x}, ''), '{WS}+', ' ', 'g')))"


# Canonical text.  strip_accents stands in for NFKD; the two agree on text
# without compatibility characters (full-width forms, ligatures, NBSP).
def canonical(x: str) -> str:
    s = f"regexp_replace(strip_accents(coalesce({x}, '')), '[^\\x00-\\x7F]', '', 'g')"
    s = f"regexp_replace(upper({s}), '[^A-Z0-9+ ]+', ' ', 'g')"
    s = f"trim(regexp_replace({s}, ' +', ' ', 'g'))"
    return f"coalesce(nullif({s}, ''), 'MISSING')"


# A quantity text parsed as a decimal number, truncated toward zero; null otherwise.
def quantity(x: str) -> str:
    t = f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite({d}) THEN TRY_CAST(trunc({d}) AS BIGINT) END")


def sorted_set(lst: str) -> str:
    return f"array_to_string(list_sort(list_distinct({lst})), ' | ')"


def field_texts(items: str, field: str) -> str:
    return f"list_filter(list_transform({items}, lambda x: {nested_text('x.' + field)}), lambda t: t <> '')"


PART_ITEMS = "list_filter(coalesce(repuestos, []), lambda x: x IS NOT NULL)"
CODES = field_texts(PART_ITEMS, "repuesto_codigo")
DESCS = field_texts(PART_ITEMS, "repuesto_descripcion")
TYPES = field_texts(PART_ITEMS, "repuesto_tipo")
BRANDS = field_texts(PART_ITEMS, "repuesto_marca")
QTY_TOTAL = f"coalesce(list_sum(list_transform({PART_ITEMS}, lambda x: coalesce({quantity('x.repuesto_cantidad')}, 0))), 0)"

PART_SUMMARY = f"""
    CAST(len({PART_ITEMS}) AS INTEGER) AS repuestos_count,
    CAST({QTY_TOTAL} AS BIGINT) AS repuestos_cantidad_total,
    CAST(len(list_distinct({CODES})) AS INTEGER) AS repuestos_codigos_unicos,
    CAST(len(list_distinct({DESCS})) AS INTEGER) AS repuestos_descripciones_unicas,
    CAST(len(list_filter({TYPES}, lambda t: t = 'ORIGINAL')) AS INTEGER) AS repuestos_original_count,
    CAST(len({BRANDS}) AS INTEGER) AS repuestos_marca_count,
    {sorted_set(CODES)} AS repuestos_codigo_texto,
    {sorted_set(DESCS)} AS repuestos_descripcion_texto,
    {sorted_set(TYPES)} AS repuestos_tipo_texto,
    {sorted_set(BRANDS)} AS repuestos_marca_texto"""


def list_items(lst: str) -> str:
    return f"list_filter(list_transform(coalesce({lst}, []), lambda e: {nested_text('e')}), lambda e: e <> '')"


# Keyword groups over the canonical part-description text (same list as the library).
KEYWORD_SQL = {
    "keyword_motor": ["MOTOR"],
    "keyword_freno": ["FRENO", "PASTILLA", "CALIPER"],
    "keyword_bateria": ["BATERIA"],
    "keyword_puerta": ["PUERTA"],
    "keyword_aceite": ["ACEITE"],
    "keyword_vidrio": ["VIDRIO"],
    "keyword_correa": ["CORREA"],
    "keyword_refrigerante": ["REFRIGERANTE"],
    "keyword_sensor": ["SENSOR"],
    "keyword_espejo": ["ESPEJO"],
}


def keyword_flags(text: str) -> str:
    c = canonical(text)
    return ",\n    ".join(
        "CAST((" + " OR ".join(f"contains({c}, '{s}')" for s in subs) + f") AS INTEGER) AS {name}"
        for name, subs in KEYWORD_SQL.items())


def union_rows(columns_prev: str, columns_corr: str) -> str:
    """Non-deleted rows of both tables with tipo_revision and fecha_evento."""
    return f"""
    SELECT 'PREVENTIVO' AS tipo_revision, {seconds_ts('ot_apertura_timestamp')} AS fecha_evento, {columns_prev}
    FROM preventive_orders WHERE estado IS DISTINCT FROM 3
    UNION ALL
    SELECT 'CORRECTIVO' AS tipo_revision, {seconds_ts('ot_apertura_timestamp')} AS fecha_evento, {columns_corr}
    FROM corrective_orders WHERE estado IS DISTINCT FROM 3"""


# Executed corrective rows with plate and time, their day and per-row summaries.
EVENT_ROWS = f"""
    SELECT placa_patente, firebase_id, causa_origen, sistema_componente, taller_planta,
           {seconds_ts('ot_apertura_timestamp')} AS t,
           (ot_cierre_timestamp - ot_apertura_timestamp) / 3600.0 AS dur,
           len({PART_ITEMS}) AS rep_count,
           {QTY_TOTAL} AS rep_qty,
           {sorted_set(DESCS)} AS desc_text
    FROM corrective_orders
    WHERE estado = 1 AND placa_patente IS NOT NULL AND {seconds_ts('ot_apertura_timestamp')} IS NOT NULL"""

_KW_ANY = " + ".join(
    "max(CAST((" + " OR ".join(f"contains({canonical('desc_text')}, '{s}')" for s in subs) + ") AS INTEGER))"
    for subs in KEYWORD_SQL.values())

# One row per (plate, UTC day) with the event table's columns and epoch micros ``us``.
EVENTS = f"""
    SELECT placa_patente, min(t) AS fecha_evento,
           first(causa_origen ORDER BY t, firebase_id) FILTER (WHERE causa_origen IS NOT NULL) AS causa_origen,
           first(sistema_componente ORDER BY t, firebase_id) FILTER (WHERE sistema_componente IS NOT NULL) AS sistema_componente,
           first(taller_planta ORDER BY t, firebase_id) FILTER (WHERE taller_planta IS NOT NULL) AS taller_planta,
           count(*) AS filas_correctivo_evento,
           CAST(sum(rep_count) AS BIGINT) AS repuestos_count_evento,
           CAST(sum(rep_qty) AS BIGINT) AS repuestos_cantidad_total_evento,
           avg(dur) FILTER (WHERE NOT isnan(dur)) AS duracion_ot_horas_prom_evento,
           CAST(sum(rep_count) > 0 AS INTEGER) AS tiene_repuestos_evento,
           CAST({_KW_ANY} AS INTEGER) AS num_keywords_tecnicos_evento
    FROM ({EVENT_ROWS}) r
    GROUP BY placa_patente, CAST(t AS DATE)"""

EVENTS_WITH_GAP = f"""
    SELECT *, epoch_us(fecha_evento) AS us,
           (epoch_us(fecha_evento) - lag(epoch_us(fecha_evento)) OVER (PARTITION BY placa_patente ORDER BY fecha_evento))
             / 86400000000.0 AS dias_desde_correctivo_anterior
    FROM ({EVENTS}) e"""
