"""Batch ingest of raw dump lines and the merge of changes into the order tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.plans import duckdb_sql as D
from tallerflow.session import materialize
from tallerflow.sources.dumps import INGEST_COLUMNS, classify_lines, quarantine, typed_orders
from tallerflow.sources.tables import read_orders, read_table


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_dump_lines")


def ingest_order_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows of the valid, non-deleted dump lines (key: line_id)."""
    return typed_orders(classify_lines(dump_lines(spark, data_dir))).select(*INGEST_COLUMNS)


def run_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write typed orders (all payload fields) and the quarantine; return line counts."""
    parsed = classify_lines(dump_lines(spark, data_dir))
    orders_path = os.path.join(out_dir, "orders")
    quarantine_path = os.path.join(out_dir, "quarantine")
    typed_orders(parsed).write.mode("overwrite").parquet(orders_path)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    # Counts come from what was written, plus one small aggregate for deletions.
    deleted = parsed.filter(F.col("status") == "deleted").count()
    return {"kept": spark.read.parquet(orders_path).count(), "deleted": deleted,
            "invalid": spark.read.parquet(quarantine_path).count()}


def order_changes(lines: DataFrame) -> DataFrame:
    """The latest valid change per order id: (firebase_id, source, placa_patente,
    estado, deleted, line_id, received_at), latest by (received_at, line_id)."""
    parsed = typed_orders(classify_lines(lines), fields={"placa_patente": "string", "estado": "int"},
                          keep=("line_id", "received_at", "dump", "status"), statuses=("kept", "deleted"))
    latest = parsed.groupBy("firebase_id").agg(F.max_by(
        F.struct(F.col("dump").alias("source"), "placa_patente", "estado",
                 (F.col("status") == "deleted").alias("deleted"), "line_id", "received_at"),
        F.struct("received_at", "line_id")).alias("c"))
    return latest.select("firebase_id", "c.*")


def start_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id of both tables.

    The preventive copy wins when an id is in both tables; differing copies
    inside one table resolve to the smallest (plate, estado), nulls last, so
    the start state never depends on read order."""
    prev, corr = read_orders(spark, data_dir)
    rows = (prev.select("firebase_id", F.lit("preventivos").alias("source"), "placa_patente", "estado",
                        F.lit(0).alias("_rank"))
                .unionByName(corr.select("firebase_id", F.lit("correctivos").alias("source"),
                                         "placa_patente", "estado", F.lit(1).alias("_rank"))))
    first = rows.groupBy("firebase_id").agg(F.min_by(F.struct("source", "placa_patente", "estado"),
                                                     F.struct("_rank", F.isnull("placa_patente"), "placa_patente", F.isnull("estado"), "estado")).alias("s"))
    return first.select("firebase_id", "s.*", F.lit(False).alias("deleted"))


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change per id to the state: deletions remove the id,
    other changes replace source, plate and estado."""
    state = state.drop("deleted")
    j = state.alias("s").join(changes.alias("c"), "firebase_id", "full")
    changed = F.col("c.line_id").isNotNull()
    out = j.select("firebase_id",
                   F.when(changed, F.col("c.source")).otherwise(F.col("s.source")).alias("source"),
                   F.when(changed, F.col("c.placa_patente")).otherwise(F.col("s.placa_patente")).alias("placa_patente"),
                   F.when(changed, F.col("c.estado")).otherwise(F.col("s.estado")).alias("estado"),
                   F.col("c.line_id").alias("last_line_id"),
                   F.coalesce(F.col("c.deleted"), F.lit(False)).alias("_deleted"))
    return out.filter(~F.col("_deleted")).drop("_deleted")


def upsert_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order state after applying the dump lines to the order tables."""
    return merge_changes(start_state(spark, data_dir), order_changes(dump_lines(spark, data_dir)))


def order_states(start: DataFrame, lines: DataFrame) -> DataFrame:
    """Every state of each order with the moments it held from and until.

    ``valid_from`` is null for the start state and ``valid_to`` for the state that still holds.  Of several changes
    received at one moment the last counts; changes that alter neither source, plate nor estado begin no new state.
    """
    state = F.when(~F.col("deleted"), F.struct("source", "placa_patente", "estado"))
    changes = typed_orders(classify_lines(lines), fields={"placa_patente": "string", "estado": "int"},
                           keep=("line_id", "received_at", "dump", "status"), statuses=("kept", "deleted"))
    changes = changes.withColumns({"source": F.col("dump"), "deleted": F.col("status") == "deleted"})
    # An absent state is a null struct, which max_by must not skip: it is wrapped.
    last = changes.groupBy("firebase_id", "received_at").agg(F.max_by(F.struct(state.alias("state")), "line_id").alias("s"))
    moments = last.select("firebase_id", F.col("received_at").alias("valid_from"), "s.state") \
        .unionByName(start.select("firebase_id", F.lit(None).cast("timestamp").alias("valid_from"), state.alias("state")))
    order = Window.partitionBy("firebase_id").orderBy(F.asc_nulls_first("valid_from"))
    begun = moments.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    ended = begun.withColumn("valid_to", F.lead("valid_from").over(order)).where(F.col("state").isNotNull())
    return ended.select("firebase_id", "valid_from", "valid_to", "state.*")


def order_state_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The history of all orders, written to ``path`` (or beside the intermediate tables) and read back."""
    history = order_states(start_state(spark, data_dir), dump_lines(spark, data_dir))
    if path is None:
        return materialize(history, "order_history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orders_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The order table as it was once all changes received up to and including ``moment`` were applied."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("valid_from", "valid_to")


def merge_newer(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge for a kept state that remembers its winning line: a change applies
    only when it is later (received_at, line_id) than the row's last line.
    Deleted ids stay in the state as tombstones so later replays stay idempotent."""
    s = state.alias("s")
    c = changes.alias("c")
    j = s.join(c, "firebase_id", "full")
    newer = F.col("c.line_id").isNotNull() & (
        F.col("s.last_line_id").isNull()
        | (F.struct(F.col("c.received_at"), F.col("c.line_id"))
           > F.struct(F.col("s.last_received_at"), F.col("s.last_line_id"))))
    def pick(a: str, b: str):
        return F.when(newer, F.col(a)).otherwise(F.col(b))

    return j.select("firebase_id",
                    pick("c.source", "s.source").alias("source"),
                    pick("c.placa_patente", "s.placa_patente").alias("placa_patente"),
                    pick("c.estado", "s.estado").alias("estado"),
                    pick("c.line_id", "s.last_line_id").alias("last_line_id"),
                    pick("c.received_at", "s.last_received_at").alias("last_received_at"),
                    F.when(newer, F.col("c.deleted")).otherwise(F.coalesce(F.col("s.deleted"), F.lit(False)))
                    .alias("deleted"))


# DuckDB cross-check statements (tables registered as views under their names).
_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _num_or_text(field: str) -> str:
    v = f"pl->'{field}'"
    t = f"regexp_replace(pl->>'{field}', '^{D.WS}+|{D.WS}+$', '', 'g')"
    return (f"CASE WHEN json_type({v}) IN {_NUMERIC} THEN CAST(pl->>'{field}' AS DOUBLE) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({t}, "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END")


PARSED_LINES_SQL = f"""
SELECT line_id, dump, received_at, j,
       CASE WHEN json_type(j->1) = 'OBJECT' THEN j->1 ELSE '{{}}'::JSON END AS pl
FROM (SELECT *, CASE WHEN json_valid(element) THEN CAST(element AS JSON) END AS j FROM order_dump_lines) l
WHERE json_type(j) = 'ARRAY' AND json_array_length(j) = 2
"""

TYPED_LINES_SQL = f"""
SELECT line_id, dump, received_at,
       CASE WHEN json_type(j->0) = 'VARCHAR' THEN j->>0 ELSE CAST(j->0 AS VARCHAR) END AS firebase_id,
       CASE WHEN json_type(pl->'placa_patente') = 'VARCHAR' THEN pl->>'placa_patente' END AS placa_patente,
       CASE WHEN json_type(pl->'estado') IN {_NUMERIC}
             AND CAST(pl->>'estado' AS DOUBLE) = floor(CAST(pl->>'estado' AS DOUBLE))
            THEN TRY_CAST(CAST(pl->>'estado' AS DOUBLE) AS INTEGER) END AS estado,
       CASE WHEN json_type(pl->'causa_origen') = 'VARCHAR' THEN pl->>'causa_origen' END AS causa_origen,
       {_num_or_text('ot_apertura_timestamp')} AS ot_apertura_timestamp,
       {_num_or_text('ot_cierre_timestamp')} AS ot_cierre_timestamp,
       coalesce(json_type(pl->'estado') IN {_NUMERIC} AND CAST(pl->>'estado' AS DOUBLE) = 3, false) AS deleted
FROM ({PARSED_LINES_SQL}) p
"""

INGEST_ORDER_DUMPS_SQL = f"""
SELECT line_id, dump, firebase_id, placa_patente, estado, causa_origen, ot_apertura_timestamp, ot_cierre_timestamp
FROM ({TYPED_LINES_SQL}) t WHERE NOT deleted
"""

UPSERT_ORDER_CHANGES_SQL = f"""
WITH start AS (
  SELECT firebase_id,
         first(source ORDER BY rnk, placa_patente NULLS LAST, estado NULLS LAST) AS source,
         first(placa_patente ORDER BY rnk, placa_patente NULLS LAST, estado NULLS LAST) AS placa_patente,
         first(estado ORDER BY rnk, placa_patente NULLS LAST, estado NULLS LAST) AS estado
  FROM (SELECT firebase_id, 'preventivos' AS source, placa_patente, estado, 0 AS rnk FROM preventive_orders
        UNION ALL
        SELECT firebase_id, 'correctivos', placa_patente, estado, 1 FROM corrective_orders) s
  GROUP BY firebase_id),
latest AS (
  SELECT firebase_id, dump AS source, placa_patente, estado, line_id, deleted
  FROM (SELECT *, row_number() OVER (PARTITION BY firebase_id ORDER BY received_at DESC, line_id DESC) AS rk
        FROM ({TYPED_LINES_SQL}) t) x
  WHERE rk = 1)
SELECT coalesce(l.firebase_id, s.firebase_id) AS firebase_id,
       CASE WHEN l.line_id IS NOT NULL THEN l.source ELSE s.source END AS source,
       CASE WHEN l.line_id IS NOT NULL THEN l.placa_patente ELSE s.placa_patente END AS placa_patente,
       CASE WHEN l.line_id IS NOT NULL THEN l.estado ELSE s.estado END AS estado,
       l.line_id AS last_line_id
FROM start s FULL OUTER JOIN latest l ON s.firebase_id = l.firebase_id
WHERE NOT coalesce(l.deleted, false)
"""
