"""Declared schemas and readers for the work-order tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of files).  Reading with a declared schema avoids schema inference over
thousands of files and pins the column types the library relies on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_STRUCT = ("struct<repuesto_codigo:string,repuesto_cantidad:string,"
               "repuesto_descripcion:string,repuesto_marca:string,repuesto_tipo:string>")

_SHARED = [
    ("firebase_id", "string"),
    ("placa_patente", "string"),
    ("estado", "int"),
    ("tipo_servicio", "string"),
]

CORRECTIVE_SCHEMA = ", ".join(f"{n} {t}" for n, t in _SHARED + [
    ("causa_origen", "string"),
    ("sistema_componente", "string"),
    ("taller_planta", "string"),
    ("unidad_negocio", "string"),
    ("pauta_ejecutada", "string"),
    ("ot_numero", "string"),
    ("ot_apertura_timestamp", "double"),
    ("ot_cierre_timestamp", "double"),
    ("fecha_creacion_timestamp", "double"),
    ("ot_apertura_fecha", "string"),
    ("ot_apertura_hora", "string"),
    ("km_ejecucion", "double"),
    ("observacion", "string"),
    ("user_name", "string"),
    ("user_uid", "string"),
    ("repuestos", f"array<{PART_STRUCT}>"),
    ("insumos", "array<string>"),
    ("uuid_gestion", "array<string>"),
])

PREVENTIVE_SCHEMA = ", ".join(f"{n} {t}" for n, t in _SHARED + [
    ("pauta_proyectada", "string"),
    ("pauta_ejecutada", "string"),
    ("causa_origen", "string"),
    ("sistema_componente", "string"),
    ("taller_planta", "string"),
    ("unidad_negocio", "string"),
    ("km_proyectado", "double"),
    ("km_ejecucion", "double"),
    ("km_diferencia", "double"),
    ("frecuencia", "double"),
    ("tolerancia", "string"),
    ("fecha_proyectada_timestamp", "double"),
    ("fecha_actualizacion_timestamp", "double"),
    ("ot_numero", "string"),
    ("ot_apertura_timestamp", "double"),
    ("ot_cierre_timestamp", "double"),
    ("fecha_creacion_timestamp", "double"),
    ("resultado", "string"),
    ("observacion", "string"),
    ("user_name", "string"),
    ("repuestos", f"array<{PART_STRUCT}>"),
    ("insumos", "array<string>"),
    ("uuid_gestion", "array<string>"),
])

DUMP_LINES_SCHEMA = "line_id bigint, dump string, element string, received_at timestamp"

MODEL_SCORES_SCHEMA = ("score_id bigint, run_name string, window_days int, use_smote boolean, "
                       "placa_patente string, fecha_evento timestamp, label int, score double")

SCHEMAS = {
    "corrective_orders": CORRECTIVE_SCHEMA,
    "preventive_orders": PREVENTIVE_SCHEMA,
    "order_dump_lines": DUMP_LINES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}

# Hidden column that orders the rows of both tables, used for first-appearance ties.
ROW_ORDER = "_row_order"


def stored_paths(spark: SparkSession, pattern: str) -> list:
    """Hadoop file statuses of the paths that match ``pattern``, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return list(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (inferred for other tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str, with_order: bool = False):
    """Return (preventive, corrective) order DataFrames.

    With ``with_order`` each gets a ``_row_order`` struct: preventive rows come
    first, then corrective rows, each by order id, however they are stored.
    """
    prev = read_table(spark, data_dir, "preventive_orders")
    corr = read_table(spark, data_dir, "corrective_orders")
    if with_order:
        prev = prev.withColumn(ROW_ORDER, F.struct(F.lit(0).alias("source"), "firebase_id"))
        corr = corr.withColumn(ROW_ORDER, F.struct(F.lit(1).alias("source"), "firebase_id"))
    return prev, corr
