"""Shared fixtures: one local Spark session, the test-table folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallerflow.session import get_session

TABLES = ["corrective_orders", "preventive_orders", "order_dump_lines", "model_scores"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = get_session("tallerflow-tests", master="local[4]", shuffle_partitions=4,
                          extra_conf={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def spark_rows(df) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds and dates as ISO text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return pd.DataFrame([tuple(r) for r in df.select(*cols).collect()], columns=df.columns)


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = '"' + name.replace('"', '""') + '"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            cols.append(q)
    out = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return pd.DataFrame(out, columns=rel.columns)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (bool,)):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("str", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple(repr(x[0]) + repr(round(x[1], 4) if x[0] == "num" else x[1:]) for x in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Multiset equality of rows with float tolerance (NaN equals NaN)."""
    columns = columns or list(left.columns)
    assert list(right.columns) == columns or set(right.columns) >= set(columns), (left.columns, right.columns)
    a = [tuple(_norm(v) for v in row) for row in left[columns].itertuples(index=False)]
    b = [tuple(_norm(v) for v in row) for row in right[columns].itertuples(index=False)]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    a.sort(key=_sort_key)
    b.sort(key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
