"""Dump-line parsing rules, streaming equals batch, and the order merge."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tallerflow.plans import ingest, jobs

# Made-up delivery lines covering the parsing rules.
LINES = [
    (1, "correctivos", '["A1", {"placa_patente": "P1", "estado": 1, "ot_apertura_timestamp": " 1700000000 "}]'),
    (2, "correctivos", '["A2", {"placa_patente": "P2", "estado": 3}]'),
    (3, "correctivos", '["A3", {"placa_patente": "P3", "estado": 3.0}]'),
    (4, "correctivos", '["A4", {"placa_patente": "P4", "estado": "3", "ot_cierre_timestamp": 1e20}]'),
    (5, "preventivos", '["A5", {"firebase_id": "other", "estado": 2.5}]'),
    (6, "preventivos", '["A6", null]'),
    (7, "preventivos", '"x"'),
    (8, "preventivos", '["only-one"]'),
    (9, "preventivos", '["a", {}, 3]'),
    (10, "preventivos", '["A10", {"placa_patente": "P1"'),
    (11, "correctivos", '[12, {"placa_patente": 7, "causa_origen": "Falla", "ot_apertura_timestamp": "abc"}]'),
]


def lines_df(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(i, d, e, t0 + dt.timedelta(minutes=i)) for i, d, e in LINES]
    return spark.createDataFrame(rows, "line_id bigint, dump string, element string, received_at timestamp")


def test_upsert_is_idempotent(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    table = str(tmp_path / "state")
    first = spark.read.parquet(jobs.run_upsert(spark, data, table)).filter("not deleted")
    second = spark.read.parquet(jobs.run_upsert(spark, data, table)).filter("not deleted")
    cols = ["firebase_id", "source", "placa_patente", "estado", "last_line_id"]
    assert first.select(cols).exceptAll(second.select(cols)).count() == 0
    assert first.select(cols).exceptAll(ingest.upsert_order_changes(spark, data)).count() == 0


def test_history_gives_the_table_of_any_moment(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    history = ingest.order_state_history(spark, data).cache()
    lines, start = ingest.dump_lines(spark, data), ingest.start_state(spark, data)
    columns = ["firebase_id", "source", "placa_patente", "estado"]
    moments = [r[0] for r in lines.select(F.unix_micros("received_at")).distinct().sort("unix_micros(received_at)").collect()]
    for us in (moments[0] - 1, moments[len(moments) // 3], moments[-1]):
        moment = F.timestamp_micros(F.lit(us))
        replayed = ingest.merge_changes(start, ingest.order_changes(lines.where(F.col("received_at") <= moment))).select(*columns)
        found = ingest.orders_as_of(history, moment).select(*columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, replayed.collect()))


def test_history_joins_equal_states(spark):
    # Made-up lines: (received, payload); estado 3 deletes.
    payloads = [(1, "A", 1), (2, "A", 1), (3, "B", 1), (3, "A", 1), (4, "A", 3), (5, "A", 3), (6, None, 0)]
    rows = [(i, "correctivos", json.dumps(["x", {"placa_patente": p, "estado": e}]), dt.datetime(2024, 1, at)) for i, (at, p, e) in enumerate(payloads)]
    lines = spark.createDataFrame(rows, "line_id bigint, dump string, element string, received_at timestamp")
    start = spark.createDataFrame([("x", "preventivos", "A", 1, False), ("y", "preventivos", None, None, False)],
                                  "firebase_id string, source string, placa_patente string, estado int, deleted boolean")
    day = {d: dt.datetime(2024, 1, d) for d in range(1, 7)}
    found = {tuple(r) for r in ingest.order_states(start, lines).collect()}
    assert found == {("x", None, day[1], "preventivos", "A", 1), ("x", day[1], day[4], "correctivos", "A", 1),
                     ("x", day[6], None, "correctivos", None, 0), ("y", None, None, "preventivos", None, None)}
