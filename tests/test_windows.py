"""Event formation and per-plate window features on small hand-built histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallerflow.operators.events import form_events
from tallerflow.operators.features import (add_streak, calendar_features, history_features,
                                           target_features)
from tallerflow.operators.topk import kept_values_map
from tallerflow.operators.windows import (days_since_flag, positive_streak, rolling_count, rolling_distinct,
                                          same_value_gap, with_position)

DAY = 86400


def events(spark, rows, schema="placa_patente string, t long, c string, flag int"):
    df = spark.createDataFrame(rows, schema)
    return (df.withColumn("fecha_evento", F.timestamp_seconds("t"))
              .withColumn("_us", F.unix_micros("fecha_evento")))


def ordered(df, col):
    return [r[0] for r in df.orderBy("placa_patente", "_us").select(col).collect()]


def test_rolling_distinct_includes_start_while_count_excludes_it(spark):
    ev = with_position(events(spark, [("p", 0, "a", 0), ("p", 7 * DAY, "b", 0)]))
    out = ev.select("*", rolling_distinct("c", 7).alias("d"), rolling_count(7).alias("n"))
    assert ordered(out, "d") == [1, 2]
    assert ordered(out, "n") == [1, 1]


def test_targets_floor_whole_days_and_last_event_is_false(spark):
    gap = 7 * DAY + 23 * 3600 + 59 * 60
    ev = with_position(events(spark, [("p", 0, "a", 0), ("p", gap, "a", 0), ("q", 0, "a", 0)]))
    out = target_features(ev, horizons=(7, 5))
    assert ordered(out, "correctivo_prox_7d") == [True, False, False]
    assert ordered(out, "correctivo_prox_5d") == [False, False, False]


def test_streaks_and_recency(spark):
    causes = ["x", "x", "y", "y", "y", "x"]
    flags = [1, 1, 0, 1, None, 1]
    ev = with_position(events(spark, [("p", i * DAY, c, f) for i, (c, f) in enumerate(zip(causes, flags))]))
    out = add_streak(ev, "c", "racha").withColumn("pos", positive_streak("flag"))
    assert ordered(out, "racha") == [1, 2, 1, 2, 3, 1]
    assert ordered(out, "pos") == [1, 2, 0, 1, 0, 1]
    rec = with_position(events(spark, [("p", i * DAY, "a", f) for i, f in enumerate([1, 0, 0, 1, 0])]))
    assert ordered(rec.withColumn("r", days_since_flag("flag")), "r") == [None, 1.0, 2.0, 3.0, 1.0]


def test_null_categories_in_streak_and_gap(spark):
    ev = with_position(events(spark, [("p", 0, None, 0), ("p", DAY, None, 0), ("p", 2 * DAY, "q", 0)]))
    out = add_streak(ev, "c", "racha").withColumn("g", same_value_gap("c"))
    assert ordered(out, "racha") == [1, 2, 1]
    assert ordered(out, "g") == [None, None, None]


def test_history_statistics_and_calendar(spark):
    ev = with_position(events(spark, [("p", 0, "a", 0), ("p", 2 * DAY, "a", 0), ("q", 24 * DAY, "a", 0)]))
    out = calendar_features(history_features(ev))
    rows = {(r["placa_patente"], r["correctivos_previos"]): r for r in out.collect()}
    assert rows[("p", 1)]["dias_desde_correctivo_anterior"] == 2.0
    assert rows[("p", 0)]["dias_desde_correctivo_anterior_std"] is None
    assert rows[("p", 0)]["correctivos_previos_max"] == 1
    assert rows[("q", 0)]["fin_mes"] == 1 and rows[("p", 0)]["fin_mes"] == 0
    assert rows[("p", 0)]["dia_semana"] == dt.date(1970, 1, 1).weekday()


def test_event_formation_first_values(spark):
    rows = [("p", 100.0, "id1", None, None), ("p", 200.0, "id2", "", "  "), ("p", 300.0, "id3", "z", "w")]
    df = spark.createDataFrame(rows, "placa_patente string, t double, firebase_id string, "
                                     "causa_origen string, causa_origen_grouped string")
    df = (df.withColumn("fecha_evento", F.timestamp_seconds("t")).withColumn("fecha_dia", F.to_date("fecha_evento"))
            .withColumn("_us", F.unix_micros("fecha_evento")))
    ev = form_events(df).first()
    assert ev["causa_origen"] == ""
    assert ev["causa_origen_grouped"] == "w"
    assert ev["filas_correctivo_evento"] == 3
    assert ev["fecha_evento"] == dt.datetime(1970, 1, 1, 0, 1, 40)


def test_top_values_tie_break_by_first_appearance(spark):
    values = ["b", "a", "c", "a", "b", "c", "d"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos long, v string")
    kept = df.select(kept_values_map(df, {"v": 2}, "pos")["v"]).first()[0]
    assert kept == ["b", "a"]


def test_time_between_failures_by_system(spark, data_root):
    import os

    from tallerflow.plans.events import build_event_table
    from tallerflow.plans.features import time_between_failures_by_system
    data = os.path.join(data_root, "sf0.001")
    out = time_between_failures_by_system(spark, data).collect()
    ev = build_event_table(spark, data)
    assert sum(r["events"] for r in out) == ev.count()
    assert sum(r["gaps"] for r in out) == ev.filter("dias_desde_correctivo_anterior IS NOT NULL").count()
    assert all(r["gaps"] <= r["events"] for r in out)
