"""Workshop time, preventive visits and refreshed events, against plain Python over the given tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallerflow.plans import deliveries, events, maintenance
from tallerflow.plans.common import base_orders
from tallerflow.plans.ingest import dump_lines
from tallerflow.sources.tables import CORRECTIVE_SCHEMA, PREVENTIVE_SCHEMA, read_table

HOUR, DAY = 3600.0, 86400.0


def utc(text: str) -> float:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp()


def write_orders(spark, folder, corrective, preventive=()):
    """Made-up orders as (id, plate, estado, opened, closed) in both tables."""
    names = ["firebase_id", "placa_patente", "estado", "ot_apertura_timestamp", "ot_cierre_timestamp"]
    for name, schema, rows in (("corrective_orders", CORRECTIVE_SCHEMA, corrective), ("preventive_orders", PREVENTIVE_SCHEMA, preventive)):
        wide = spark.createDataFrame([], schema)
        rows = spark.createDataFrame(list(rows), "firebase_id string, placa_patente string, estado int, ot_apertura_timestamp double, ot_cierre_timestamp double")
        wide.unionByName(rows.select(*names), allowMissingColumns=True).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_downtime_counts_shared_time_once(spark, tmp_path):
    a = utc("2024-01-30T00:00")
    whole = [("o1", "P", 1, a, a + 4 * DAY), ("o2", "P", 1, a + DAY, a + 1.5 * DAY), ("o3", "P", 1, a + 3.75 * DAY, a + 5 * DAY),
             ("o4", "Q", 1, a, a - 5), ("o5", "Q", 1, a, None), ("o6", "Q", 1, -5.0, a), ("o7", "Q", 1, a, 1e20), ("o8", "Q", 0, a, a + DAY),
             ("o9", None, 1, a, a + DAY), ("o2", "P", 1, a + DAY, a + 1.5 * DAY)]
    found = maintenance.fleet_downtime(spark, write_orders(spark, tmp_path / "a", whole, [("v", "p ", 1, a, a + HOUR)])).collect()
    rows = {(r.placa_patente, str(r.month)): (round(r.hours_down, 6), r.orders, round(r.down_share, 9)) for r in found}
    assert rows == {("P", "2024-01-01"): (48.0, 2, round(2 / 31, 9)), ("P", "2024-02-01"): (72.0, 2, round(3 / 29, 9)),
                    ("p ", "2024-01-01"): (1.0, 1, round(1 / 744, 9))}
    cut = [("o1", "P", 1, a, a + 1.2 * DAY), ("x", "P", 1, a + 1.2 * DAY, a + 4 * DAY), *whole[1:]]
    again = maintenance.fleet_downtime(spark, write_orders(spark, tmp_path / "b", cut, [("v", "p ", 1, a, a + HOUR)])).collect()
    assert {(r.placa_patente, str(r.month)): round(r.hours_down, 6) for r in again} == {k: v[0] for k, v in rows.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_visit_effect_equals_nested_loop(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    span = timedelta(days=30)
    visits = {}
    for r in base_orders(spark, data_dir).where("tipo_revision = 'PREVENTIVO' and placa_patente is not null and fecha_evento is not null") \
            .select("placa_patente", "pauta_modelo_grouped", "pauta_programa_grouped", F.unix_micros("fecha_evento").alias("us")).collect():
        v = datetime(1970, 1, 1) + timedelta(microseconds=r.us)
        key = (r.placa_patente, v.date(), r.pauta_modelo_grouped, r.pauta_programa_grouped)
        visits[key] = min(v, visits.get(key, v))
    failures = defaultdict(list)
    for r in events.build_event_table(spark, data_dir).select("placa_patente", F.unix_micros("fecha_evento").alias("us")).collect():
        failures[r.placa_patente].append(datetime(1970, 1, 1) + timedelta(microseconds=r.us))
    times = [t for own in failures.values() for t in own]
    want = defaultdict(lambda: [0, 0, 0])
    for (plate, _, family, stage), v in visits.items():
        if v - span >= min(times) and v + span <= max(times):
            row = want[family, stage]
            row[0] += 1
            row[1] += sum(v - span <= t < v for t in failures[plate])
            row[2] += sum(v < t <= v + span for t in failures[plate])
    found = maintenance.preventive_visit_effect(spark, data_dir).collect()
    assert {(r.pauta_modelo_grouped, r.pauta_programa_grouped): [r.visits, r.failures_before, r.failures_after] for r in found} == dict(want)
    assert all(r.relative_change == ((r.failures_after - r.failures_before) / r.failures_before if r.failures_before else None) for r in found)


def rows_of(table) -> Counter:
    return Counter(str(r) for r in table.collect())


def test_refreshed_events_equal_a_rebuild(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    orders = read_table(spark, data_dir, "corrective_orders")
    before = deliveries.event_table(orders)
    assert rows_of(before.select(*events.EVENT_COLUMNS)) == rows_of(events.build_event_table(spark, data_dir))
    versions = deliveries.latest_versions(dump_lines(spark, data_dir), [c for c in orders.columns if c != "firebase_id"])
    after = deliveries.refresh_events(before, orders, versions)
    replaced = orders.join(versions, "firebase_id", "left_anti").unionByName(
        versions.where("dump = 'correctivos' and status = 'kept'").select(*orders.columns))
    assert rows_of(after) == rows_of(deliveries.event_table(replaced))
    assert rows_of(deliveries.refresh_events(after, replaced, versions)) == rows_of(after)
    report = deliveries.refresh_event_table(spark, data_dir)
    changes = Counter(r.change for r in report.collect())
    assert set(changes) >= {"added", "changed", "unchanged"}
    assert changes["unchanged"] + changes["changed"] + changes["removed"] == before.count()
    assert report.where("change <> 'removed'").count() == after.count()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_next_maintenance_equals_plain_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    readings = defaultdict(set)
    for r in base_orders(spark, data_dir).select("placa_patente", "tipo_revision", F.unix_micros("fecha_evento").alias("us"), "km_ejecucion", "frecuencia").collect():
        if None not in (r.placa_patente, r.us, r.km_ejecucion) and 0 < r.km_ejecucion < float("inf"):
            every = r.frecuencia if r.tipo_revision == "PREVENTIVO" and r.frecuencia and 0 < r.frecuencia < float("inf") else None
            readings[r.placa_patente].add((r.us / 86400e6, r.km_ejecucion, every))
    want = {}
    for plate, rows in readings.items():
        services = [r for r in rows if r[2]]
        if services:
            service, latest = max(services), max(r[:2] for r in rows)
            points = {(t - latest[0], km - latest[1]) for t, km, _ in rows if t >= latest[0] - 365}
            t0, km0 = (sum(p[i] for p in points) / len(points) for i in (0, 1))
            spread = sum((t - t0) ** 2 for t, _ in points)
            pace = sum((t - t0) * (km - km0) for t, km in points) / spread if spread else None
            left = service[1] + service[2] - latest[1]
            want[plate] = (latest[1], left, left <= 0, pace, left / pace if pace and pace > 0 else None)
    found = {r.placa_patente: (r.current_km, r.km_left, r.overdue, r.km_per_day, r.days_left)
             for r in maintenance.next_preventive_due(spark, data_dir).collect()}
    assert found.keys() == want.keys() and want
    for plate, row in want.items():
        assert [v is None for v in found[plate]] == [v is None for v in row]
        assert [v for v in found[plate] if v is not None] == pytest.approx([v for v in row if v is not None], rel=1e-6)
