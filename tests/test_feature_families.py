"""Feature families over hand-made orders, against a plain restatement."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallerflow.operators.features import cause_features
from tallerflow.plans import features
from tallerflow.sources.tables import SCHEMAS

DAY = 86_400
UNITS = [None, "north"]
CATEGORIES = {"causa_origen": 5, "sistema_componente": 5, "taller_planta": 8}


def norm(text: str | None) -> str:
    return (text or "").strip().upper() or "MISSING"


def most_frequent(values, k: int, excluded=("MISSING",)) -> list[str]:
    """The k most frequent of (place, value) pairs, ties by first place."""
    counts = Counter(v for _, v in values if v not in excluded)
    first: dict = {}
    for place, v in values:
        first[v] = min(first.get(v, place), place)
    return sorted(counts, key=lambda v: (-counts[v], first[v], v))[:k]


@pytest.fixture(scope="module")
def orders() -> list[dict]:
    """Made-up orders: blank and missing texts, plates and times, deleted ones, and some stored twice."""
    rng = random.Random(5)
    texts = [None, " ", "a", "A ", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k"]
    rows = [{"firebase_id": f"id{i:03}", "placa_patente": rng.choice(["P1", "P2", "P3", None]), "estado": rng.choice([1, 1, 1, 1, 2, 3, None]),
             "ot_apertura_timestamp": rng.choice([None, *[1.7e9 + rng.randrange(90 * DAY)] * 9]),
             "unidad_negocio": rng.choice(UNITS)} | {c: rng.choice(texts) for c in CATEGORIES} for i in range(300)]
    return rows + rows[::10]


@pytest.fixture(scope="module")
def order_dir(spark, orders, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("orders")
    for name, rows in (("corrective_orders", orders), ("preventive_orders", [])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def expected_events(orders) -> list[dict]:
    """Each plate's earliest order of each day, with grouped categories, by plate and time."""
    stored = [r for r in orders if r["estado"] != 3]
    kept = {c: most_frequent([(r["firebase_id"], norm(r[c])) for r in stored], k) for c, k in CATEGORIES.items()}
    first: dict = {}
    for r in sorted((r for r in stored if r["estado"] == 1 and r["placa_patente"] and r["ot_apertura_timestamp"]),
                    key=lambda r: (r["placa_patente"], r["ot_apertura_timestamp"], r["firebase_id"])):
        grouped = {c: v if (v := norm(r[c])) in [*kept[c], "MISSING"] else "OTHER" for c in CATEGORIES}
        first.setdefault((r["placa_patente"], r["ot_apertura_timestamp"] // DAY),
                         {"plate": r["placa_patente"], "t": r["ot_apertura_timestamp"], "unidad_negocio": norm(r["unidad_negocio"])} | grouped)
    return list(first.values())


def top_values(events: list[dict], column: str) -> list[str]:
    return most_frequent([((e["plate"], e["t"]), e[column]) for e in events], 5, ("MISSING", "OTHER"))


def recent(events: list[dict], e: dict, column: str, value: str, days: int) -> int:
    return sum(x["plate"] == e["plate"] and e["t"] - days * DAY < x["t"] <= e["t"] and x[column] == value for x in events)


def gap_and_streak(events: list[dict], e: dict, column: str) -> tuple[float | None, int]:
    """Days since the plate's previous event with the same value, and how many events in a row have it."""
    past = [x for x in events if x["plate"] == e["plate"] and x["t"] < e["t"]]
    same = [x["t"] for x in past if x[column] == e[column]]
    streak = next((i for i, x in enumerate(reversed(past), 1) if x[column] != e[column]), len(past) + 1)
    return (e["t"] - max(same)) / DAY if same else None, streak


def stored_columns(spark, df) -> set[str]:
    """Columns of the stored event table that ``df`` reads."""
    return set(spark.read.parquet(*df.inputFiles()).columns)


def test_cause_window_counts(spark, order_dir, expected_events):
    found = features.cause_window_counts(spark, order_dir)
    want = sorted((e["plate"], e["t"], cause, rank, n, recent(expected_events, e, "causa_origen", cause, n))
                  for e in expected_events for rank, cause in enumerate(top_values(expected_events, "causa_origen"), 1) for n in (7, 5, 3))
    assert sorted((r[0], r[1].timestamp(), *r[2:]) for r in found.collect()) == want
    assert stored_columns(spark, found) == {"placa_patente", "fecha_evento", "_us", "causa_origen_grouped"}


def test_system_features(spark, order_dir, expected_events):
    found = features.system_features_query(spark, order_dir)
    want = sorted((e["plate"], e["t"], name, value, n, recent(expected_events, e, column, value, n),
                   *gap_and_streak(expected_events, e, "taller_planta"))
                  for e in expected_events for n in (7, 30)
                  for name, column in (("sistema", "sistema_componente"), ("taller", "taller_planta"), ("unidad", "unidad_negocio"))
                  for value in top_values(expected_events, column))
    rows = sorted((r[0], r[1].timestamp(), *r[2:]) for r in found.collect())
    assert [r[:6] + r[7:] for r in rows] == [r[:6] + r[7:] for r in want]
    assert [r[6] for r in rows] == [pytest.approx(r[6]) for r in want]
    assert stored_columns(spark, found) == {"placa_patente", "fecha_evento", "_us", "sistema_componente_grouped",
                                            "taller_planta_grouped", "unidad_negocio_norm"}


def test_cause_features(spark, order_dir, expected_events):
    found = features.cause_features_query(spark, order_dir)
    tops = top_values(expected_events, "causa_origen")
    rows = {(r[0], r[1].timestamp()): r[2:] for r in found.collect()}
    assert len(rows) == len(expected_events)
    for e in expected_events:
        gap, streak = gap_and_streak(expected_events, e, "causa_origen")
        causes = {x["causa_origen"] for x in expected_events if x["plate"] == e["plate"] and e["t"] - 30 * DAY <= x["t"] <= e["t"]}
        counts = [recent(expected_events, e, "causa_origen", cause, n) for n in (7, 5, 3) for cause in tops]
        assert rows[e["plate"], e["t"]] == (pytest.approx(gap), streak, len(causes), *counts)
    assert stored_columns(spark, found) == {"placa_patente", "fecha_evento", "_us", "causa_origen_grouped"}


def test_cause_windows_share_one_sort_by_time(spark):
    events = spark.createDataFrame([], "placa_patente string, _us long, _rn int, causa_origen_grouped string")
    found = cause_features(events)
    assert found.columns[4:7] == ["dias_desde_ultima_misma_causa", "racha_misma_causa", "num_causas_distintas_ult_30d"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[placa_patente#\d+ ASC NULLS FIRST, _us", plan)) == 1
