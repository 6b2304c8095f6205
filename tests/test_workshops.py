"""Workshop and spare-part reports: laws that tie them to the event table."""

from __future__ import annotations

import os

from tallerflow.plans import events


def test_rework_rates(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = events.workshop_rework_rate(spark, data_dir).collect()
    assert sum(r.events for r in rows) == events.build_event_table(spark, data_dir).count()
    assert all(0 <= r.reworked <= r.events and r.rework_rate == r.reworked / r.events for r in rows)
    never = events.workshop_rework_rate(spark, data_dir, days=-1).collect()
    assert sum(r.reworked for r in never) == 0 < sum(r.reworked for r in rows)


def test_part_intervals(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = events.part_replacement_intervals(spark, data_dir).collect()
    assert rows
    assert all(r.intervals == r.uses - r.buses and r.repuesto_codigo == r.repuesto_codigo.upper() for r in rows)
    assert all((r.median_days is None) == (r.intervals == 0) and (r.min_days or 1) > 0 for r in rows)
