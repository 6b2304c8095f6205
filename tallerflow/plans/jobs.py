"""Jobs that write tables: base, events, features, reports and the merged order state.

Each job writes Parquet (reports as Parquet too, tiny CSV copies where a
human reads them) under ``out_dir``.  Later stages read the tables earlier
stages wrote, which cuts the lineage: a lost executor only recomputes from
the last written table, never from the raw dumps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.columns import EVENT_TIME, PLATE
from tallerflow.functions.privacy import pseudonym
from tallerflow.operators.features import feature_table
from tallerflow.plans import events as ev_plans
from tallerflow.plans import ingest, reports
from tallerflow.plans.common import base_orders
from tallerflow.sources.dumps import classify_lines, quarantine
from tallerflow.sources.tables import ROW_ORDER, stored_paths


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def run_base_table(spark: SparkSession, data_dir: str, out_dir: str, empresa_id: str = "VOY") -> None:
    """Write the base order table (all raw and derived columns) and its quality report.

    Category frequencies are ranked over every non-deleted order before the
    executed filter, so the grouping reflects the whole delivery."""
    base = base_orders(spark, data_dir, empresa_id).drop(ROW_ORDER)
    path = os.path.join(out_dir, "base")
    _write(base, path)
    report = reports.base_quality(spark.read.parquet(path))
    _write(report.coalesce(1), os.path.join(out_dir, "base_quality"))


def event_quality(events: DataFrame) -> DataFrame:
    """rows, duplicates on (plate, time) and null counts per column of an event table."""
    named = {"rows": F.count(F.lit(1))}
    for c in events.columns:
        named[f"nulls_{c}"] = F.count_if(F.col(c).isNull())
    checks = reports._checks(events, named)
    return checks.unionByName(reports._duplicates(events, [PLATE, EVENT_TIME],
                                                  "duplicates_placa_patente_fecha_evento"))


def run_event_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the event table (every event-level column, token sets included) and its report."""
    events = ev_plans.events(spark, data_dir, with_sets=True).drop("fecha_dia", "_us")
    path = os.path.join(out_dir, "events")
    _write(events, path)
    _write(event_quality(spark.read.parquet(path)).coalesce(1), os.path.join(out_dir, "events_quality"))


def run_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the feature table with every family and target, and its quality report.

    Reads the event table written by ``run_event_table`` (run first when absent)."""
    events_path = os.path.join(out_dir, "events")
    if not stored_paths(spark, os.path.join(events_path, "_SUCCESS")):
        run_event_table(spark, data_dir, out_dir)
    events = spark.read.parquet(events_path).withColumn("_us", F.unix_micros(EVENT_TIME))
    ft = feature_table(events).drop("_rn", "_us")
    path = os.path.join(out_dir, "features")
    _write(ft, path)
    report = reports.feature_quality(spark.read.parquet(path))
    _write(report.coalesce(1), os.path.join(out_dir, "features_quality"))


def run_fleet_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the fleet metric table, the ten busiest plates and the histograms."""
    _write(reports.fleet_exploration_report(spark, data_dir).coalesce(1), os.path.join(out_dir, "fleet_metrics"))
    _write(ev_plans.top_buses_by_events(spark, data_dir).coalesce(1), os.path.join(out_dir, "top_buses"))
    _write(reports.distribution_histograms(spark, data_dir).coalesce(1), os.path.join(out_dir, "histograms"))


def run_anonymized_events(spark: SparkSession, data_dir: str, out_dir: str, salt: str = "") -> None:
    """Write the event history with pseudonymised plates; the salt is never written."""
    _write(ev_plans.anonymize_event_history(spark, data_dir, salt), os.path.join(out_dir, "events_anonymized"))


def _versions(spark: SparkSession, table_dir: str, inside: str = "") -> list[int]:
    """Numbers of the snapshots under ``table_dir``; with ``inside``, of those that hold this file."""
    found = stored_paths(spark, os.path.join(table_dir, "v=*", inside) if inside else os.path.join(table_dir, "v=*"))
    folders = [status.getPath().getParent() if inside else status.getPath() for status in found]
    return [int(folder.getName().removeprefix("v=")) for folder in folders]


def run_upsert(spark: SparkSession, data_dir: str, table_dir: str) -> str:
    """Merge the dump lines into the order state kept under ``table_dir``; returns the new snapshot's path.

    The state is kept as numbered snapshots (``v=<n>``).  The latest one that
    was written to its end is current, so a stop at any point leaves the
    previous snapshot current and a rerun simply redoes the merge.  Each state
    row keeps the winning line's (received_at, line_id); a line only replaces a
    row when it is later, so applying the same lines twice changes nothing.
    Invalid lines go to ``quarantine/v=<n>``.
    """
    lines = ingest.dump_lines(spark, data_dir)
    changes = ingest.order_changes(lines)
    complete = _versions(spark, table_dir, "_SUCCESS")
    if complete:
        state = spark.read.parquet(os.path.join(table_dir, f"v={max(complete)}"))
    else:
        state = (ingest.start_state(spark, data_dir)
                 .withColumn("last_line_id", F.lit(None).cast("bigint"))
                 .withColumn("last_received_at", F.lit(None).cast("timestamp")))
    target = f"v={max(_versions(spark, table_dir), default=-1) + 1}"
    _write(quarantine(classify_lines(lines)), os.path.join(table_dir, "quarantine", target))
    path = os.path.join(table_dir, target)
    _write(ingest.merge_newer(state, changes), path)
    return path


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str, empresa_id: str = "VOY",
                 salt: str | None = None) -> None:
    """Base table, event table, feature table and fleet report, in order.

    Each stage writes its table and report under ``out_dir``; the feature
    stage reads the written events, so a failure late in the run resumes
    from written tables rather than from the raw orders.
    """
    run_base_table(spark, data_dir, out_dir, empresa_id)
    run_event_table(spark, data_dir, out_dir)
    run_feature_table(spark, data_dir, out_dir)
    run_fleet_report(spark, data_dir, out_dir)
    if salt is not None:
        run_anonymized_events(spark, data_dir, out_dir, salt)
