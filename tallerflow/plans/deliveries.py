"""Keeping the event table current: only the days that a delivery touches are worked out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.columns import CORRECTIVE, EVENT_TIME, KIND, ORDER_ID, PLATE
from tallerflow.functions.numeric import seconds_to_timestamp
from tallerflow.operators.events import DAY, US, add_previous_gap, corrective_rows, form_events
from tallerflow.operators.orders import add_durations, add_keywords, add_list_summaries, executed_only
from tallerflow.plans.events import EVENT_COLUMNS
from tallerflow.plans.ingest import dump_lines
from tallerflow.session import materialize
from tallerflow.sources.dumps import PAYLOAD_FIELDS, classify_lines, typed_orders
from tallerflow.sources.tables import read_table

GAP = "dias_desde_correctivo_anterior"


def failure_rows(orders: DataFrame) -> DataFrame:
    """Executed corrective orders with what the event table needs of them."""
    rows = executed_only(orders).withColumn(KIND, F.lit(CORRECTIVE)).withColumn(EVENT_TIME, seconds_to_timestamp("ot_apertura_timestamp"))
    return corrective_rows(add_keywords(add_durations(add_list_summaries(rows))))


def event_table(orders: DataFrame) -> DataFrame:
    """The event table of corrective ``orders``, with each event's day."""
    return form_events(failure_rows(orders)).select(DAY, *EVENT_COLUMNS)


def latest_versions(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The latest valid line of each order id, with the payload ``columns``, ``dump`` and ``status`` (kept or deleted)."""
    typed = typed_orders(classify_lines(lines), fields={c: PAYLOAD_FIELDS[c] for c in columns},
                         keep=("line_id", "received_at", "dump", "status"), statuses=("kept", "deleted"))
    latest = typed.groupBy(ORDER_ID).agg(F.max_by(F.struct("dump", "status", *columns), F.struct("received_at", "line_id")).alias("line"))
    return latest.select(ORDER_ID, "line.*")


def refresh_events(events: DataFrame, orders: DataFrame, versions: DataFrame) -> DataFrame:
    """``events`` (see ``event_table``) as they are after ``versions`` replaced all rows of their ids in ``orders``.

    Days that a replaced order leaves or enters are formed again, the gaps of their buses are updated, and all
    other events are taken over.  Doing it again with the same versions changes nothing.
    """
    ids = versions.select(ORDER_ID)
    stored = failure_rows(orders)
    arrived = failure_rows(versions.where("dump = 'correctivos' and status = 'kept'")).select(*stored.columns)
    days = stored.join(ids, ORDER_ID, "left_semi").select(PLATE, DAY).union(arrived.select(PLATE, DAY)).distinct()
    days = materialize(days, "changed_days")
    rows = stored.join(days, [PLATE, DAY], "left_semi").join(ids, ORDER_ID, "left_anti").unionByName(arrived)
    current = events.join(days, [PLATE, DAY], "left_anti").select(*events.columns).unionByName(form_events(rows).select(*events.columns))
    current = materialize(current, "current_events")
    buses = days.select(PLATE).distinct()
    moved = add_previous_gap(current.join(buses, PLATE, "left_semi").withColumn(US, F.unix_micros(EVENT_TIME)))
    return current.join(buses, PLATE, "left_anti").select(*events.columns).unionByName(moved.select(*events.columns))


def compare_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every event of either table, with ``change``: added, removed, changed or unchanged."""
    values = [EVENT_TIME, "filas_correctivo_evento", GAP]
    old, new = (t.select(PLATE, DAY, F.struct(*values).alias(name)) for t, name in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed") \
        .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed")
    return old.join(new, [PLATE, DAY], "full").withColumn("now", F.coalesce("new", "old")).select(PLATE, DAY, "now.*", change.alias("change"))


def refresh_event_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the event table up to date with the dump lines, write it to ``path`` and report each event's change."""
    orders = read_table(spark, data_dir, "corrective_orders")
    before = materialize(event_table(orders), "events")
    versions = materialize(latest_versions(dump_lines(spark, data_dir), [c for c in orders.columns if c != ORDER_ID]), "order_versions")
    after = refresh_events(before, orders, versions)
    if path:
        after.write.mode("overwrite").parquet(path)
        after = spark.read.parquet(path)
    else:
        after = materialize(after, "refreshed_events")
    return compare_events(before, after)
