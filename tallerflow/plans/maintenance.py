"""Workshop time per bus, and what preventive maintenance changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.columns import EVENT_TIME, KIND, ORDER_ID, PLATE, PREVENTIVE
from tallerflow.functions.numeric import MICROS_PER_DAY, MICROS_PER_HOUR, is_finite, micros, seconds_to_timestamp, utc_date
from tallerflow.operators.events import DAY, US, corrective_rows
from tallerflow.operators.orders import executed_only
from tallerflow.plans.common import base_orders, order_union


def _day_micros(day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * MICROS_PER_DAY


def fleet_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bus and UTC month: hours in which at least one executed order held the bus, and how many orders did.

    An order holds its bus from its opening to its closing.  Orders are cut at month borders; within a month,
    each adds only the time after the latest end so far, so time that several orders cover counts once.
    """
    opened, closed = (micros(seconds_to_timestamp(c)) for c in ("ot_apertura_timestamp", "ot_cierre_timestamp"))
    held = executed_only(order_union(spark, data_dir)).select(PLATE, ORDER_ID, opened.alias("start"), closed.alias("stop")) \
        .where(F.col(PLATE).isNotNull() & (F.col("start") >= 0) & (F.col("start") < F.col("stop")))
    first, last = (F.trunc(utc_date(F.timestamp_micros(c)), "month") for c in ("start", F.col("stop") - 1))
    months = held.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    begin, end = _day_micros(F.col("month")), _day_micros(F.add_months("month", 1))
    parts = months.withColumns({"start": F.greatest("start", begin), "stop": F.least("stop", end), "length": end - begin})
    earlier = Window.partitionBy(PLATE, "month").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.max("stop").over(earlier))
    added = parts.withColumn("added", F.greatest(F.col("stop") - covered, F.lit(0)))
    down = added.groupBy(PLATE, "month").agg(F.sum("added").alias("down"), F.count_distinct(ORDER_ID).alias("orders"), F.first("length").alias("length"))
    return down.select(PLATE, "month", (F.col("down") / MICROS_PER_HOUR).alias("hours_down"), "orders",
                       (F.col("down") / F.col("length")).alias("down_share"))


def preventive_visit_effect(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Failures of a bus in the ``days`` before and after its preventive visits, per vehicle family and plan stage.

    Rows of one bus, day and plan are one visit.  Only visits whose two periods lie within the recorded events
    count.  Visits and failures go through one ordered pass per bus, so none are joined with each other.
    """
    plan = ["pauta_modelo_grouped", "pauta_programa_grouped"]
    rows = base_orders(spark, data_dir).where((F.col(KIND) == PREVENTIVE) & F.col(PLATE).isNotNull() & F.col(EVENT_TIME).isNotNull())
    visits = rows.groupBy(PLATE, utc_date(EVENT_TIME).alias(DAY), *plan).agg(F.min(micros(EVENT_TIME)).alias(US))
    failures = corrective_rows(executed_only(order_union(spark, data_dir))).groupBy(PLATE, DAY).agg(F.min(US).alias(US))
    first, last = (failures.agg(edge(US)).scalar() for edge in (F.min, F.max))
    span = days * MICROS_PER_DAY
    visits = visits.where((F.col(US) - span >= first) & (F.col(US) + span <= last)).select(PLATE, US, *plan, F.lit(0).alias("failure"))
    both = visits.unionByName(failures.select(PLATE, US, F.lit(1).alias("failure")), allowMissingColumns=True)
    bus = Window.partitionBy(PLATE).orderBy(US)
    counted = both.withColumns({"before": F.coalesce(F.sum("failure").over(bus.rangeBetween(-span, -1)), F.lit(0)),
                                "after": F.coalesce(F.sum("failure").over(bus.rangeBetween(1, span)), F.lit(0))})
    out = counted.where("failure = 0").groupBy(*plan).agg(
        F.count("*").alias("visits"), F.sum("before").alias("failures_before"), F.sum("after").alias("failures_after"))
    return out.withColumn("relative_change", F.try_divide(F.col("failures_after") - F.col("failures_before"), F.col("failures_before")))


def next_preventive_due(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Kilometres and days until each bus's next preventive maintenance.

    The last preventive order tells when the next is due; the pace is the least-squares slope of the odometer
    readings of the ``days`` up to the latest.  Buses without a preventive order that names an interval are left out.
    """
    km, every = F.col("km_ejecucion"), F.col("frecuencia")
    readings = executed_only(order_union(spark, data_dir)) \
        .where(F.col(PLATE).isNotNull() & F.col(EVENT_TIME).isNotNull() & is_finite(km) & (km > 0)) \
        .select(PLATE, KIND, micros(EVENT_TIME).alias(US), km.alias("km"), every.alias("every"))
    service = F.when((F.col(KIND) == PREVENTIVE) & is_finite("every") & (F.col("every") > 0), F.struct(US, "km", "every"))
    buses = readings.groupBy(PLATE).agg(F.max(service).alias("service"), F.max(F.struct(US, "km")).alias("latest")) \
        .where(F.col("service").isNotNull())
    # Counted from the latest reading, so that the sums stay small and exact.
    age = (F.col(US) - F.col("latest")[US]) / MICROS_PER_DAY
    recent = readings.select(PLATE, US, "km").distinct().join(buses, PLATE).where(age >= -days)
    pace = recent.groupBy(PLATE).agg(F.regr_slope(F.col("km") - F.col("latest.km"), age).alias("km_per_day"))
    due = F.col("service.km") + F.col("service.every")
    out = buses.join(pace, PLATE).select(PLATE, F.timestamp_micros(F.col("service")[US]).alias("last_service"), due.alias("due_km"),
                                         F.col("latest.km").alias("current_km"), (due - F.col("latest.km")).alias("km_left"), "km_per_day")
    left = F.when(F.col("km_per_day") > 0, F.col("km_left") / F.col("km_per_day"))
    return out.select(PLATE, "last_service", "due_km", "current_km", "km_left", (F.col("km_left") <= 0).alias("overdue"), "km_per_day",
                      left.alias("days_left"))
