"""Distribution statistics that stay distributed.

``exact_quantiles`` finds order statistics by histogram refinement: each pass
counts values per equal-width bucket of the current search range (a small
aggregate) and narrows the range to the values of the bucket holding the wanted
rank, until they are all equal.
Only bucket totals reach the Spark driver, never the values themselves, so one task
never has to hold the whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _values_at_ranks(vals: DataFrame, ranks: set[int], lo: float, hi: float) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the ascending order, all narrowed down together.

    A range is (smallest value, largest value, values below it).  The next one takes its ends from
    the values of the chosen bucket, so a value never falls outside the range it was counted in.
    """
    ranges = dict.fromkeys(ranks, (lo, hi, 0))
    while open_ranges := sorted({r for r in ranges.values() if r[0] < r[1]}):
        v = F.col("v")
        which = F.lit(None).cast("int")
        bucket = F.lit(None).cast("int")
        for i, (low, high, _) in enumerate(open_ranges):
            inside = v.between(low, high)
            place = F.floor((v - low) / (high - low) * BUCKETS).cast("int")
            which, bucket = F.when(inside, i).otherwise(which), F.when(inside, place).otherwise(bucket)
        totals = (vals.select("v", which.alias("i"), bucket.alias("b")).filter(F.col("i").isNotNull())
                      .groupBy("i", "b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                      .orderBy("i", "b").collect())
        for rank, current in ranges.items():
            if current not in open_ranges:
                continue
            seen = current[2]
            for row in totals:
                if row["i"] == open_ranges.index(current):
                    if seen + row["n"] > rank:
                        ranges[rank] = (row["lo"], row["hi"], seen)
                        break
                    seen += row["n"]
    return {rank: low for rank, (low, _, _) in ranges.items()}


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> dict[float, float | None]:
    """Linear-interpolation quantiles (position q(n-1)) of the finite values."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.abs("v") < float("inf"))
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if not n:
        return {p: None for p in probs}
    places = {p: divmod(p * (n - 1), 1) for p in probs}
    ranks = {min(int(k) + up, n - 1) for k, _ in places.values() for up in (0, 1)}
    at = _values_at_ranks(vals, ranks, stats["lo"], stats["hi"])
    return {p: at[int(k)] + (at[min(int(k) + 1, n - 1)] - at[int(k)]) * part for p, (k, part) in places.items()}


def equal_width_histogram(values: DataFrame, measure: str, col: str, bins: int) -> DataFrame:
    """(measure, bin, lower, upper, count) for ``bins`` equal-width bins, empty bins
    included; the last bin also holds the maximum; all values in bin 1 when
    minimum equals maximum."""
    v = values.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    bounds = v.agg(F.min("x").alias("a"), F.max("x").alias("b"))
    width = (F.col("b") - F.col("a")) / bins
    grid = (bounds.filter(F.col("a").isNotNull())
                  .select("a", "b", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
                  .select(F.lit(measure).alias("measure"), "bin",
                          (F.col("a") + (F.col("bin") - 1) * width).alias("lower"),
                          F.when(F.col("bin") == bins, F.col("b"))
                           .otherwise(F.col("a") + F.col("bin") * width).alias("upper")))
    binned = v.withColumn("_a", bounds.select("a").scalar()).withColumn("_b", bounds.select("b").scalar())
    a, b = F.col("_a"), F.col("_b")
    # Division can land one bin off at an edge, so the published edges decide.
    step = (b - a) / bins
    near = F.least(F.floor((F.col("x") - a) / step) + 1, F.lit(bins))
    binned = binned.withColumn("_near", F.when(a == b, F.lit(1)).otherwise(near).cast("int"))
    near = F.col("_near")
    binned = binned.withColumn("bin", F.when((near > 1) & (F.col("x") < a + (near - 1) * step), near - 1)
                               .when((near < bins) & (F.col("x") >= a + near * step) & (a < b), near + 1)
                               .otherwise(near))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, "bin", "left")
                .select("measure", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count")))
