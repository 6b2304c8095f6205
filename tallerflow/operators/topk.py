"""Most-frequent-value selection with first-appearance tie breaks.

The kept values of several columns are found in one job: the columns are
unpivoted to (field, value, first position), counted with a map-side partial
aggregate (a hot value costs no more than a cold one), ranked per field and
returned as a scalar subquery - a ``map<field, array<value>>`` evaluated once
and inlined into the main plan.  Nothing is collected by hand and the plan
stays lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kept_values_map(df: DataFrame, spec: dict[str, int], order_col: str,
                    excluded: tuple[str, ...] = ("MISSING",), rows: str | None = None) -> Column:
    """Scalar-subquery column: field -> its k most frequent values.

    ``spec`` maps a column of ``df`` to k.  Values in ``excluded`` and nulls are
    never kept.  Equal counts are ordered by the smallest ``order_col`` among
    the value's rows (its first appearance), then by the value.  ``rows`` names
    a column that tells how many rows each row of ``df`` stands for.
    """
    weight = F.lit(1) if rows is None else F.col(rows)
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                      for c in spec])
    long = (df.select(F.col(order_col).alias("pos"), weight.alias("weight"), F.explode(pairs).alias("kv"))
              .select("kv.field", "kv.value", "pos", "weight")
              .filter(F.col("value").isNotNull() & ~F.col("value").isin(*excluded)))
    counts = long.groupBy("field", "value").agg(F.sum("weight").alias("n"),
                                                F.min("pos").alias("first"))
    k_of_field = F.element_at(F.create_map(*[x for c, k in spec.items()
                                             for x in (F.lit(c), F.lit(k))]), F.col("field"))
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("n"), F.asc("first"), F.asc("value")))
    kept = (counts.withColumn("rank", rank).filter((F.col("rank") <= max(spec.values())) & (F.col("rank") <= k_of_field))
            .groupBy("field").agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("ranked"))
            .select("field", F.transform("ranked", lambda r: r["value"]).alias("values")))
    return kept.agg(F.map_from_entries(F.collect_list(F.struct("field", "values")))).scalar()


def group_rare(norm: Column, kept: Column, keep_always: tuple[str, ...] = ("MISSING",)) -> Column:
    """Keep a normalised value if it is in ``kept`` (or always-kept), else OTHER."""
    kept = F.coalesce(kept, F.array().cast("array<string>"))
    return (F.when(norm.isin(*keep_always), norm)
            .when(F.array_contains(kept, norm), norm)
            .otherwise(F.lit("OTHER")))


def ranked_values(df: DataFrame, value_col: str, order_col: str, k: int,
                  excluded: tuple[str, ...] = ("MISSING", "OTHER")) -> Column:
    """Scalar-subquery column: the k most frequent values of one column, in rank order."""
    return kept_values_map(df, {value_col: k}, order_col, excluded)[value_col]
