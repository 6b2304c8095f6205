"""Statistics helpers and evaluation on small hand-built inputs."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F
from tallerflow.operators import stats
from tallerflow.plans.reports import _duplicates


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    got = stats.exact_quantiles(df, "x", [0.1, 0.25, 0.9])
    assert got == pytest.approx({0.1: 1.3, 0.25: 1.75, 0.9: 7.9})


def test_exact_quantiles_refinement_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.exponential(5, 1500), np.full(600, 2.5), [-7.0, 1e6]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = stats.exact_quantiles(df, "x", probs)
    want = np.quantile(values, probs)
    assert [got[p] for p in probs] == pytest.approx(list(want), rel=1e-12)


def test_exact_quantiles_of_many_equal_values(spark):
    df = spark.range(60_002).select(F.when(F.col("id") == 0, 1.0).when(F.col("id") == 1, 12.0).otherwise(8.0).alias("x"))
    assert stats.exact_quantiles(df, "x", [0.0, 0.5, 1.0]) == {0.0: 1.0, 0.5: 8.0, 1.0: 12.0}


def test_histogram_values_lie_within_their_edges(spark):
    df = spark.createDataFrame([(1.0,), (34.0,), (45.0,)], "x double")
    rows = [r for r in stats.equal_width_histogram(df, "m", "x", 40).collect() if r["count"]]
    assert sorted((r["lower"] <= v < r["upper"] or v == 45) for r, v in zip(sorted(rows, key=lambda r: r["bin"]), (1, 34, 45))) == [True] * 3


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    rows = stats.equal_width_histogram(df, "m", "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 2]
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = stats.equal_width_histogram(same, "m", "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0]


def test_duplicates_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (1,)], "k int")
    assert _duplicates(df, ["k"], "d").first()["value"] == 2
