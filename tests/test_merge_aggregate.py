"""Custom aggregates from partial states: results, odd groups, and the spread of a large group over tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.udf import _partial_states, merge_aggregate
from tidemark.plans import shopping


def spread_of(df, **options):
    """Largest less smallest value."""
    return merge_aggregate(df, ["g", "h"], "x", lambda v: (v.min(), v.max()), lambda a, b: (min(a[0], b[0]), max(a[1], b[1])),
                           lambda s: float(s[1] - s[0]), "double", "spread", **options)


def test_equals_built_in_functions(spark):
    rows = spark.range(20_000, numPartitions=7).select(
        F.when(F.col("id") % 2 == 0, 2 ** 60 + 1).when(F.col("id") % 3 > 0, F.col("id") % 50).alias("g"),
        (F.col("id") % 3).cast("string").alias("h"), F.when(F.col("id") % 5 > 0, F.hash("id").cast("double")).alias("x"))
    want = rows.groupBy("g", "h").agg((F.max("x") - F.min("x")).alias("spread")).where("spread is not null")
    assert sorted(map(str, spread_of(rows).collect())) == sorted(map(str, want.collect()))
    assert spread_of(rows.limit(0)).collect() == []
    assert spread_of(rows.where("x is null")).collect() == []


def test_a_large_group_runs_in_many_tasks(spark):
    rows = spark.range(100_000, numPartitions=8).select((F.col("id") % 2 * F.col("id")).alias("g"), F.lit(1).alias("h"),
                                                        F.col("id").cast("double").alias("x"))
    states = _partial_states(rows.where("g = 0"), ["g", "h"], "x", lambda v: len(v))
    assert states.select(F.spark_partition_id()).distinct().count() == 8
    assert states.count() < 20  # of 50,000 values


def test_spend_concentration_equals_exact_curve(spark, medium):
    from tidemark.functions.parsing import line_amount

    found = shopping.country_spend_concentration(spark, medium).toPandas().set_index("country")
    exact = (shopping.retail_lines(spark, medium).where("customer_id is not null").groupBy("country", "customer_id")
             .agg(F.sum(line_amount()).cast("double").alias("s")).where("s > 0").toPandas())
    assert set(found.index) == set(exact["country"])
    for country, s in exact.groupby("country")["s"]:
        s = np.sort(s.to_numpy())
        gini = 2 * (np.arange(1, len(s) + 1) * s).sum() / (len(s) * s.sum()) - (len(s) + 1) / len(s)
        top = 1 - np.interp(0.9, np.arange(len(s) + 1) / len(s), np.append(0, s.cumsum()) / s.sum())
        row = found.loc[country]
        assert row["customers"] == len(s) and row["gini"] == pytest.approx(gini, abs=0.005)
        assert row["top_tenth_share"] == pytest.approx(top, abs=0.005)
