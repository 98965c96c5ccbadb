"""Distributed positions, tiles and quantiles agree with single-task windows and NumPy."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import exact_quantiles, quantile_bucket, row_index


def _data(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "a", "a", "b", "c", None])
        v = None if rnd.random() < 0.05 else rnd.choice([1.0, 2.0, 2.0, 3.5, rnd.random() * 10])
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_row_index_matches_row_number_with_many_buckets(spark):
    df = _data(spark)
    got = row_index(df, [("v", False), "id"], name="pos", buckets=9)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("v").desc_nulls_last(), "id")) - 1)
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


def test_partitioned_row_index_with_skewed_and_null_groups(spark):
    df = _data(spark)
    got = row_index(df, ["v", "id"], partition_by=["g"], name="pos", size_col="size", buckets=6)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = df.withColumn("pos", F.row_number().over(w) - 1).withColumn("size", F.count("*").over(Window.partitionBy("g")))
    assert sorted(got.select("id", "pos", "size").collect()) == sorted(want.select("id", "pos", "size").collect())


def test_quantile_bucket_equals_ntile(spark):
    for n in [1, 4, 5, 7, 39, 500]:
        df = spark.range(n).withColumn("v", (F.col("id") * 7919) % 13)
        got = quantile_bucket(df, 5, [("v", False), "id"], "tile", buckets=4)
        want = df.withColumn("tile", F.ntile(5).over(Window.orderBy(F.col("v").desc(), "id")))
        assert sorted(got.select("id", "tile").collect()) == sorted(want.select("id", "tile").collect())


def test_exact_quantiles_match_numpy(spark):
    df = _data(spark)
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], by=["g"]).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g", dropna=False):
        vals = part["v"].dropna().to_numpy()
        key = None if not isinstance(g, str) else g
        row = got[key]
        assert row["n"] == len(vals)
        assert np.isclose(row["q25"], np.percentile(vals, 25))
        assert np.isclose(row["q50"], np.percentile(vals, 50))
        assert np.isclose(row["q75"], np.percentile(vals, 75))
        assert row["min"] == vals.min() and row["max"] == vals.max()
