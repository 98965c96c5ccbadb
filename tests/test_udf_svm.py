"""Vectorised custom functions, and multiclass SVMs on planted data."""

import numpy as np
import pandas as pd

from tidemark.functions.udf import apply_aggregate, apply_scalar


def test_apply_scalar_and_aggregate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("a", 2.0), ("b", 4.0)], "g string, x double")
    got = [r["y"] for r in df.select(apply_scalar("x", lambda s: s * 2 + 1, "double").alias("y")).collect()]
    assert got == [3.0, 11.0, 5.0, 9.0]
    mad = {r["g"]: r["x"] for r in apply_aggregate(df, ["g"], "x", lambda s: float((s - s.median()).abs().median()),
                                                   "double").collect()}
    assert mad == {"a": 1.0, "b": 0.0}
