"""Helpers shared by the jobs: small summary tables built from driver-side statistics."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _plain(v, dtype):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(dtype, T.DoubleType):
        v = float(v)
        return v
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(v)
    return v


def small_table(spark: SparkSession, rows: list[dict], fields: list[tuple[str, T.DataType]]) -> DataFrame:
    """A DataFrame of a few summary rows (one per term, test or threshold) with a fixed schema."""
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    data = [tuple(_plain(r.get(n), t) for n, t in fields) for r in rows]
    return spark.createDataFrame(data, schema)


def nan_to_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v
