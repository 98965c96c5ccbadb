"""Least squares with one effect per group, for any number of groups.

An indicator column per group would make the normal equations as wide as there are groups. Instead every row is compared with
the means of its own group, which leaves the same coefficients for the other terms; the group effects then follow from
the means. One aggregate per group holds all that is needed, and the effects stay in Spark.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import tails
from tidemark.session import cut_lineage

SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"


def group_effects(df: DataFrame, y: str, terms: dict[str, Column], group: str) -> DataFrame:
    """Fit ``y`` on an intercept, ``terms`` and an effect of each ``group`` against the first group in order.

    Returns a row per term: ``intercept``, the names of ``terms`` and ``<group>_<value>``, with classical errors and two-sided
    t tests. Rows with a null anywhere are left out. With no degrees of freedom left, errors and tests are null; without
    rows the result is empty.
    """
    names, p = list(terms), len(terms)
    data = df.select(F.col(group).alias("group"), F.col(y).cast("double").alias("v0"),
                     *[c.cast("double").alias(f"v{i}") for i, c in enumerate(terms.values(), 1)]).dropna()
    pairs = [(i, j) for i in range(p + 1) for j in range(i, p + 1)]
    groups = cut_lineage(data.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f"v{i}").alias(f"m{i}") for i in range(p + 1)],
        *[F.covar_pop(f"v{i}", f"v{j}").alias(f"c{i}_{j}") for i, j in pairs]))
    total = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.min_by(F.struct("*"), "group").alias("first"),
                       *[F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}") for i, j in pairs]).first()
    if not total["groups"]:
        return df.sparkSession.createDataFrame([], SCHEMA)
    within = np.zeros((p + 1, p + 1))
    for i, j in pairs:
        within[i, j] = within[j, i] = total[f"c{i}_{j}"]
    scale = np.sqrt(np.diag(within)[1:])
    scale[scale == 0] = 1
    inverse = np.linalg.pinv(within[1:, 1:] / np.outer(scale, scale), hermitian=True) / np.outer(scale, scale)
    slopes = inverse @ within[1:, 0]
    free = total["n"] - total["groups"] - p
    variance = max(within[0, 0] - slopes @ within[1:, 0], 0) / free if free > 0 else math.nan

    first = total["first"]
    start = np.array([first[f"m{i}"] for i in range(1, p + 1)])
    level = first["m0"] - start @ slopes
    rows = [("intercept", level, variance * (1 / first["n"] + start @ inverse @ start))]
    rows += [(name, slopes[i], variance * inverse[i, i]) for i, name in enumerate(names)]
    fixed = df.sparkSession.createDataFrame([(name, float(b), float(v)) for name, b, v in rows],
                                            "term string, estimate double, variance double")
    means = [F.col(f"m{i}") for i in range(1, p + 1)]
    apart = [m - F.lit(float(s)) for m, s in zip(means, start)]
    spread = reduce(add, [apart[i] * apart[j] * F.lit(float(inverse[i, j])) for i in range(p) for j in range(p)], F.lit(0.0))
    effect = reduce(add, [m * F.lit(-float(b)) for m, b in zip(means, slopes)], F.col("m0") - F.lit(float(level)))
    effects = groups.where(F.col("group") != first["group"]).select(
        F.concat(F.lit(f"{group}_"), F.col("group").cast("string")).alias("term"), effect.alias("estimate"),
        (F.lit(float(variance)) * (1 / F.col("n") + 1 / F.lit(first["n"]) + spread)).alias("variance"))

    def two_sided(t: pd.Series) -> pd.Series:
        return t.map(lambda v: tails.t_two_sided(v, free), na_action="ignore").astype(float)

    error = F.when(F.col("variance") > 0, F.when(~F.isnan("variance"), F.sqrt("variance")))
    tested = fixed.union(effects).select("term", "estimate", error.alias("std_error")).withColumn(
        "t_value", F.col("estimate") / F.col("std_error"))
    chance = F.pandas_udf(two_sided, "double")("t_value")
    return tested.withColumn("p_value", F.when(F.col("t_value").isNotNull(), chance))
