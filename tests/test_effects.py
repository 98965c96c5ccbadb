"""Group effects from group means equal those of a regression with one indicator per group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import linear
from tidemark.operators.effects import group_effects
from tidemark.plans import housing


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_district_effects_equal_indicators(spark, tables, request):
    base = request.getfixturevalue(tables)
    sales = housing.home_sales(spark, base).dropna(subset=["price", "sqft", "district"])
    levels = sorted(r[0] for r in sales.select("district").distinct().collect())
    size = F.col("sqft").cast("double")
    wide = linear.ols(sales, "price", {"sqft": size, "sqft_sq": size * size, **{
        f"district_{d}": (F.col("district") == d).cast("double") for d in levels[1:]}})
    want = {r["term"]: [r["estimate"], r["std_error"], r["statistic"], r["p_value"]] for r in wide.table()}
    got = {r[0]: list(r[1:]) for r in housing.house_price_district_effects(spark, base).collect()}
    assert got.keys() == want.keys()
    for term, values in want.items():
        assert got[term] == pytest.approx(values, rel=1e-6, abs=1e-9), term


def test_thousands_of_groups(spark):
    rng = np.random.default_rng(3)
    # Made up for the test: 3,000 groups whose levels are their numbers, and a slope of 2.
    rows = [(f"{g:04}", float(x), float(g + 2 * x)) for g in range(3000) for x in rng.normal(size=3)]
    found = group_effects(spark.createDataFrame(rows, "g string, x double, y double"), "y", {"x": F.col("x")}, "g")
    got = {r["term"]: r["estimate"] for r in found.collect()}
    assert len(got) == 3001 and got["x"] == pytest.approx(2) and got["intercept"] == pytest.approx(0, abs=1e-6)
    assert all(got[f"g_{g:04}"] == pytest.approx(g) for g in range(1, 3000))


def test_too_few_rows(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("b", 2.0, 5.0)], "g string, x double, y double")
    assert all(r["std_error"] is None and r["p_value"] is None for r in group_effects(rows, "y", {"x": F.col("x")}, "g").collect())
    assert group_effects(rows.limit(0), "y", {"x": F.col("x")}, "g").count() == 0
