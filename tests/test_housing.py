"""Home price models against NumPy least squares on the same rows, and known laws."""

import numpy as np
import pytest

from tidemark.plans import housing


@pytest.fixture(scope="module")
def sales(spark, medium):
    pdf = housing.home_sales(spark, medium).toPandas()
    return pdf.dropna(subset=["price", "sqft", "lot_size", "bedrooms"]).sort_values("sale_id")


def _lstsq(pdf, cols):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])
    y = pdf["price"].to_numpy(float)
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x, y, b


def test_ols_matches_numpy(spark, medium, sales):
    x, y, b = _lstsq(sales, housing.REGRESSORS)
    got = {r["term"]: r for r in housing.house_price_ols(spark, medium).collect()}
    e = y - x @ b
    s2 = e @ e / (len(y) - 4)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    for i, t in enumerate(["intercept"] + housing.REGRESSORS):
        assert np.isclose(got[t]["estimate"], b[i], rtol=1e-7)
        assert np.isclose(got[t]["std_error"], se[i], rtol=1e-6)
    rob = {r["term"]: r for r in housing.house_price_robust_errors(spark, medium).collect()}
    xtx = np.linalg.inv(x.T @ x)
    hc1 = len(y) / (len(y) - 4) * xtx @ (x.T * e * e) @ x @ xtx
    for i, t in enumerate(["intercept"] + housing.REGRESSORS):
        assert np.isclose(rob[t]["robust_se"], np.sqrt(hc1[i, i]), rtol=1e-6)


def test_fit_statistics_f_and_anova(spark, medium, sales):
    st = housing.house_price_fit_statistics(spark, medium).first()
    x, y, b = _lstsq(sales, housing.REGRESSORS)
    ssr = float(((y - x @ b) ** 2).sum())
    assert np.isclose(st["ssr"], ssr, rtol=1e-8) and st["n"] == len(y)
    assert 0 <= st["f_p_value"] <= 1
    ft = housing.house_price_f_test(spark, medium).first()
    xr, _, br = _lstsq(sales, ["sqft"])
    assert np.isclose(ft["ssr_restricted"], float(((y - xr @ br) ** 2).sum()), rtol=1e-8)
    an = {r["term"]: r for r in housing.house_price_anova_table(spark, medium).collect()}
    assert np.isclose(an["residual"]["sum_sq"], ssr, rtol=1e-8)


def test_diagnostics_and_intervals(spark, medium, sales):
    x, y, b = _lstsq(sales, housing.REGRESSORS)
    e = y - x @ b
    d = housing.house_price_residual_diagnostics(spark, medium).first()
    assert np.isclose(d["durbin_watson"], np.sum(np.diff(e) ** 2) / np.sum(e * e), rtol=1e-7)
    m2 = np.mean((e - e.mean()) ** 2)
    assert np.isclose(d["skew"], np.mean((e - e.mean()) ** 3) / m2 ** 1.5, rtol=1e-6)
    pi = housing.house_price_prediction_intervals(spark, medium)
    rows = pi.collect()
    assert len(rows) == len(y)
    assert all(r["obs_low"] <= r["mean_low"] <= r["fitted"] <= r["mean_high"] <= r["obs_high"] for r in rows)


def test_describe_and_penalized(spark, medium):
    pdf = housing.home_sales(spark, medium).toPandas()
    got = {r["column_name"]: r for r in housing.home_sales_describe(spark, medium).collect()}
    for c in ["price", "sqft", "lot_size", "bedrooms"]:
        v = pdf[c].dropna().to_numpy(float)
        assert got[c]["count"] == len(v)
        assert np.isclose(got[c]["q25"], np.percentile(v, 25)) and np.isclose(got[c]["q75"], np.percentile(v, 75))
        assert np.isclose(got[c]["sd"], v.std(ddof=1))
    pen = housing.house_price_penalized(spark, medium).collect()
    assert len(pen) == 2 * 5 * 4


def test_tree_svr_and_holdout(spark, medium):
    t = housing.house_price_tree(spark, medium).first()
    assert 1 <= t["leaves"] <= 8 and t["test_rmse"] > 0
    e = housing.house_price_test_errors(spark, medium).first()
    assert e["test_rows"] > 0 and np.isclose(e["rmse"] ** 2, e["mse"])
    s = housing.house_price_svr(spark, medium).collect()
    assert len(s) == 4 and all(r["objective"] > 0 for r in s)


def test_svr_objective_near_minimum(spark, medium, sales):
    x = sales[housing.REGRESSORS].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0)
    y = sales["price"].to_numpy(float)
    a = np.column_stack([np.ones(len(y)), z])
    theta = np.r_[np.median(y), np.zeros(3)]
    for _ in range(3000):
        w = 1.0 / np.maximum(np.abs(y - a @ theta), 1e-9)
        m = (a.T * w) @ a
        m[1:, 1:] += np.eye(3)
        theta = np.linalg.solve(m, (a.T * w) @ y)
    best = 0.5 * theta[1:] @ theta[1:] + np.abs(y - a @ theta).sum()
    got = housing.house_price_svr(spark, medium).first()["objective"]
    assert got <= best * (1 + 1e-3)
