"""Campaign models, k-means and running totals against NumPy brute force on the same rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators.ordering import running_totals
from tidemark.plans import campaign


@pytest.fixture(scope="module")
def targets(spark, medium):
    return campaign.campaign_targets(spark, medium).toPandas().sort_values("customer_id")


def _design(pdf):
    email = (pdf["arm"] != "ctrl").astype(float)
    x = np.column_stack([np.ones(len(pdf)), email, pdf["past_purchase"], pdf["days_since_last"], pdf["visits"]])
    return x.astype(float), (pdf["purchase"] > 0).astype(float).to_numpy()


def _newton(x, y, link):
    from math import erfc, sqrt
    cdf = np.vectorize(lambda z: 0.5 * erfc(-z / sqrt(2.0)))
    b = np.zeros(x.shape[1])
    for _ in range(100):
        eta = x @ b
        if link == "logit":
            p = 1 / (1 + np.exp(-eta))
            g, h = x.T @ (y - p), -(x.T * (p * (1 - p))) @ x
        else:
            q = 2 * y - 1
            lam = q * np.exp(-0.5 * (q * eta) ** 2) / math.sqrt(2 * math.pi) / cdf(q * eta)
            g, h = x.T @ lam, -(x.T * (lam * (lam + eta))) @ x
        step = np.linalg.solve(h, g)
        b = b - step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, np.linalg.inv(-h)


def test_logit_probit_match_newton(spark, medium, targets):
    x, y = _design(targets)
    got = {(r["link"], r["term"]): r for r in campaign.purchase_logit_probit(spark, medium).collect()}
    names = ["intercept", "email", "past_purchase", "days_since_last", "visits"]
    for link in ("logit", "probit"):
        b, cov = _newton(x, y, link)
        for i, t in enumerate(names):
            assert np.isclose(got[(link, t)]["estimate"], b[i], rtol=1e-6, atol=1e-9)
            assert np.isclose(got[(link, t)]["std_error"], math.sqrt(cov[i, i]), rtol=1e-5)


def test_marginal_effects_match_finite_differences(spark, medium, targets):
    x, y = _design(targets)
    b, _ = _newton(x, y, "logit")
    got = {r["term"]: r["ame"] for r in campaign.purchase_marginal_effects(spark, medium).collect()}
    p = 1 / (1 + np.exp(-(x @ b)))
    for j, t in enumerate(["email", "past_purchase", "days_since_last", "visits"], start=1):
        assert np.isclose(got[t], np.mean(p * (1 - p)) * b[j], rtol=1e-6)


def test_pca_report_matches_eigen_decomposition(spark, medium, targets):
    cols = campaign.PCA_MEASURES
    z = targets.dropna(subset=cols)[cols].to_numpy(float)
    vals = np.sort(np.linalg.eigvalsh(np.corrcoef(z, rowvar=False)))[::-1]
    got = campaign.customer_pca_report(spark, medium).toPandas()
    ev = got.groupby("component")["eigenvalue"].first().sort_index().to_numpy()
    assert np.allclose(ev, vals, rtol=1e-8)
    assert np.isclose(got.groupby("component")["explained_share"].first().sum(), 1.0)


def test_treatment_effect_equals_mean_differences(spark, medium, targets):
    got = {(r["model"], r["term"]): r["estimate"] for r in campaign.campaign_treatment_effect(spark, medium).collect()}
    m = targets.groupby("arm")["purchase"].mean()
    assert np.isclose(got[("by_arm", "email_a")], m["email_a"] - m["ctrl"])
    assert np.isclose(got[("by_arm", "email_b")], m["email_b"] - m["ctrl"])


def test_running_totals_match_cumsum(spark):
    rows = [(i, float(i % 7), (i * 37) % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v double, g long")
    got = running_totals(df, ["k"], ["v"], total=2000, buckets=7).toPandas().sort_values("k")
    assert np.allclose(got["v_cum"].to_numpy(), np.cumsum([r[1] for r in rows]))
    per = running_totals(df, [("k", False)], ["v"], partition_by=["g"], buckets=5).toPandas()
    for g, part in per.groupby("g"):
        part = part.sort_values("k", ascending=False)
        assert np.allclose(part["v_cum"].to_numpy(), np.cumsum(part["v"].to_numpy()))


def test_batched_penalized_logistic_reaches_optimum(spark, medium, targets):
    from tidemark.operators import glm
    x, y = _design(targets)
    x = (x - np.r_[0, x[:, 1:].mean(0)]) / np.r_[1, x[:, 1:].std(0)]
    fold = (targets["customer_id"].to_numpy() % 3).astype(int)
    pdf = {"__y": y, "__fold": fold, **{f"__x{i}": x[:, i + 1] for i in range(x.shape[1] - 1)}}
    import pandas as pd
    data = spark.createDataFrame(pd.DataFrame(pdf))
    models = [glm.PenalizedModel("l2", 0.5, None), glm.PenalizedModel("l1", 0.05, 1), glm.PenalizedModel("l1", 5.0, None)]
    betas = glm.fit_penalized_many(data, x.shape[1], models, max_iter=100, rel_tol=1e-14)

    def objective(b, m):
        use = fold != (m.holdout if m.holdout is not None else -1)
        eta = x[use] @ b
        ll = (y[use] * eta - np.logaddexp(0, eta)).sum()
        return (0.5 * b[1:] @ b[1:] if m.penalty == "l2" else np.abs(b[1:]).sum()) - m.c * ll

    rng = np.random.default_rng(0)
    for b, m in zip(betas, models):
        best = objective(b, m)
        for _ in range(50):
            assert objective(b + rng.normal(scale=1e-3, size=b.size), m) >= best - 1e-9
