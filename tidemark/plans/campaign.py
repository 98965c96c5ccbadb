"""Randomised e-mail campaign jobs over ``campaign_targets``: experiment analysis and scoring checks.

Arm summaries, treatment effects by regression, conditional effects, cross-tabs,
goodness of fit and post-stratification against population shares, reproducible samples
and splits, threshold and ROC evaluation of simple buyer scores, linear-probability,
logit and probit models of buying, and principal components of customer measures.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import tails
from tidemark.operators import evaluation, glm, kmeans, linear
from tidemark.operators.forest import grow_forest
from tidemark.operators.splits import hashed_sample, split_label
from tidemark.plans.common import small_table
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

_D = T.DoubleType()
_S = T.StringType()

# Known population shares of the campaign regions (census figures the sample is compared with).
POPULATION_SHARES = {"north": 0.30, "south": 0.30, "east": 0.20, "west": 0.20}
BUYER_THRESHOLDS = [0, 50, 100, 200, 500, 1000]
SPLIT_THRESHOLDS = [30, 60, 120, 365]
PCA_MEASURES = ["past_purchase", "days_since_last", "visits", "age", "income"]


def campaign_targets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "campaign_targets")


def bought() -> Column:
    return F.col("purchase") > 0


def email() -> Column:
    return (F.col("arm") != F.lit("ctrl")).cast("double")


# ---------------------------------------------------------------- experiment summaries

def campaign_arm_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean, sample sd and standard error of purchase, open and click per arm."""
    df = campaign_targets(spark, base)
    out = df.groupBy("arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("purchase").alias("purchase_mean"), F.stddev_samp("purchase").alias("purchase_sd"),
        F.avg(F.col("opened").cast("double")).alias("open_rate"), F.stddev_samp("opened").alias("open_sd"),
        F.avg(F.col("clicked").cast("double")).alias("click_rate"), F.stddev_samp("clicked").alias("click_sd"))
    return out.select("arm", "n", "purchase_mean", "purchase_sd",
                      (F.col("purchase_sd") / F.sqrt("n")).alias("purchase_se"),
                      "open_rate", "open_sd", "click_rate", "click_sd")


def _coef_rows(fit: linear.LinearFit, model: str | None = None) -> list[dict]:
    rows = fit.table(dist="t")
    for r in rows:
        r["t_value"] = r["statistic"]
        if model is not None:
            r["model"] = model
    return rows


def campaign_treatment_effect(spark: SparkSession, base: str) -> DataFrame:
    """Purchase on arm indicators (control baseline) and on a pooled e-mail indicator, classical errors."""
    df = campaign_targets(spark, base)
    by_arm = linear.ols(df, "purchase", {"email_a": (F.col("arm") == "email_a").cast("double"),
                                         "email_b": (F.col("arm") == "email_b").cast("double")})
    pooled = linear.ols(df, "purchase", {"email": email()})
    rows = _coef_rows(by_arm, "by_arm") + _coef_rows(pooled, "pooled")
    return small_table(spark, rows, [("model", _S), ("term", _S), ("estimate", _D), ("std_error", _D),
                                     ("t_value", _D), ("p_value", _D), ("ci_low", _D), ("ci_high", _D)])


def campaign_conditional_effect(spark: SparkSession, base: str, recent_days: int = 60) -> DataFrame:
    """Purchase on e-mail, recent buyer and their interaction, plus the e-mail effect within each segment."""
    df = campaign_targets(spark, base)
    recent = (F.col("days_since_last") < recent_days).cast("double")
    fit = linear.ols(df, "purchase", {"email": email(), "recent": recent, "email_recent": email() * recent})
    rows = _coef_rows(fit)
    cov = fit.cov()
    b = fit.coef
    for term, weights in [("effect_recent", [0, 1, 0, 1]), ("effect_other", [0, 1, 0, 0])]:
        w = np.array(weights, dtype=float)
        est = float(w @ b)
        se = math.sqrt(w @ cov @ w)
        t = est / se if se > 0 else float("nan")
        rows.append(dict(term=term, estimate=est, std_error=se, t_value=t, p_value=tails.t_two_sided(t, fit.df_resid)))
    return small_table(spark, rows, [("term", _S), ("estimate", _D), ("std_error", _D), ("t_value", _D),
                                     ("p_value", _D)])


def arm_region_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Counts, row and column shares and mean purchase per (arm, region) cell."""
    df = campaign_targets(spark, base).filter(F.col("region").isNotNull())
    cells = df.groupBy("arm", "region").agg(F.count(F.lit(1)).alias("count"),
                                           F.avg("purchase").alias("mean_purchase"))
    arm_tot = cells.groupBy("arm").agg(F.sum("count").alias("__arm"))
    reg_tot = cells.groupBy("region").agg(F.sum("count").alias("__reg"))
    return cells.join(arm_tot, "arm").join(reg_tot, "region").select(
        "arm", "region", "count", (F.col("count") / F.col("__arm")).alias("row_share"),
        (F.col("count") / F.col("__reg")).alias("column_share"), "mean_purchase")


def _region_counts(spark: SparkSession, base: str, shares: dict[str, float]) -> DataFrame:
    df = campaign_targets(spark, base)
    return df.filter(F.col("region").isin(list(shares)))


def region_goodness_of_fit(spark: SparkSession, base: str, shares: dict[str, float] | None = None) -> DataFrame:
    """Pearson chi-square of observed region counts against expected population shares."""
    shares = shares or POPULATION_SHARES
    counts = {r["region"]: r["c"] for r in
              _region_counts(spark, base, shares).groupBy("region").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    rows = []
    for region, share in shares.items():
        obs = counts.get(region, 0)
        exp = share * n
        rows.append(dict(region=region, observed=obs, expected=exp,
                         contribution=(obs - exp) ** 2 / exp if exp else None))
    chi2 = sum(r["contribution"] or 0.0 for r in rows)
    dof = len(shares) - 1
    p = tails.chi2_upper(chi2, dof)
    for r in rows:
        r.update(chi2=chi2, df=dof, p_value=p)
    return small_table(spark, rows, [("region", _S), ("observed", T.LongType()), ("expected", _D),
                                     ("contribution", _D), ("chi2", _D), ("df", T.IntegerType()), ("p_value", _D)])


def region_poststratified_mean(spark: SparkSession, base: str, shares: dict[str, float] | None = None) -> DataFrame:
    """Post-stratification weights (population share over sample share) and the reweighted mean purchase."""
    shares = shares or POPULATION_SHARES
    kept = _region_counts(spark, base, shares)
    per = {r["region"]: r for r in kept.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.sum("purchase").alias("s"), F.avg("purchase").alias("m")).collect()}
    total = sum(r["n"] for r in per.values())
    rows, wsum, wy = [], 0.0, 0.0
    for region, share in shares.items():
        r = per.get(region)
        n = r["n"] if r else 0
        sample_share = n / total if total else None
        weight = share / sample_share if sample_share else None
        if weight is not None:
            wsum += weight * n
            wy += weight * r["s"]
        rows.append(dict(region=region, n=n, sample_share=sample_share, population_share=share, weight=weight,
                         mean_purchase=r["m"] if r else None))
    raw = sum(r["s"] for r in per.values()) / total if total else None
    for r in rows:
        r.update(weighted_mean=wy / wsum if wsum else None, raw_mean=raw)
    return small_table(spark, rows, [("region", _S), ("n", T.LongType()), ("sample_share", _D),
                                     ("population_share", _D), ("weight", _D), ("mean_purchase", _D),
                                     ("weighted_mean", _D), ("raw_mean", _D)])


def campaign_sample(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """The n customers with the smallest md5('seed:customer_id'): the same sample on every rerun."""
    df = campaign_targets(spark, base).select("customer_id", "arm", "purchase")
    return hashed_sample(df, "customer_id", n, seed)


def campaign_split(spark: SparkSession, base: str) -> DataFrame:
    """60/20/20 train, validation and test labels from a hash of the customer id."""
    df = campaign_targets(spark, base)
    return df.select("customer_id", split_label(F.col("customer_id")).alias("split"))


# ---------------------------------------------------------------- scoring checks

def buyer_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points and AUC of past spend as a score for buying after the campaign."""
    return evaluation.roc_curve(campaign_targets(spark, base), bought(), F.col("past_purchase"))


def buyer_threshold_table(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision and recall of 'past spend at least t' as a buyer prediction."""
    return evaluation.threshold_table(campaign_targets(spark, base), bought(), F.col("past_purchase"),
                                      BUYER_THRESHOLDS)


def click_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Clicking as a predictor of buying: all four cells."""
    return evaluation.confusion_counts(campaign_targets(spark, base), bought().cast("int"), F.col("clicked"))


def click_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of clicking as a predictor of buying."""
    cells = {(r["actual"], r["predicted"]): r["count"] for r in click_confusion_matrix(spark, base).collect()}
    return evaluation.classification_report(spark, cells)


def tree_split_quality(spark: SparkSession, base: str) -> DataFrame:
    """Gini impurity of splitting customers on days since last purchase at a few thresholds."""
    df = campaign_targets(spark, base)
    aggs = []
    for i, t in enumerate(SPLIT_THRESHOLDS):
        left = F.col("days_since_last") <= t
        aggs += [F.count(F.when(left, 1)).alias(f"nl{i}"), F.count(F.when(left & bought(), 1)).alias(f"pl{i}"),
                 F.count(F.when(~left, 1)).alias(f"nr{i}"), F.count(F.when(~left & bought(), 1)).alias(f"pr{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, t in enumerate(SPLIT_THRESHOLDS):
        nl, pl, nr, pr = row[f"nl{i}"], row[f"pl{i}"], row[f"nr{i}"], row[f"pr{i}"]

        def gini(n, p):
            return None if n == 0 else 1.0 - (p / n) ** 2 - ((n - p) / n) ** 2

        gl, gr = gini(nl, pl), gini(nr, pr)
        n = nl + nr
        rows.append(dict(threshold=t, n_left=nl, n_right=nr, pred_left=int(pl > nl - pl), pred_right=int(pr > nr - pr),
                         gini_left=gl, gini_right=gr,
                         weighted_gini=((nl * (gl or 0.0)) + (nr * (gr or 0.0))) / n if n else None))
    return small_table(spark, rows, [("threshold", T.IntegerType()), ("n_left", T.LongType()),
                                     ("n_right", T.LongType()), ("pred_left", T.IntegerType()),
                                     ("pred_right", T.IntegerType()), ("gini_left", _D), ("gini_right", _D),
                                     ("weighted_gini", _D)])


# ---------------------------------------------------------------- models of buying

def _buy_terms() -> dict[str, Column]:
    return {"email": email(), "past_purchase": F.col("past_purchase"), "days_since_last": F.col("days_since_last"),
            "visits": F.col("visits")}


def purchase_linear_probability(spark: SparkSession, base: str) -> DataFrame:
    """Least squares of bought (0/1) with HC1 errors and the share of fitted values outside [0, 1]."""
    df = campaign_targets(spark, base)
    y = bought().cast("double")
    fit = linear.ols(df, y, _buy_terms())
    data = linear.complete_rows(df, y, fit.exprs)
    rows = fit.table(cov=fit.robust_cov(data), dist="z")
    fitted = fit.fitted()
    outside = data.agg(F.avg(((fitted < 0) | (fitted > 1)).cast("double")).alias("s")).first()["s"]
    for r in rows:
        r.update(robust_se=r["std_error"], z_value=r["statistic"], outside_share=outside)
    return small_table(spark, rows, [("term", _S), ("estimate", _D), ("robust_se", _D), ("z_value", _D),
                                     ("p_value", _D), ("outside_share", _D)])


def _binary_data(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    terms = _buy_terms()
    data = glm.prepare(campaign_targets(spark, base), bought().cast("double"), terms)
    return data, ["intercept"] + list(terms)


def purchase_logit_probit(spark: SparkSession, base: str) -> DataFrame:
    """Logit and probit maximum-likelihood fits of buying with z tests and McFadden pseudo R²."""
    data, names = _binary_data(spark, base)
    rows = []
    for link in ("logit", "probit"):
        fit = glm.fit_binary(data, names, link)
        for i, name in enumerate(names):
            se = math.sqrt(fit.cov[i, i])
            z = fit.coef[i] / se
            rows.append(dict(link=link, term=name, estimate=float(fit.coef[i]), std_error=se, z_value=z,
                             p_value=tails.norm_two_sided(z), pseudo_r2=fit.pseudo_r2))
    return small_table(spark, rows, [("link", _S), ("term", _S), ("estimate", _D), ("std_error", _D),
                                     ("z_value", _D), ("p_value", _D), ("pseudo_r2", _D)])


def purchase_marginal_effects(spark: SparkSession, base: str) -> DataFrame:
    """Average marginal effects of the logit model with delta-method standard errors."""
    data, names = _binary_data(spark, base)
    fit = glm.fit_binary(data, names, "logit")
    rows = []
    for term, ame, se in glm.average_marginal_effects(data, fit):
        z = ame / se
        rows.append(dict(term=term, ame=ame, std_error=se, z_value=z, p_value=tails.norm_two_sided(z)))
    return small_table(spark, rows, [("term", _S), ("ame", _D), ("std_error", _D), ("z_value", _D),
                                     ("p_value", _D)])


# ---------------------------------------------------------------- principal components

def _pca(df: DataFrame, measures: list[str]):
    """Means, population sds and the correlation eigen-decomposition of complete rows."""
    data = df.dropna(subset=measures)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(m).alias(f"m_{m}") for m in measures] + [F.stddev_pop(m).alias(f"s_{m}") for m in measures]
    p = len(measures)
    for i in range(p):
        for j in range(i + 1, p):
            aggs.append(F.covar_pop(measures[i], measures[j]).alias(f"c_{i}_{j}"))
    row = data.agg(*aggs).first()
    mean = np.array([row[f"m_{m}"] for m in measures], dtype=float)
    sd = np.array([row[f"s_{m}"] for m in measures], dtype=float)
    corr = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            corr[i, j] = corr[j, i] = row[f"c_{i}_{j}"] / (sd[i] * sd[j])
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    for c in range(p):
        j = int(np.argmax(np.abs(vecs[:, c])))
        if vecs[j, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return data, int(row["n"]), mean, sd, vals, vecs


def customer_pca_report(spark: SparkSession, base: str, threshold: float = 0.4) -> DataFrame:
    """Eigenvalues, variance shares and loadings of the standardised customer measures."""
    _, _, _, _, vals, vecs = _pca(campaign_targets(spark, base), PCA_MEASURES)
    p = len(PCA_MEASURES)
    rows, cum = [], 0.0
    for c in range(p):
        share = vals[c] / p
        cum += share
        for i, m in enumerate(PCA_MEASURES):
            rows.append(dict(component=c + 1, variable=m, eigenvalue=float(vals[c]), explained_share=float(share),
                             cumulative_share=float(cum), loading=float(vecs[i, c]),
                             strong=bool(abs(vecs[i, c]) >= threshold)))
    return small_table(spark, rows, [("component", T.IntegerType()), ("variable", _S), ("eigenvalue", _D),
                                     ("explained_share", _D), ("cumulative_share", _D), ("loading", _D),
                                     ("strong", T.BooleanType())])


def pca_segments(spark: SparkSession, base: str, k: int = 4, starts: int = 10) -> DataFrame:
    """k-means on the first two principal component scores; segments ranked by size."""
    data, n, mean, sd, vals, vecs = _pca(campaign_targets(spark, base), PCA_MEASURES)
    scores = {}
    for c in range(2):
        e = None
        for i, m in enumerate(PCA_MEASURES):
            term = (F.col(m) - F.lit(float(mean[i]))) / F.lit(float(sd[i])) * F.lit(float(vecs[i, c]))
            e = term if e is None else e + term
        scores[f"pc{c + 1}"] = e
    points = cut_lineage(data.select(*[e.alias(name) for name, e in scores.items()]))
    best = kmeans.best_of(kmeans.fit_many(points, ["pc1", "pc2"], [k], starts=starts), k)
    rows = [dict(size=int(best.sizes[j]), share=best.sizes[j] / n, centre_pc1=float(best.centres[j, 0]),
                 centre_pc2=float(best.centres[j, 1])) for j in range(best.centres.shape[0])]
    rows.sort(key=lambda r: (-r["size"], r["centre_pc1"]))
    for i, r in enumerate(rows):
        r["size_rank"] = i + 1
    return small_table(spark, rows, [("size_rank", T.IntegerType()), ("size", T.LongType()), ("share", _D),
                                     ("centre_pc1", _D), ("centre_pc2", _D)])


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

CAMPAIGN_ARM_SUMMARY_SQL = """
SELECT arm, count(*) AS n, avg(purchase) AS purchase_mean, stddev_samp(purchase) AS purchase_sd,
       stddev_samp(purchase) / sqrt(count(*)) AS purchase_se,
       avg(opened) AS open_rate, stddev_samp(opened) AS open_sd,
       avg(clicked) AS click_rate, stddev_samp(clicked) AS click_sd
FROM campaign_targets GROUP BY arm
"""

ARM_REGION_CROSSTAB_SQL = """
WITH c AS (SELECT arm, region, count(*) AS cnt, avg(purchase) AS mp FROM campaign_targets
           WHERE region IS NOT NULL GROUP BY arm, region)
SELECT arm, region, cnt AS count, cnt / sum(cnt) OVER (PARTITION BY arm) AS row_share,
       cnt / sum(cnt) OVER (PARTITION BY region) AS column_share, mp AS mean_purchase FROM c
"""

CAMPAIGN_SAMPLE_SQL = """
SELECT customer_id, arm, purchase FROM campaign_targets
ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id LIMIT 1000
"""

CAMPAIGN_SPLIT_SQL = """
WITH u AS (SELECT customer_id,
  CAST(('0x' || substr(md5(CAST(customer_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM campaign_targets)
SELECT customer_id, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split FROM u
"""

BUYER_ROC_CURVE_SQL = """
WITH s AS (SELECT past_purchase AS t, count(*) FILTER (WHERE purchase > 0) AS pos,
                  count(*) FILTER (WHERE NOT purchase > 0) AS neg FROM campaign_targets GROUP BY past_purchase),
tot AS (SELECT sum(pos) AS tp, sum(neg) AS tn FROM s),
c AS (SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM s),
auc AS (SELECT sum(neg * (cp - pos / 2.0)) / (max(tp) * max(tn)) AS a FROM c, tot)
SELECT t AS threshold, cn / tn AS fpr, cp / tp AS tpr, a AS auc FROM c, tot, auc
UNION ALL SELECT 'Infinity'::DOUBLE, 0.0, 0.0, a FROM auc
"""

BUYER_THRESHOLD_TABLE_SQL = """
WITH t(threshold) AS (SELECT CAST(x AS DOUBLE) FROM (VALUES (0), (50), (100), (200), (500), (1000)) v(x)),
c AS (SELECT threshold,
  count(*) FILTER (WHERE past_purchase >= threshold AND purchase > 0) AS tp,
  count(*) FILTER (WHERE past_purchase >= threshold AND NOT purchase > 0) AS fp,
  count(*) FILTER (WHERE NOT past_purchase >= threshold AND NOT purchase > 0) AS tn,
  count(*) FILTER (WHERE NOT past_purchase >= threshold AND purchase > 0) AS fn
  FROM t, campaign_targets GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
"""

CLICK_CONFUSION_MATRIX_SQL = """
WITH g AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
c AS (SELECT CAST(purchase > 0 AS INT) AS actual, CAST(clicked AS INT) AS predicted, count(*) AS n
      FROM campaign_targets GROUP BY ALL)
SELECT g.actual, g.predicted, coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (actual, predicted)
"""

TREE_SPLIT_QUALITY_SQL = """
WITH t(threshold) AS (VALUES (30), (60), (120), (365)),
c AS (SELECT threshold,
  count(*) FILTER (WHERE days_since_last <= threshold) AS nl,
  count(*) FILTER (WHERE days_since_last <= threshold AND purchase > 0) AS pl,
  count(*) FILTER (WHERE days_since_last > threshold) AS nr,
  count(*) FILTER (WHERE days_since_last > threshold AND purchase > 0) AS pr
  FROM t, campaign_targets GROUP BY threshold),
g AS (SELECT *, CASE WHEN nl > 0 THEN 1 - (pl / nl) ^ 2 - ((nl - pl) / nl) ^ 2 END AS gl,
               CASE WHEN nr > 0 THEN 1 - (pr / nr) ^ 2 - ((nr - pr) / nr) ^ 2 END AS gr FROM c)
SELECT threshold, nl AS n_left, nr AS n_right, CAST(pl > nl - pl AS INT) AS pred_left,
       CAST(pr > nr - pr AS INT) AS pred_right, gl AS gini_left, gr AS gini_right,
       (nl * coalesce(gl, 0) + nr * coalesce(gr, 0)) / (nl + nr) AS weighted_gini FROM g
"""


def campaign_uplift_scores(spark: SparkSession, base: str, trees: int = 100) -> DataFrame:
    """How much more each customer is expected to spend when mailed, learned from the randomised arms.

    Spending above the mean counts positively for mailed customers and negatively for the others, each divided by the share
    of its group. The mean of that over similar customers is the effect of an e-mail on them, so a forest fitted to it
    looks for the features that change the effect and not for those that merely go with high spending.
    """
    levels = {"gender": ["F", "M", "X"], "region": sorted(POPULATION_SHARES)}
    features = [*PCA_MEASURES, *[f"{c}_{v}" for c, vs in levels.items() for v in vs]]
    rows = campaign_targets(spark, base).withColumns({
        "split": split_label(F.col("customer_id")), "mailed": (F.col("arm") != "ctrl").cast("int"),
        **{f"{c}_{v}": F.coalesce((F.col(c) == v).cast("int"), F.lit(0)) for c, vs in levels.items() for v in vs}})
    rows = cut_lineage(rows.select("customer_id", "split", "mailed", "purchase", *features))
    past = rows.where("split <> 'test' and mailed is not null and purchase is not null")
    size, share, mean = past.agg(F.count(F.lit(1)), F.avg("mailed"), F.avg("purchase")).first()
    if not share or share == 1:  # without both groups there is no effect to see
        return rows.select("customer_id", "split", F.lit(0.0).alias("uplift"))
    sign = F.when(F.col("mailed") == 1, 1 / share).otherwise(-1 / (1 - share))
    forest = grow_forest(past.withColumn("effect", (F.col("purchase") - mean) * sign), features, "effect", "customer_id", trees,
                         depth=3, candidates=6, min_leaf=max(50, size // 20))
    return rows.select("customer_id", "split", forest.predict(F.array(*[F.col(f).cast("double") for f in features])).alias("uplift"))
