"""Home price models over ``home_sales``: OLS with classical and robust inference, fit summaries,
nested tests, diagnostics, functional forms, penalised fits, a tree and hold-out errors.

Fits run as one or two Spark aggregates of sufficient statistics; the small solves and
the tail probabilities run on the driver. Result tables are small summaries.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import tails
from tidemark.operators import linear
from tidemark.operators.effects import group_effects
from tidemark.operators.ordering import exact_quantiles, row_index
from tidemark.operators.splits import unit_hash
from tidemark.plans.common import small_table
from tidemark.sources.tables import read_table

REGRESSORS = ["sqft", "lot_size", "bedrooms"]
_D = T.DoubleType()


def home_sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "home_sales")


def _terms(names=REGRESSORS):
    return {n: F.col(n) for n in names}


def _table(spark, rows, fields) -> DataFrame:
    return small_table(spark, rows, fields)


def price_fit(spark: SparkSession, base: str) -> tuple[DataFrame, linear.LinearFit]:
    df = home_sales(spark, base)
    data = linear.complete_rows(df, F.col("price"), _terms())
    return data, linear.ols(data, "price", _terms())


def house_price_ols(spark: SparkSession, base: str) -> DataFrame:
    """Price on size, lot size and bedrooms: estimates, classical errors, t tests and 95% intervals."""
    _, fit = price_fit(spark, base)
    rows = fit.table(dist="t")
    for r in rows:
        r["t_value"] = r["statistic"]
    return _table(spark, rows, [("term", T.StringType()), ("estimate", _D), ("std_error", _D), ("t_value", _D),
                                ("p_value", _D), ("ci_low", _D), ("ci_high", _D)])


def house_price_fit_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Sums of squares, R², adjusted R², overall F test, log-likelihood, AIC and BIC."""
    _, fit = price_fit(spark, base)
    n, k = fit.n, fit.k
    df_model, df_resid = k - 1, n - k
    mse = fit.ssr / df_resid
    r2 = 1.0 - fit.ssr / fit.tss
    f = (fit.ess / df_model) / mse
    llf = linear.log_likelihood(n, fit.ssr)
    row = dict(n=n, df_model=df_model, df_resid=df_resid, ess=fit.ess, ssr=fit.ssr, tss=fit.tss, mse_resid=mse,
               ser=math.sqrt(mse), r2=r2, adj_r2=1.0 - (1.0 - r2) * (n - 1) / df_resid, f_value=f,
               f_p_value=tails.f_upper(f, df_model, df_resid), log_likelihood=llf, aic=-2 * llf + 2 * k,
               bic=-2 * llf + k * math.log(n))
    L, I = T.LongType(), T.IntegerType()
    return _table(spark, [row], [("n", L), ("df_model", I), ("df_resid", L), ("ess", _D), ("ssr", _D), ("tss", _D),
                                 ("mse_resid", _D), ("ser", _D), ("r2", _D), ("adj_r2", _D), ("f_value", _D),
                                 ("f_p_value", _D), ("log_likelihood", _D), ("aic", _D), ("bic", _D)])


def house_price_robust_errors(spark: SparkSession, base: str) -> DataFrame:
    """HC1 heteroskedasticity-robust errors with normal-based tests and intervals."""
    data, fit = price_fit(spark, base)
    rows = fit.table(cov=fit.robust_cov(data), dist="normal")
    for r in rows:
        r["robust_se"], r["z_value"] = r["std_error"], r["statistic"]
    return _table(spark, rows, [("term", T.StringType()), ("estimate", _D), ("robust_se", _D), ("z_value", _D),
                                ("p_value", _D), ("ci_low", _D), ("ci_high", _D)])


def _price_moments(spark, base):
    df = home_sales(spark, base)
    data = linear.complete_rows(df, F.col("price"), _terms())
    cols = {"price": F.col("price").cast("double"), **{c: F.col(c).cast("double") for c in REGRESSORS}}
    return linear.moments(data, cols)


def house_price_f_test(spark: SparkSession, base: str) -> DataFrame:
    """Joint F test that lot size and bedrooms add nothing to price on size."""
    n, mean, cp = _price_moments(spark, base)
    ssr_full = linear.subset_ssr(n, mean, cp, [0, 1, 2])
    ssr_r = linear.subset_ssr(n, mean, cp, [0])
    q, df_den = 2, n - 4
    f = ((ssr_r - ssr_full) / q) / (ssr_full / df_den)
    row = dict(n=n, ssr_restricted=ssr_r, ssr_full=ssr_full, df_num=q, df_den=df_den, f_value=f,
               p_value=tails.f_upper(f, q, df_den))
    return _table(spark, [row], [("n", T.LongType()), ("ssr_restricted", _D), ("ssr_full", _D),
                                 ("df_num", T.IntegerType()), ("df_den", T.LongType()), ("f_value", _D),
                                 ("p_value", _D)])


def house_price_anova_table(spark: SparkSession, base: str) -> DataFrame:
    """Type II sums of squares: the SSR each regressor removes given the others."""
    n, mean, cp = _price_moments(spark, base)
    full = linear.subset_ssr(n, mean, cp, [0, 1, 2])
    df_resid = n - 4
    rows = []
    for i, name in enumerate(REGRESSORS):
        others = [j for j in range(3) if j != i]
        ss = linear.subset_ssr(n, mean, cp, others) - full
        f = ss / (full / df_resid)
        rows.append(dict(term=name, sum_sq=ss, df=1, f_value=f, p_value=tails.f_upper(f, 1, df_resid)))
    rows.append(dict(term="residual", sum_sq=full, df=df_resid, f_value=None, p_value=None))
    return _table(spark, rows, [("term", T.StringType()), ("sum_sq", _D), ("df", T.LongType()),
                                ("f_value", _D), ("p_value", _D)])


def house_price_prediction_intervals(spark: SparkSession, base: str, level: float = 0.95) -> DataFrame:
    """Fitted price of every complete sale with confidence and prediction intervals."""
    data, fit = price_fit(spark, base)
    crit = tails.t_ppf(0.5 + level / 2.0, fit.df_resid)
    se_mean = F.sqrt(fit.quad_form(fit.cov()))
    se_obs = F.sqrt(se_mean * se_mean + F.lit(fit.sigma2))
    fitted = fit.fitted()
    return data.select(
        "sale_id", F.col("price").cast("double").alias("price"), fitted.alias("fitted"),
        (fitted - crit * se_mean).alias("mean_low"), (fitted + crit * se_mean).alias("mean_high"),
        (fitted - crit * se_obs).alias("obs_low"), (fitted + crit * se_obs).alias("obs_high"))


def normality_tests(n: int, skew: float, kurt: float) -> dict:
    """Jarque-Bera and D'Agostino-Pearson omnibus statistics from moment ratios (kurtosis not excess)."""
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    # Skewness test.
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1.0 + math.sqrt(2.0 * (beta2 - 1.0))
    delta = 1.0 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1.0))
    y = y if y != 0 else 1.0
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1.0))
    # Kurtosis test.
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(var_b2)
    sqrt_beta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * math.sqrt(
        6.0 * (n + 3) * (n + 5) / (n * (n - 2.0) * (n - 3)))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1.0 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1.0 - 2.0 / (9.0 * a)
    denom = 1.0 + x * math.sqrt(2.0 / (a - 4.0))
    term2 = math.copysign(abs((1.0 - 2.0 / a) / denom) ** (1.0 / 3.0), denom) if denom != 0 else float("nan")
    zk = (term1 - term2) / math.sqrt(2.0 / (9.0 * a))
    k2 = zs * zs + zk * zk
    return dict(omnibus=k2, omnibus_p=tails.chi2_upper(k2, 2), jarque_bera=jb, jarque_bera_p=tails.chi2_upper(jb, 2))


def house_price_residual_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Skew, kurtosis, omnibus and Jarque-Bera normality tests and Durbin-Watson in sale order."""
    data, fit = price_fit(spark, base)
    resid = data.select("sale_id", (fit.response - fit.fitted()).alias("e"))
    m = resid.agg(F.count(F.lit(1)).alias("n"), F.skewness("e").alias("s"), F.kurtosis("e").alias("k"),
                  F.sum(F.col("e") * F.col("e")).alias("ss")).first()
    ordered = row_index(resid, ["sale_id"], name="t", total=m["n"])
    prev = ordered.select((F.col("t") + 1).alias("t"), F.col("e").alias("e_prev"))
    num = ordered.join(prev, "t").agg(F.sum((F.col("e") - F.col("e_prev")) ** 2)).first()[0] or 0.0
    n, skew, kurt = m["n"], m["s"], m["k"] + 3.0
    row = dict(n=n, skew=skew, kurtosis=kurt, durbin_watson=num / m["ss"], **normality_tests(n, skew, kurt))
    return _table(spark, [row], [("n", T.LongType()), ("skew", _D), ("kurtosis", _D), ("omnibus", _D),
                                 ("omnibus_p", _D), ("jarque_bera", _D), ("jarque_bera_p", _D),
                                 ("durbin_watson", _D)])


def house_price_functional_forms(spark: SparkSession, base: str) -> DataFrame:
    """Level and log forms of price on size: slope, intercept, R² and elasticity at the means."""
    df = home_sales(spark, base).filter((F.col("price") > 0) & (F.col("sqft") > 0))
    p, s = F.col("price").cast("double"), F.col("sqft").cast("double")
    forms = {"level_level": (p, s), "level_log": (p, F.ln(s)), "log_level": (F.ln(p), s), "log_log": (F.ln(p), F.ln(s))}
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(p).alias("mp"), F.avg(s).alias("ms")]
    for name, (y, x) in forms.items():
        aggs += [F.regr_slope(y, x).alias(f"{name}_b"), F.regr_intercept(y, x).alias(f"{name}_a"),
                 F.regr_r2(y, x).alias(f"{name}_r")]
    wide = df.agg(*aggs)
    elastic = {"level_level": F.col("level_level_b") * F.col("ms") / F.col("mp"),
               "level_log": F.col("level_log_b") / F.col("mp"),
               "log_level": F.col("log_level_b") * F.col("ms"), "log_log": F.col("log_log_b")}
    rows = F.array(*[F.struct(F.lit(name).alias("form"), F.col(f"{name}_b").alias("slope"),
                              F.col(f"{name}_a").alias("intercept"), F.col(f"{name}_r").alias("r2"),
                              elastic[name].alias("elasticity")) for name in forms])
    return wide.select("n", F.inline(rows)).select("form", "n", "slope", "intercept", "r2", "elasticity")


def house_price_collinearity(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Pairwise correlations of the regressors, flags above the threshold and the condition number."""
    data = linear.complete_rows(home_sales(spark, base), F.lit(1), _terms())
    n, mean, cp = linear.moments(data, {c: F.col(c).cast("double") for c in REGRESSORS})
    sd = np.sqrt(np.diag(cp))
    corr = cp / np.outer(sd, sd)
    eig = np.linalg.eigvalsh(corr)
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    rows = []
    names = sorted(REGRESSORS)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            c = float(corr[REGRESSORS.index(a), REGRESSORS.index(b)])
            rows.append(dict(var1=a, var2=b, corr=c, flagged=abs(c) > threshold, condition_number=cond))
    return _table(spark, rows, [("var1", T.StringType()), ("var2", T.StringType()), ("corr", _D),
                                ("flagged", T.BooleanType()), ("condition_number", _D)])


def house_price_district_effects(spark: SparkSession, base: str) -> DataFrame:
    """Price on size, size squared and an effect per district against the alphabetically first one."""
    size = F.col("sqft").cast("double")
    return group_effects(home_sales(spark, base), "price", {"sqft": size, "sqft_sq": size * size}, "district")


def home_sales_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of every numeric sale column, with exact quartiles."""
    df = home_sales(spark, base)
    cols = ["price", "sqft", "lot_size", "bedrooms"]
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("double").alias("v")) for c in cols])))
    stats = long.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                            F.stddev_samp("v").alias("sd"))
    qs = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"], names=["q25", "q50", "q75"])
    out = stats.join(qs, "column_name", "left")
    return out.select("column_name", "count", "mean", "sd", "min", "q25", "q50", "q75", "max")


def house_polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """Named degree-two terms of size and lot size for nonlinear models."""
    s, lot = F.col("sqft").cast("double"), F.col("lot_size").cast("double")
    return home_sales(spark, base).select("sale_id", F.lit(1.0).alias("bias"), s.alias("sqft"),
                                          lot.alias("lot_size"), (s * s).alias("sqft_sq"),
                                          (s * lot).alias("sqft_lot"), (lot * lot).alias("lot_sq"))


def lasso_path(n, mean, cp, alpha: float, tol: float = 1e-13, max_iter: int = 100000) -> np.ndarray:
    """Coordinate descent for (1/2n)·SSR + alpha·|b|₁ on centred moments (intercept free)."""
    cxx, cxy = cp[1:, 1:], cp[1:, 0]
    p = cxx.shape[0]
    b = np.zeros(p)
    thr = n * alpha
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            rho = cxy[j] - cxx[j] @ b + cxx[j, j] * b[j]
            new = np.sign(rho) * max(abs(rho) - thr, 0.0) / cxx[j, j]
            delta = max(delta, abs(new - b[j]) * math.sqrt(cxx[j, j]))
            b[j] = new
        if delta < tol * math.sqrt(cp[0, 0] + 1.0):
            break
    return b


def house_price_penalized(spark: SparkSession, base: str, alphas=(0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Ridge (SSR + alpha·|b|²) and lasso ((1/2n)·SSR + alpha·|b|₁) coefficients over a sweep of alpha."""
    n, mean, cp = _price_moments(spark, base)
    cxx, cxy = cp[1:, 1:], cp[1:, 0]
    rows = []
    for a in alphas:
        for penalty, b in [("ridge", np.linalg.solve(cxx + a * np.eye(len(REGRESSORS)), cxy)),
                           ("lasso", lasso_path(n, mean, cp, a))]:
            b0 = mean[0] - mean[1:] @ b
            rows.append(dict(penalty=penalty, alpha=float(a), term="intercept", coefficient=float(b0)))
            rows += [dict(penalty=penalty, alpha=float(a), term=t, coefficient=float(v)) for t, v in zip(REGRESSORS, b)]
    return _table(spark, rows, [("penalty", T.StringType()), ("alpha", _D), ("term", T.StringType()),
                                ("coefficient", _D)])


def split_sales(spark: SparkSession, base: str):
    """Complete sales split by the hash of sale_id: train below 0.8, test above."""
    df = linear.complete_rows(home_sales(spark, base), F.col("price"), _terms())
    u = unit_hash(F.col("sale_id"))
    return df.filter(u < 0.8), df.filter(u >= 0.8)


def house_price_test_errors(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out MSE, RMSE and MAE of the price regression fitted on the training fifths."""
    train, test = split_sales(spark, base)
    fit = linear.ols(train, "price", _terms())
    err = fit.response - fit.fitted()
    return test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("mse"),
                    F.avg(F.abs(err)).alias("mae")).select(
        "test_rows", "mse", F.sqrt("mse").alias("rmse"), "mae")


def house_price_tree(spark: SparkSession, base: str, depth: int = 3) -> DataFrame:
    """Depth-3 regression tree of price with its hold-out errors."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    train, test = split_sales(spark, base)
    asm = VectorAssembler(inputCols=REGRESSORS, outputCol="features")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="price", maxDepth=depth, maxBins=256,
                                 minInstancesPerNode=1, seed=1)
    model = tree.fit(asm.transform(train).withColumn("price", F.col("price").cast("double")))
    pred = model.transform(asm.transform(test))
    err = F.col("prediction") - F.col("price")
    leaves = (model.numNodes + 1) // 2
    return pred.agg(F.avg(err * err).alias("test_mse"), F.avg(F.abs(err)).alias("test_mae")).select(
        F.lit(leaves).cast("int").alias("leaves"), "test_mse", F.sqrt("test_mse").alias("test_rmse"), "test_mae")


def house_price_svr(spark: SparkSession, base: str, c: float = 1.0, iterations: int = 80,
                    tolerance: float = 1e-6) -> DataFrame:
    """Linear epsilon-insensitive regression (epsilon 0) on standardised regressors.

    Minimises 0.5·|w|² + C·Σ|price - w·x - b| by iteratively reweighted least squares: each
    step is one Spark aggregate of weighted cross-products and a small solve on the driver.
    """
    data = linear.complete_rows(home_sales(spark, base), F.col("price"), _terms())
    n, mean, cp = _price_moments(spark, base)
    sd = np.sqrt(np.diag(cp)[1:] / n)
    zs = [((F.col(col).cast("double") - float(mean[i + 1])) / float(sd[i])) for i, col in enumerate(REGRESSORS)]
    y = F.col("price").cast("double")
    data = data.select(y.alias("y"), *[z.alias(f"z{i}") for i, z in enumerate(zs)]).cache()
    p = len(REGRESSORS)
    xs = [F.lit(1.0)] + [F.col(f"z{i}") for i in range(p)]
    theta = np.concatenate([[mean[0]], np.zeros(p)])
    scale = float(np.sqrt(cp[0, 0] / n)) or 1.0
    best, best_obj = theta.copy(), float("inf")
    floor = 1e-9 * scale
    prev = float("inf")
    for _ in range(iterations):
        r = F.col("y") - sum((F.lit(float(theta[j])) * xs[j] for j in range(p + 1)), F.lit(0.0))
        w = F.lit(c) / F.greatest(F.abs(r), F.lit(floor))
        aggs = [F.sum(F.abs(r)).alias("l1")]
        aggs += [F.sum(w * xs[i] * xs[j]).alias(f"a{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)]
        aggs += [F.sum(w * xs[i] * F.col("y")).alias(f"b{i}") for i in range(p + 1)]
        row = data.agg(*aggs).first()
        obj = 0.5 * float(theta[1:] @ theta[1:]) + c * row["l1"]
        if obj < best_obj:
            best, best_obj = theta.copy(), obj
        if prev - obj < tolerance * obj:
            break
        prev = obj
        a = np.zeros((p + 1, p + 1))
        for i in range(p + 1):
            for j in range(i, p + 1):
                a[i, j] = a[j, i] = row[f"a{i}_{j}"]
        a[1:, 1:] += np.eye(p)
        theta = np.linalg.solve(a, np.array([row[f"b{i}"] for i in range(p + 1)]))
    r = F.col("y") - sum((F.lit(float(theta[j])) * xs[j] for j in range(p + 1)), F.lit(0.0))
    obj = 0.5 * float(theta[1:] @ theta[1:]) + c * data.agg(F.sum(F.abs(r))).first()[0]
    if obj < best_obj:
        best, best_obj = theta, obj
    data.unpersist()
    rows = [dict(term=t, coefficient=float(v), objective=best_obj)
            for t, v in zip(["intercept"] + REGRESSORS, best)]
    return _table(spark, rows, [("term", T.StringType()), ("coefficient", _D), ("objective", _D)])
