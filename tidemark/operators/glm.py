"""Binary regression (logit and probit) by Newton's method on distributed sufficient statistics.

Each Newton step is one pass: every partition turns its rows into the log-likelihood,
gradient and Hessian of its share of the data (vectorised NumPy over Arrow batches), Spark
sums those k + k² numbers, and the driver solves one k x k system. Nothing of size n leaves
the executors. The working rows are checkpointed once so each step rereads stored data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import cut_lineage

_SQRT2 = math.sqrt(2.0)


def _norm_cdf(z: np.ndarray) -> np.ndarray:
    erfc = np.frompyfunc(math.erfc, 1, 1)
    return 0.5 * erfc(-z / _SQRT2).astype(float)


def _norm_pdf(z: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)


def _logit_parts(x: np.ndarray, y: np.ndarray, beta: np.ndarray):
    eta = x @ beta
    p = 1.0 / (1.0 + np.exp(-eta))
    ll = float(np.sum(y * eta - np.logaddexp(0.0, eta)))
    grad = x.T @ (y - p)
    hess = -(x.T * (p * (1.0 - p))) @ x
    return ll, grad, hess


def _probit_parts(x: np.ndarray, y: np.ndarray, beta: np.ndarray):
    eta = x @ beta
    q = 2.0 * y - 1.0
    cdf = _norm_cdf(q * eta)
    lam = q * _norm_pdf(q * eta) / np.maximum(cdf, 1e-300)
    ll = float(np.sum(np.log(np.maximum(cdf, 1e-300))))
    grad = x.T @ lam
    hess = -(x.T * (lam * (lam + eta))) @ x
    return ll, grad, hess


PARTS = {"logit": _logit_parts, "probit": _probit_parts}


def probability(link: str, eta: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-eta)) if link == "logit" else _norm_cdf(eta)


@dataclass
class BinaryFit:
    link: str
    names: list[str]
    coef: np.ndarray
    cov: np.ndarray
    llf: float
    llnull: float
    n: int
    iterations: int

    @property
    def pseudo_r2(self) -> float:
        return 1.0 - self.llf / self.llnull if self.llnull else float("nan")


def _partial_sums(data: DataFrame, k: int, link: str, beta: np.ndarray):
    parts = PARTS[link]
    width = 1 + k + k * k
    schema = T.StructType([T.StructField(f"s{i}", T.DoubleType()) for i in range(width)])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(width)
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf["__y"].to_numpy(float)
            x = np.column_stack([np.ones(len(pdf))] + [pdf[f"__x{i}"].to_numpy(float) for i in range(k - 1)])
            ll, grad, hess = parts(x, y, beta)
            acc += np.concatenate([[ll], grad, hess.ravel()])
        yield pd.DataFrame([acc], columns=[f"s{i}" for i in range(width)])

    row = data.mapInPandas(per_partition, schema).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(width)]).first()
    vec = np.array([row[f"s{i}"] for i in range(width)], dtype=float)
    return vec[0], vec[1:1 + k], vec[1 + k:].reshape(k, k)


def prepare(df: DataFrame, y: Column, terms: dict[str, Column]) -> DataFrame:
    """Complete rows as ``__y, __x0..`` doubles, stored once for the Newton passes."""
    cols = [y.cast("double").alias("__y")] + [c.cast("double").alias(f"__x{i}") for i, c in enumerate(terms.values())]
    data = df.select(*cols).dropna()
    return cut_lineage(data)


def fit_binary(data: DataFrame, names: list[str], link: str = "logit", tol: float = 1e-10,
               max_iter: int = 100) -> BinaryFit:
    """Maximum-likelihood fit of P(y=1) = G(x'b) on rows made by :func:`prepare`.

    Covariance is the inverse of the observed information (minus the Hessian) at the optimum.
    """
    k = len(names)
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.avg("__y").alias("ybar")).first()
    n, ybar = int(stats["n"]), float(stats["ybar"])
    beta = np.zeros(k)
    if link == "logit":
        beta[0] = math.log(ybar / (1.0 - ybar))
    else:
        from tidemark.functions.tails import norm_ppf
        beta[0] = norm_ppf(ybar)
    ll_old = -np.inf
    it = 0
    for it in range(1, max_iter + 1):
        ll, grad, hess = _partial_sums(data, k, link, beta)
        step = np.linalg.solve(hess, grad)
        beta = beta - step
        if abs(ll - ll_old) < tol * (1.0 + abs(ll)) and np.max(np.abs(step)) < 1e-8:
            break
        ll_old = ll
    ll, grad, hess = _partial_sums(data, k, link, beta)
    cov = np.linalg.inv(-hess)
    llnull = n * (ybar * math.log(ybar) + (1.0 - ybar) * math.log(1.0 - ybar))
    return BinaryFit(link=link, names=names, coef=beta, cov=cov, llf=ll, llnull=llnull, n=n, iterations=it)


def average_marginal_effects(data: DataFrame, fit: BinaryFit):
    """Logit AME of each slope, mean of p(1-p) b_j, with delta-method errors.

    The Jacobian of the AMEs with respect to b is a mean over rows, summed on the executors.
    """
    k = len(fit.names)
    beta = fit.coef
    width = 1 + k + k

    schema = T.StructType([T.StructField(f"s{i}", T.DoubleType()) for i in range(width)])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(width)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[f"__x{i}"].to_numpy(float) for i in range(k - 1)])
            p = 1.0 / (1.0 + np.exp(-(x @ beta)))
            w = p * (1.0 - p)
            dw = w * (1.0 - 2.0 * p)
            acc += np.concatenate([[float(len(pdf))], x.T @ dw, [w.sum()] * k])
        yield pd.DataFrame([acc], columns=[f"s{i}" for i in range(width)])

    row = data.mapInPandas(per_partition, schema).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(width)]).first()
    vec = np.array([row[f"s{i}"] for i in range(width)], dtype=float)
    n = vec[0]
    mean_dw_x = vec[1:1 + k] / n
    mean_w = vec[1 + k] / n
    out = []
    for j in range(1, k):
        ame = mean_w * beta[j]
        grad = beta[j] * mean_dw_x
        grad[j] += mean_w
        se = math.sqrt(grad @ fit.cov @ grad)
        out.append((fit.names[j], ame, se))
    return out


@dataclass
class PenalizedModel:
    """One penalised logistic fit: ``penalty`` l1 or l2 with strength ``c`` on rows whose fold is not ``holdout``."""

    penalty: str
    c: float
    holdout: int | None = None


def _penalized_partials(data: DataFrame, k: int, models: list[PenalizedModel], betas: np.ndarray):
    """Per model: log-likelihood, gradient and Hessian over its training rows, one pass for all models."""
    width = len(models) * (1 + k + k * k)
    holdouts = np.array([-1 if m.holdout is None else m.holdout for m in models])
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("value", T.DoubleType())])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(width)
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf["__y"].to_numpy(float)
            x = np.column_stack([np.ones(len(pdf))] + [pdf[f"__x{i}"].to_numpy(float) for i in range(k - 1)])
            fold = pdf["__fold"].to_numpy()
            eta = x @ betas.T
            p = 1.0 / (1.0 + np.exp(-eta))
            use = fold[:, None] != holdouts[None, :]
            ll = np.where(use, y[:, None] * eta - np.logaddexp(0.0, eta), 0.0).sum(0)
            for m in range(len(models)):
                u = use[:, m]
                xu, pu = x[u], p[u, m]
                g = xu.T @ (y[u] - pu)
                h = -(xu.T * (pu * (1.0 - pu))) @ xu
                off = m * (1 + k + k * k)
                acc[off] += ll[m]
                acc[off + 1:off + 1 + k] += g
                acc[off + 1 + k:off + 1 + k + k * k] += h.ravel()
        nz = np.nonzero(acc)[0]
        yield pd.DataFrame({"slot": nz.astype("int32"), "value": acc[nz]})

    rows = data.mapInPandas(per_partition, schema).groupBy("slot").agg(F.sum("value").alias("v")).collect()
    vec = np.zeros(width)
    for r in rows:
        vec[r["slot"]] = r["v"]
    out = []
    for m in range(len(models)):
        off = m * (1 + k + k * k)
        out.append((vec[off], vec[off + 1:off + 1 + k], vec[off + 1 + k:off + 1 + k + k * k].reshape(k, k)))
    return out


def _l1_step(beta: np.ndarray, grad: np.ndarray, hess: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """Minimise grad'd + d'Hd/2 + |beta_w + d_w|_1 (intercept free) by cyclic coordinate descent."""
    k = len(beta)
    d = np.zeros(k)
    hd = np.zeros(k)
    for _ in range(sweeps):
        moved = 0.0
        for j in range(k):
            a = hess[j, j]
            if a <= 0:
                continue
            b = grad[j] + hd[j] - a * d[j]
            if j == 0:
                new = -b / a
            else:
                z = beta[j] - b / a
                new = np.sign(z) * max(abs(z) - 1.0 / a, 0.0) - beta[j]
            if new != d[j]:
                hd += hess[:, j] * (new - d[j])
                moved = max(moved, abs(new - d[j]))
                d[j] = new
        if moved < 1e-13:
            break
    return _polish(beta, grad, hess, d)


def _subproblem(beta, grad, hess, d) -> float:
    return float(grad @ d + 0.5 * d @ hess @ d + np.abs(beta[1:] + d[1:]).sum())


def _polish(beta: np.ndarray, grad: np.ndarray, hess: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve the subproblem exactly on the active set and signs found by coordinate descent.

    With z = beta + d fixed at 0 off the active set, the optimum on the set solves
    H_AA d_A = -(grad_A + H_A,rest d_rest + s_A); a pseudo-inverse handles collinear columns.
    The polished step is kept only when it lowers the subproblem objective.
    """
    z = beta + d
    active = np.abs(z) > 0
    active[0] = True
    idx = np.nonzero(active)[0]
    rest = np.nonzero(~active)[0]
    s = np.sign(z)
    s[0] = 0.0
    cand = d.copy()
    cand[rest] = -beta[rest]
    rhs = grad[idx] + hess[np.ix_(idx, rest)] @ cand[rest] + s[idx]
    cand[idx] = -np.linalg.pinv(hess[np.ix_(idx, idx)]) @ rhs
    if np.all(np.sign(beta[idx[1:]] + cand[idx[1:]]) == s[idx[1:]]) and \
            _subproblem(beta, grad, hess, cand) < _subproblem(beta, grad, hess, d):
        return cand
    return d


def fit_penalized_many(data: DataFrame, k: int, models: list[PenalizedModel], max_iter: int = 50,
                       tol: float = 1e-10, rel_tol: float = 1e-9) -> np.ndarray:
    """Coefficients (intercept first) minimising penalty(w) + C * sum of log losses for every model.

    ``data`` holds ``__y``, ``__x0..`` and ``__fold`` (see :func:`prepare`). All models take a
    (proximal) Newton step from the same pass; a step that raises a model's objective is
    halved on the next pass. The l2 penalty is |w|²/2, the l1 penalty |w|₁; the intercept is free.
    A model stops when its step or its relative objective change falls below the tolerances.
    """
    m = len(models)
    betas = np.zeros((m, k))
    prev_obj = np.full(m, np.inf)
    prev_beta = betas.copy()
    active = np.ones(m, dtype=bool)
    pen = np.eye(k)
    pen[0, 0] = 0.0
    for _ in range(max_iter):
        parts = _penalized_partials(data, k, models, betas)
        new = betas.copy()
        for i, (mod, (ll, g, h)) in enumerate(zip(models, parts)):
            if not active[i]:
                continue
            w = betas[i]
            reg = 0.5 * w[1:] @ w[1:] if mod.penalty == "l2" else np.abs(w[1:]).sum()
            obj = reg - mod.c * ll
            if obj > prev_obj[i] + 1e-12 * max(1.0, abs(prev_obj[i])):
                new[i] = 0.5 * (prev_beta[i] + w)
                continue
            if prev_obj[i] - obj <= rel_tol * max(1.0, abs(obj)):
                active[i] = False
                continue
            prev_obj[i], prev_beta[i] = obj, w.copy()
            grad, hess = -mod.c * g, -mod.c * h
            if mod.penalty == "l2":
                step = np.linalg.solve(hess + pen, grad + pen @ w)
                new[i] = w - step
            else:
                new[i] = w + _l1_step(w, grad, hess)
            if np.max(np.abs(new[i] - w)) < tol:
                active[i] = False
        betas = new
        if not active.any():
            break
    return betas


def holdout_accuracy(data: DataFrame, k: int, models: list[PenalizedModel], betas: np.ndarray) -> list[float | None]:
    """Share of each model's held-out rows (fold == holdout) whose 0.5-threshold prediction is right."""
    holdouts = np.array([-1 if m.holdout is None else m.holdout for m in models])
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("value", T.DoubleType())])

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(2 * len(models))
        for pdf in batches:
            if pdf.empty:
                continue
            y = pdf["__y"].to_numpy(float)
            x = np.column_stack([np.ones(len(pdf))] + [pdf[f"__x{i}"].to_numpy(float) for i in range(k - 1)])
            fold = pdf["__fold"].to_numpy()
            pred = (x @ betas.T >= 0.0).astype(float)
            held = fold[:, None] == holdouts[None, :]
            acc[0::2] += (held & (pred == y[:, None])).sum(0)
            acc[1::2] += held.sum(0)
        yield pd.DataFrame({"slot": np.arange(len(acc), dtype="int32"), "value": acc})

    rows = data.mapInPandas(per_partition, schema).groupBy("slot").agg(F.sum("value").alias("v")).collect()
    vec = np.zeros(2 * len(models))
    for r in rows:
        vec[r["slot"]] = r["v"]
    return [vec[2 * i] / vec[2 * i + 1] if vec[2 * i + 1] else None for i in range(len(models))]
