"""Least squares with inference from sufficient statistics.

One Spark aggregate computes the count, means and *centred* cross-products of the response
and every regressor (``covar_pop`` merges partial moments stably, so raw sums never lose
precision). The p x p solve happens on the driver on those few numbers; nothing of size n
leaves the executors. Robust (HC1) errors need one more pass for the sandwich's meat, and
fitted values with their intervals are plain column expressions with the fit as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import tails

Terms = dict[str, Column]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass
class LinearFit:
    """A fitted linear model with an intercept; ``names`` starts with ``intercept``."""

    names: list[str]
    coef: np.ndarray
    xtx_inv: np.ndarray
    n: int
    ssr: float
    tss: float
    means: np.ndarray
    y_mean: float
    exprs: dict[str, Column] = field(default_factory=dict)
    response: Column | None = None

    @property
    def k(self) -> int:
        return len(self.names)

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def ess(self) -> float:
        return self.tss - self.ssr

    @property
    def sigma2(self) -> float:
        return self.ssr / self.df_resid if self.df_resid > 0 else float("nan")

    def cov(self) -> np.ndarray:
        return self.sigma2 * self.xtx_inv

    def fitted(self) -> Column:
        out = F.lit(float(self.coef[0]))
        for b, name in zip(self.coef[1:], self.names[1:]):
            out = out + F.lit(float(b)) * self.exprs[name]
        return out

    def design(self) -> list[Column]:
        return [F.lit(1.0)] + [self.exprs[n] for n in self.names[1:]]

    def quad_form(self, v: np.ndarray) -> Column:
        """x' V x per row, for a k x k matrix V."""
        xs = self.design()
        out = None
        for i in range(self.k):
            for j in range(i, self.k):
                w = v[i, j] * (1.0 if i == j else 2.0)
                term = F.lit(float(w)) * xs[i] * xs[j]
                out = term if out is None else out + term
        return out

    def table(self, cov: np.ndarray | None = None, dist: str = "t", level: float = 0.95) -> list[dict]:
        """Coefficient rows: estimate, error, statistic, two-sided p and interval."""
        cov = self.cov() if cov is None else cov
        if dist == "t":
            crit = tails.t_ppf(0.5 + level / 2.0, self.df_resid)
        else:
            crit = tails.norm_ppf(0.5 + level / 2.0)
        rows = []
        for i, name in enumerate(self.names):
            est = float(self.coef[i])
            se = math.sqrt(cov[i, i]) if cov[i, i] >= 0 else float("nan")
            stat = est / se if se > 0 else float("nan")
            p = tails.t_two_sided(stat, self.df_resid) if dist == "t" else tails.norm_two_sided(stat)
            rows.append(dict(term=name, estimate=est, std_error=se, statistic=stat, p_value=p,
                             ci_low=est - crit * se, ci_high=est + crit * se))
        return rows

    def robust_cov(self, df: DataFrame) -> np.ndarray:
        """HC1 sandwich n/(n-k) (X'X)^-1 (sum e² x x') (X'X)^-1, with the meat from one aggregate."""
        e2 = (self.response - self.fitted()) ** 2
        xs = self.design()
        pairs = [(i, j) for i in range(self.k) for j in range(i, self.k)]
        row = df.agg(*[F.sum(e2 * xs[i] * xs[j]).alias(f"m{i}_{j}") for i, j in pairs]).first()
        meat = np.zeros((self.k, self.k))
        for i, j in pairs:
            meat[i, j] = meat[j, i] = row[f"m{i}_{j}"]
        scale = self.n / (self.n - self.k)
        return scale * self.xtx_inv @ meat @ self.xtx_inv



def complete_rows(df: DataFrame, y, terms: Terms) -> DataFrame:
    """Rows where the response and every term are present (listwise deletion)."""
    cond = _col(y).isNotNull()
    for expr in terms.values():
        cond = cond & expr.isNotNull()
    return df.filter(cond)


def moments(df: DataFrame, cols: dict[str, Column]):
    """n, means and the centred cross-product matrix (times n) of ``cols`` in one aggregate."""
    names = list(cols)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.avg(cols[a]).alias(f"__m{i}") for i, a in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(cols[names[i]], cols[names[j]]).alias(f"__c{i}_{j}"))
    row = df.agg(*aggs).first()
    n = row["__n"]
    p = len(names)
    mean = np.array([row[f"__m{i}"] or 0.0 for i in range(p)], dtype=float)
    cp = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cp[i, j] = cp[j, i] = (row[f"__c{i}_{j}"] or 0.0) * n
    return n, mean, cp


def fit_from_moments(names, n, mean, cp) -> tuple:
    """Slopes, intercept, (X'X)^-1 with the intercept first, SSR and TSS from centred moments."""
    p = len(names) - 1
    cyy = cp[0, 0]
    if p == 0:
        xtx_inv = np.array([[1.0 / n]])
        return np.array([mean[0]]), xtx_inv, cyy, cyy
    cxx, cxy = cp[1:, 1:], cp[1:, 0]
    a = np.linalg.pinv(cxx)
    b = a @ cxy
    b0 = mean[0] - mean[1:] @ b
    ssr = max(cyy - cxy @ b, 0.0)
    ax = a @ mean[1:]
    xtx_inv = np.zeros((p + 1, p + 1))
    xtx_inv[0, 0] = 1.0 / n + mean[1:] @ ax
    xtx_inv[0, 1:] = xtx_inv[1:, 0] = -ax
    xtx_inv[1:, 1:] = a
    return np.concatenate([[b0], b]), xtx_inv, ssr, cyy


def ols(df: DataFrame, y, terms: Terms, drop_incomplete: bool = True) -> LinearFit:
    """Least squares of ``y`` on an intercept and ``terms`` (name -> column expression)."""
    yc = _col(y).cast("double")
    terms = {k: v.cast("double") for k, v in terms.items()}
    data = complete_rows(df, yc, terms) if drop_incomplete else df
    cols = {"__y": yc, **terms}
    n, mean, cp = moments(data, cols)
    names = ["intercept"] + list(terms)
    coef, xtx_inv, ssr, tss = fit_from_moments(names, n, mean, cp)
    fit = LinearFit(names=names, coef=coef, xtx_inv=xtx_inv, n=n, ssr=ssr, tss=tss,
                    means=mean[1:], y_mean=mean[0], exprs=dict(terms), response=yc)
    return fit


def subset_ssr(n, mean, cp, keep: list[int]) -> float:
    """SSR of the sub-model using regressors ``keep`` (indices into cp's regressor block)."""
    idx = [0] + [i + 1 for i in keep]
    sub = cp[np.ix_(idx, idx)]
    _, _, ssr, _ = fit_from_moments(["y"] + ["x"] * len(keep), n, mean[idx], sub)
    return ssr


def log_likelihood(n: int, ssr: float) -> float:
    return -n / 2.0 * (math.log(2.0 * math.pi * ssr / n) + 1.0)
