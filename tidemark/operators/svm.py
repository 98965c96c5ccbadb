"""Soft-margin classifiers for every pair of classes, or for every fold of the rows, fitted together.

Each pass over the rows adds up the loss, gradient and curvature of all fits; the driver then takes one Newton step for each
fit on those few numbers. The hinge loss is rounded off at its bend, at first widely and then narrowly, so that it has
a curvature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

#: Widths of the rounded bend, one after the other, and the most steps at each.
BENDS = (2.0, 0.5, 0.1)
STEPS = 25
#: Relative change of the objective at which a fit is done.
TOLERANCE = 1e-5


@dataclass
class PairwiseClassifier:
    """``weights`` has a row for each of ``pairs`` of ``classes``, the last value being the offset; above 0 the first class wins."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def vote(self, features: str) -> Column:
        """The class that wins most pairs, the first in order of equal ones; null without classes."""
        classes, pairs, weights = self.classes, np.array(self.pairs, int).reshape(-1, 2), self.weights

        def winners(x):
            import pandas as pd

            if not classes:
                return pd.Series([None] * len(x), dtype=object)
            ahead = np.column_stack([np.stack(x.to_numpy()), np.ones(len(x))]) @ weights.T > 0
            votes = np.stack([(ahead & (pairs[:, 0] == i)).sum(1) + (~ahead & (pairs[:, 1] == i)).sum(1) for i in range(len(classes))])
            return pd.Series(np.array(classes, object)[votes.argmax(axis=0)])

        return F.pandas_udf(winners, "string")(features)


def _sums(rows: DataFrame, fits: list[tuple[int, int, int]], weights: np.ndarray, bend: float) -> list[tuple]:
    """Loss, gradient and curvature of each fit over its rows: those of its two classes outside the fold that it leaves out."""
    k = weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(fits), 1 + k + k * k))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1), np.ones(batch.num_rows)])
            label, fold, cost = (batch[c].to_numpy() for c in ("class", "fold", "cost"))
            for total, (a, b, without), w in zip(sums, fits, weights):
                own = ((label == a) | (label == b)) & (fold != without)
                xs, sign, dear = x[own], np.where(label[own] == a, 1.0, -1.0), cost[own]
                short = 1 - sign * (xs @ w)  # how far each row is short of the margin
                bent, past = (short > 0) & (short < bend), short >= bend
                total[0] += dear[bent] @ short[bent] ** 2 / (2 * bend) + dear[past] @ (short[past] - bend / 2)
                total[1:k + 1] -= (dear * sign * np.clip(short / bend, 0, 1)) @ xs
                total[k + 1:] += (xs[bent].T * dear[bent] @ xs[bent]).ravel() / bend
        at = sums.ravel().nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "value"])

    sums = np.zeros(len(fits) * (1 + k + k * k))
    for at, value in rows.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    return [(s[0], s[1:k + 1], s[k + 1:].reshape(k, k)) for s in sums.reshape(len(fits), -1)]


def _fit(rows: DataFrame, fits: list[tuple[int, int, int]], c: float) -> np.ndarray:
    """The weights of each fit, the last value being the offset."""
    k = len(rows.first()["features"]) + 1
    ridge = np.append(np.ones(k - 1), 1e-9)
    weights, step = np.zeros((len(fits), k)), np.zeros((len(fits), k))
    for bend in BENDS if fits else ():
        best, open_ = np.full(len(fits), np.inf), np.ones(len(fits), bool)
        step[:] = 0
        for _ in range(STEPS):
            for i, (loss, slope, curve) in enumerate(_sums(rows, fits, weights + step, bend)):
                tried = weights[i] + step[i]
                value = (ridge * tried ** 2).sum() / 2 + c * loss
                if not open_[i] or value > best[i]:  # a step too far is halved
                    step[i] *= 0.5 * open_[i]
                    continue
                open_[i] = best[i] - value > TOLERANCE * value
                best[i], weights[i] = value, tried
                step[i] = -np.linalg.solve(np.diag(ridge + 1e-6) + c * curve, ridge * tried + c * slope) * open_[i]
            if not open_.any() or np.abs(step).max() < 1e-9:
                break
    return weights


def fit_pairs(train: DataFrame, features: str, label: str, c: float = 1.0) -> PairwiseClassifier:
    """Linear classifiers that minimise half the squared weights plus ``c`` times the hinge loss, for each pair of labels.

    ``features`` is an array of doubles of one length. Rows without a label are left out. A single label always wins.
    """
    rows = train.where(F.col(label).isNotNull())
    classes = sorted(r[0] for r in rows.select(label).distinct().collect())
    pairs = list(combinations(range(len(classes)), 2))
    if not classes:
        return PairwiseClassifier([], [], np.zeros((0, 1)))
    number = F.array_position(F.array(*map(F.lit, classes)), F.col(label)) - 1
    rows = cut_lineage(rows.select(F.col(features).cast("array<double>").alias("features"), number.alias("class"),
                                   F.lit(-1).alias("fold"), F.lit(1.0).alias("cost")))
    return PairwiseClassifier(classes, pairs, _fit(rows, [(*pair, -2) for pair in pairs], c))


def margins_from_other_folds(rows: DataFrame, features: str, label: str, fold: str, folds: int, c: float = 1.0,
                             cost: Column | None = None, name: str = "margin") -> DataFrame:
    """Add how far each row lies on the side of label 1, by a classifier fitted to the rows of all other folds.

    ``fold`` counts from 0. ``cost`` multiplies a row's hinge loss. A fold without rows outside it gets null, and so do rows
    without features; rows without a label are judged but not learned from.
    """
    known = cut_lineage(rows.where(F.col(features).isNotNull() & F.col(label).isNotNull()).select(
        F.col(features).alias("features"), (1 - F.col(label)).cast("long").alias("class"), F.col(fold).cast("int").alias("fold"),
        (F.lit(1.0) if cost is None else cost).cast("double").alias("cost")))
    filled = {r[0] for r in known.select("fold").distinct().collect()}
    taught = [f for f in range(folds) if filled - {f}]
    if not taught:
        return rows.withColumn(name, F.lit(None).cast("double"))
    weights = dict(zip(taught, _fit(known, [(0, 1, f) for f in taught], c)))

    def margin(x, own):
        import pandas as pd

        return pd.Series([np.append(v, 1.0) @ weights[f] if v is not None and f in weights else None for v, f in zip(x, own)],
                         dtype=float)

    found = F.pandas_udf(margin, "double")(features, fold)
    return rows.withColumn(name, F.when(~F.isnan(found), found))
