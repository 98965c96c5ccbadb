"""Features under which a linear model draws curved boundaries.

A kernel says how alike two points are. Comparing every row with every other would be quadratic; instead each row is compared
with a fixed number of landmark rows, and the likenesses are turned so that the dot product of two rows' features
approximates the kernel between them (Nystroem's method). Any linear model fitted to these features is then a kernel machine.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]


def radial(gamma: float = 1.0) -> Kernel:
    """exp(-gamma * squared distance): boundaries may close around regions."""
    return lambda x, y: np.exp(-gamma * np.maximum((x ** 2).sum(1)[:, None] + (y ** 2).sum(1) - 2 * x @ y.T, 0))


def polynomial(degree: int = 2, offset: float = 1.0) -> Kernel:
    """(x . y + offset) ^ degree: boundaries are curves of that degree."""
    return lambda x, y: (x @ y.T + offset) ** degree


def landmark_features(rows: DataFrame, features: str, kernel: Kernel, landmarks: int = 100, name: str | None = None) -> DataFrame:
    """Add ``<features>_features``, an array whose dot products approximate ``kernel`` between rows.

    ``features`` is an array of doubles of one length; null stays null. The landmarks are distinct points drawn by their hash,
    so reruns agree. The approximation is exact between landmarks, and everywhere once they span the kernel's features, as
    a few points do for a polynomial.
    """
    points = rows.where(F.col(features).isNotNull()).select(F.col(features).alias("p")).distinct()
    drawn = [r["p"] for r in points.orderBy(F.xxhash64("p"), "p").limit(landmarks).collect()]
    out = name or f"{features}_features"
    if not drawn:
        return rows.withColumn(out, F.lit(None).cast("array<double>"))
    marks = np.array(drawn, float)
    sizes, axes = np.linalg.eigh(kernel(marks, marks))
    kept = sizes > sizes.max() * 1e-10
    turn = axes[:, kept] / np.sqrt(sizes[kept])

    def features_of(x: pd.Series) -> pd.Series:
        found = np.full(len(x), None, object)
        known = np.flatnonzero(x.notna())
        if len(known):
            for i, v in zip(known, kernel(np.array(x.iloc[known].tolist(), float), marks) @ turn):
                found[i] = v
        return pd.Series(found)

    return rows.withColumn(out, F.pandas_udf(features_of, "array<double>")(features))
