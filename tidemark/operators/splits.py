"""Deterministic splits, folds and samples keyed by hashes, stable across reruns and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import row_index


def unit_hash(key: Column) -> Column:
    """First 8 hex digits of md5(key as text) as an unsigned integer divided by 2^32, in [0, 1)."""
    head = F.substring(F.md5(key.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long").cast("double") / float(2 ** 32)


def split_label(key: Column, train: float = 0.6, validation: float = 0.2) -> Column:
    """train / validation / test by the key's unit hash (60/20/20 by default)."""
    u = unit_hash(key)
    return F.when(u < train, F.lit("train")).when(u < train + validation, F.lit("validation")).otherwise(F.lit("test"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, name: str = "fold") -> DataFrame:
    """Within each label, order rows by md5 of the key and deal them round-robin into k folds."""
    hashed = df.withColumn("__h", F.md5(F.col(key).cast("string")))
    idx = row_index(hashed, ["__h", key], partition_by=[label], name="__i")
    return idx.withColumn(name, F.pmod(F.col("__i"), F.lit(k)).cast("int")).drop("__h", "__i")


def hashed_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """The n rows with the smallest md5('seed:key'), ties by key: a reproducible sample.

    The limit is the feature here; Spark keeps the top n per partition and merges them.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("__h", h).orderBy("__h", key).limit(n).drop("__h")


def split_ordered(df: DataFrame, fractions: dict[str, float], order_by, name: str = "split") -> DataFrame:
    """Label rows by position in ``order_by`` order: the first share goes to the first name, and so on.

    For time-ordered splits (train on the past, test on the future). Positions come from the
    distributed row index, so no single task sorts everything.
    """
    total = df.count()
    idx = row_index(df, order_by, name="__p", total=total)
    label, edge = None, 0.0
    for split, share in fractions.items():
        edge += share
        cond = F.col("__p") < F.lit(edge * total)
        label = F.when(cond, F.lit(split)) if label is None else label.when(cond, F.lit(split))
    last = list(fractions)[-1]
    return idx.withColumn(name, label.otherwise(F.lit(last))).drop("__p")


def label_encode(df: DataFrame, col: str, name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Integer codes 0.. for the sorted distinct values of ``col`` (NULL stays NULL), and the code table.

    The code table has one row per level; levels are few by nature of a categorical column.
    """
    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    codes = levels.withColumn("code", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    out = df.join(codes.withColumnRenamed("code", name or f"{col}_code"), col, "left")
    return out, codes
