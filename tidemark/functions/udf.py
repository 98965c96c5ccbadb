"""Running custom Python per column or per group, vectorised over Arrow batches.

``apply_scalar`` wraps a function of a pandas Series (one batch of a column) as a pandas UDF;
``apply_aggregate`` reduces each group with a function of a Series through a grouped-aggregate
pandas UDF, which Spark evaluates after shuffling the group's values; ``merge_aggregate`` does so
from partial states, for groups of any size. Use them only where no
built-in function expresses the logic: built-ins stay inside generated code.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(col, fn: Callable[[pd.Series], pd.Series], dtype: str) -> Column:
    """Column of ``fn`` applied batch by batch (``fn`` maps a Series to a Series of equal length)."""
    udf = F.pandas_udf(lambda s: fn(s), dtype)
    return udf(F.col(col) if isinstance(col, str) else col)


def apply_aggregate(df: DataFrame, keys: Sequence[str], col: str, fn: Callable[[pd.Series], object], dtype: str,
                    name: str | None = None) -> DataFrame:
    """Per group, ``fn`` of all the group's values (a grouped-aggregate pandas UDF).

    The whole group reaches one task, so use it for bounded groups or functions with no
    mergeable partial form (an exact median absolute deviation, a trimmed mean).
    """
    def reducer(s: pd.Series) -> float:
        return fn(s)

    agg = F.pandas_udf(reducer, dtype)
    return df.groupBy(*keys).agg(agg(F.col(col)).alias(name or col))


def _partial_states(df: DataFrame, keys: Sequence[str], col: str, start: Callable) -> DataFrame:
    """One state per group and Arrow batch, made where the rows are."""
    names = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                groups = pa.Table.from_batches([batch]).group_by(names, use_threads=False).aggregate([(col, "list")])
                states = [pickle.dumps(start(v.values.to_numpy(zero_copy_only=False))) for v in groups[f"{col}_list"].combine_chunks()]
                yield from pa.table([*[groups[k] for k in names], pa.array(states, pa.binary())], [*names, "state"]).to_batches()

    rows = df.where(F.col(col).isNotNull()).select(*names, col)
    return rows.mapInArrow(run, T.StructType([*[rows.schema[k] for k in names], T.StructField("state", T.BinaryType())]))


def merge_aggregate(df: DataFrame, keys: Sequence[str], col: str, start: Callable[[np.ndarray], object],
                    merge: Callable[[object, object], object], finish: Callable[[object], object], dtype: str,
                    name: str | None = None, spread: int = 64) -> DataFrame:
    """Per group, a custom aggregate of any number of values, by partial states that merge.

    ``start`` makes a state of some of a group's values, ``merge`` joins two states and ``finish`` turns the last one into the
    result. Only states are shuffled. Those of one group are first merged in up to ``spread`` tasks, so a group that
    holds most rows keeps many tasks busy and none has to hold its values. Nulls are left out; a group of nulls has no row.
    """
    def merged(states: pd.Series) -> object:
        return reduce(merge, map(pickle.loads, states))

    def join(states: pd.Series) -> bytes:
        return pickle.dumps(merged(states))

    def end(states: pd.Series) -> object:
        return finish(merged(states))

    join.__annotations__, end.__annotations__ = {"states": pd.Series, "return": bytes}, {"states": pd.Series, "return": float}
    parts = _partial_states(df, keys, col, start).withColumn("__part", F.monotonically_increasing_id() % spread)
    joined = parts.groupBy(*keys, "__part").agg(F.pandas_udf(join, "binary")("state").alias("state"))
    return joined.groupBy(*keys).agg(F.pandas_udf(end, dtype)("state").alias(name or col))
