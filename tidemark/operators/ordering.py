"""Order-dependent operators that stay distributed: gap-free positions, tiles and exact quantiles.

A window with no partition key runs in a single task, so a global ``row_number`` or
``ntile`` over a fact table does not scale. :func:`row_index` instead

1. samples the sort keys (a bounded sample reaches the driver),
2. freezes range boundaries over the *whole* sort key, tie-break columns included, as
   literals, so that a value held by a third of all rows still spreads over many buckets,
3. numbers rows inside each bucket with a partitioned window (one shuffle), and
4. adds per-bucket offsets computed from bucket counts (one small aggregate).

Positions are exact; only the bucket sizes depend on the sample.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SortSpec = str | tuple[str, bool]

# Rows one window task is asked to sort; boundaries are chosen so buckets hold about this many.
ROWS_PER_BUCKET = 400_000
MAX_BUCKETS = 1024
SAMPLE_PER_BUCKET = 40


def _spec(s: SortSpec) -> tuple[str, bool]:
    return (s, True) if isinstance(s, str) else (s[0], bool(s[1]))


def sort_columns(order_by: Sequence[SortSpec]) -> list[Column]:
    """Spark sort columns with Spark's default null placement (first ascending, last descending)."""
    out = []
    for name, asc in map(_spec, order_by):
        out.append(F.col(name).asc_nulls_first() if asc else F.col(name).desc_nulls_last())
    return out


def _cmp_value(a, b) -> int:
    if isinstance(a, float) and math.isnan(a):
        return 0 if (isinstance(b, float) and math.isnan(b)) else 1
    if isinstance(b, float) and math.isnan(b):
        return -1
    return (a > b) - (a < b)


def _cmp_rows(keys: list[tuple[str, bool]], x, y) -> int:
    for i, (_, asc) in enumerate(keys):
        a, b = x[i], y[i]
        if a is None and b is None:
            continue
        if a is None:
            return -1 if asc else 1
        if b is None:
            return 1 if asc else -1
        c = _cmp_value(a, b)
        if c:
            return c if asc else -c
    return 0


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    return F.lit(value).cast(dtype)


def _at_or_after(keys, dtypes, bound) -> Column:
    """Row sorts at or after ``bound`` in the order given by ``keys``."""
    acc = None
    for (name, asc), dtype, v in reversed(list(zip(keys, dtypes, bound))):
        c = F.col(name)
        if v is None:
            after = c.isNotNull() if asc else F.lit(False)
            same = c.isNull()
        else:
            lv = _literal(v, dtype)
            after = F.coalesce(c > lv, F.lit(False)) if asc else (c.isNull() | F.coalesce(c < lv, F.lit(False)))
            same = F.coalesce(c == lv, F.lit(False))
        acc = (after | same) if acc is None else (after | (same & acc))
    return acc


def _bucket_expr(keys, dtypes, bounds) -> Column:
    """Number of boundaries at or before the row, by binary search over frozen literals."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(_at_or_after(keys, dtypes, bounds[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(bounds))


def range_boundaries(df: DataFrame, keys: list[tuple[str, bool]], buckets: int, total: int, seed: int = 7):
    """Sorted boundary tuples that cut the rows of ``df`` into about ``buckets`` equal ranges."""
    fraction = min(1.0, buckets * SAMPLE_PER_BUCKET / max(total, 1))
    sample = df.select(*[k for k, _ in keys]).sample(False, fraction, seed).collect()
    rows = sorted((tuple(r) for r in sample), key=functools.cmp_to_key(lambda x, y: _cmp_rows(keys, x, y)))
    bounds = []
    for j in range(1, buckets):
        b = rows[(len(rows) * j) // buckets] if rows else None
        if b is not None and (not bounds or _cmp_rows(keys, bounds[-1], b) < 0):
            bounds.append(b)
    return bounds


def row_index(df: DataFrame, order_by: Sequence[SortSpec], partition_by: Sequence[str] = (),
              name: str = "position", size_col: str | None = None, total: int | None = None,
              buckets: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order_by`` order (restarting per ``partition_by``).

    The order must be total (end with a unique key) for positions to be reproducible.
    ``size_col`` also adds the number of rows of the row's partition. ``df`` is read more
    than once; cut its lineage first when it is expensive to recompute.
    """
    part = list(partition_by)
    order = [_spec(s) for s in order_by]
    keys = [(p, True) for p in part] + order
    if total is None:
        total = df.count()
    if buckets is None:
        buckets = max(1, min(MAX_BUCKETS, math.ceil(total / ROWS_PER_BUCKET)))
    bucket = "__bucket"
    if buckets > 1:
        dtypes = [df.schema[k].dataType for k, _ in keys]
        bounds = range_boundaries(df, keys, buckets, total)
        with_bucket = df.withColumn(bucket, _bucket_expr(keys, dtypes, bounds))
    else:
        with_bucket = df.withColumn(bucket, F.lit(0))
    local = F.row_number().over(Window.partitionBy(bucket, *part).orderBy(*sort_columns(order))) - 1
    numbered = with_bucket.withColumn("__local", local)
    if buckets == 1 and not part:
        # One bucket of at most ROWS_PER_BUCKET rows: positions need no offsets.
        out = numbered.withColumn(name, F.col("__local").cast("long"))
        if size_col:
            out = out.withColumn(size_col, F.lit(total).cast("long"))
        return out.drop(bucket, "__local")

    counts = with_bucket.groupBy(*part, bucket).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn("__size", F.sum("__n").over(Window.partitionBy(*part)))
    offsets = offsets.drop("__n")
    joined = numbered.join(offsets.withColumnsRenamed({c: f"__o_{c}" for c in part + [bucket]}),
                           [numbered[c].eqNullSafe(F.col(f"__o_{c}")) for c in part + [bucket]], "inner")
    out = joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
    if size_col:
        out = out.withColumnRenamed("__size", size_col)
    return out.drop(bucket, "__local", "__offset", *[f"__o_{c}" for c in part + [bucket]])


def tile_of_position(position: Column, total, tiles: int) -> Column:
    """NTILE from a 0-based position: the first ``total mod tiles`` tiles get one extra row.

    ``total`` is a Python int or a column (rows of the row's partition).
    """
    if isinstance(total, int):
        q, r = divmod(total, tiles)
        if q == 0:
            return (position + 1).cast("int")
        big = r * (q + 1)
        return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
            F.floor((position - big) / q) + r + 1).cast("int")
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        F.floor(F.try_divide(position - big, q)) + r + 1).cast("int")


def quantile_bucket(df: DataFrame, tiles: int, order_by: Sequence[SortSpec], name: str,
                    total: int | None = None, buckets: int | None = None) -> DataFrame:
    """Global NTILE(tiles) in ``order_by`` order, computed without a single-task window."""
    if total is None:
        total = df.count()
    pos = f"__pos_{name}"
    indexed = row_index(df, order_by, name=pos, total=total, buckets=buckets)
    return indexed.withColumn(name, tile_of_position(F.col(pos), total, tiles)).drop(pos)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, extremes: bool = True) -> DataFrame:
    """Per group: n, min, max and percentiles interpolated linearly at position p*(n-1).

    Exact and sort based: one distributed :func:`row_index`, then a filter that keeps only
    the order statistics needed, so no group is ever collected into memory.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).filter(
        F.col("__v").isNotNull() & ~F.isnan("__v"))
    idx = row_index(vals, ["__v"], partition_by=by, name="__p", size_col="__n")
    n1 = F.col("__n") - 1
    wanted = [F.col("__p") == 0, F.col("__p") == n1]
    for p in probs:
        wanted += [F.col("__p") == F.floor(n1 * p), F.col("__p") == F.ceil(n1 * p)]
    cond = functools.reduce(lambda a, b: a | b, wanted)
    aggs = [F.max("__n").alias("n")]
    if extremes:
        aggs += [F.max(F.when(F.col("__p") == 0, F.col("__v"))).alias("min"),
                 F.max(F.when(F.col("__p") == n1, F.col("__v"))).alias("max")]
    for p, nm in zip(probs, names):
        aggs += [F.max(F.when(F.col("__p") == F.floor(n1 * p), F.col("__v"))).alias(f"__lo_{nm}"),
                 F.max(F.when(F.col("__p") == F.ceil(n1 * p), F.col("__v"))).alias(f"__hi_{nm}"),
                 F.max(n1 * p - F.floor(n1 * p)).alias(f"__fr_{nm}")]
    out = idx.filter(cond).groupBy(*by).agg(*aggs)
    for nm in names:
        lo, hi, fr = F.col(f"__lo_{nm}"), F.col(f"__hi_{nm}"), F.col(f"__fr_{nm}")
        out = out.withColumn(nm, lo + (hi - lo) * fr).drop(f"__lo_{nm}", f"__hi_{nm}", f"__fr_{nm}")
    return out


def running_totals(df: DataFrame, order_by: Sequence[SortSpec], cols: Sequence[str], partition_by: Sequence[str] = (),
                   suffix: str = "_cum", total: int | None = None, buckets: int | None = None) -> DataFrame:
    """Running sums of ``cols`` in ``order_by`` order (inclusive of the row), per ``partition_by``.

    Same plan as :func:`row_index`: sampled range buckets over the whole sort key, a window
    inside each bucket and per-bucket offsets from a small aggregate, so neither one key
    nor the absence of a partition key puts all rows in one task. The order should be total.
    """
    part = list(partition_by)
    order = [_spec(s) for s in order_by]
    keys = [(p, True) for p in part] + order
    if total is None:
        total = df.count()
    if buckets is None:
        buckets = max(1, min(MAX_BUCKETS, math.ceil(total / ROWS_PER_BUCKET)))
    bucket = "__bucket"
    if buckets > 1:
        dtypes = [df.schema[k].dataType for k, _ in keys]
        bounds = range_boundaries(df, keys, buckets, total)
        with_bucket = df.withColumn(bucket, _bucket_expr(keys, dtypes, bounds))
    else:
        with_bucket = df.withColumn(bucket, F.lit(0))
    inside = Window.partitionBy(bucket, *part).orderBy(*sort_columns(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = with_bucket.withColumns({f"__l_{c}": F.sum(c).over(inside) for c in cols})
    if buckets == 1 and not part:
        # One bucket of at most ROWS_PER_BUCKET rows: the running sums need no offsets.
        return local.withColumnsRenamed({f"__l_{c}": f"{c}{suffix}" for c in cols}).drop(bucket)
    sums = with_bucket.groupBy(*part, bucket).agg(*[F.sum(c).alias(f"__s_{c}") for c in cols])
    earlier = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*part, bucket, *[F.coalesce(F.sum(f"__s_{c}").over(earlier), F.lit(0)).alias(f"__o_{c}")
                                           for c in cols])
    offsets = offsets.withColumnsRenamed({c: f"__k_{c}" for c in part + [bucket]})
    joined = local.join(F.broadcast(offsets) if not part else offsets,
                        [local[c].eqNullSafe(F.col(f"__k_{c}")) for c in part + [bucket]], "inner")
    out = joined.withColumns({f"{c}{suffix}": F.col(f"__o_{c}") + F.col(f"__l_{c}") for c in cols})
    return out.drop(bucket, *[f"__k_{c}" for c in part + [bucket]], *[f"__l_{c}" for c in cols],
                    *[f"__o_{c}" for c in cols])
