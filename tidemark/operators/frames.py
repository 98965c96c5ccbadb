"""General DataFrame operators with the semantics analysts expect, expressed as Spark plans.

Missing data (flags, fills, interpolation), integrity checks (keys, references, column
rules), fan-out-safe joins, complete grids, reshaping, grouped statistics with explicit
tie rules, order-dependent slices and set operations. Every operator returns a lazy
DataFrame (or, for audits, a one-row DataFrame) and leaves planning to Catalyst; none of
them collects data to the driver except the bounded samples of the distributed row index.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordering import SortSpec, row_index

#: Rows that one task tells apart at a time, and the least number of parts while each has ``FEW_ROWS``.
PART_ROWS = 250_000
FEW_ROWS = 20_000
LEAST_PARTS = 16


def distinct_rows(df: DataFrame, total: int) -> DataFrame:
    """The different rows of ``df``, which has about ``total``.

    Rows are dealt out first, into parts that fit in a task's memory. ``distinct`` alone would begin with the rows of
    each input file, which hold few repeats but may be very many.
    """
    parts = max(1, math.ceil(total / PART_ROWS), min(LEAST_PARTS, total // FEW_ROWS))
    # Equal floating-point numbers can differ in their bits, so they do not decide the part.
    exact = [f.name for f in df.schema if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return (df.repartition(parts, *exact) if exact else df).distinct()


# ---------------------------------------------------------------- missing data


def flag_missing(df: DataFrame, cols: Sequence[str], sentinels: Sequence = ()) -> DataFrame:
    """Replace NaN and sentinel values by NULL and add a ``<col>_missing`` flag per column.

    Numeric sentinels apply to numeric columns and text sentinels to text columns only.
    """
    out = df
    for c in cols:
        dtype = df.schema[c].dataType
        is_float = isinstance(dtype, (T.DoubleType, T.FloatType))
        is_text = isinstance(dtype, T.StringType)
        cond = F.col(c).isNull()
        if is_float:
            cond = cond | F.isnan(c)
        fitting = [v for v in sentinels if isinstance(v, str) == is_text and not isinstance(v, bool)]
        if fitting:
            cond = cond | F.col(c).isin(fitting)
        out = out.withColumns({f"{c}_missing": cond, c: F.when(~cond, F.col(c))})
    return out


def missing_counts(df: DataFrame, cols: Sequence[str], sentinels: Sequence = ()) -> DataFrame:
    """One row: the number of missing values (NULL, NaN or sentinel) per column."""
    flagged = flag_missing(df, cols, sentinels)
    return flagged.agg(*[F.count_if(F.col(f"{c}_missing")).alias(c) for c in cols])


def fill_directional(df: DataFrame, col: str, keys: Sequence[str], order_by: Sequence[str],
                     direction: str = "forward", name: str | None = None) -> DataFrame:
    """Carry the last (forward) or next (backward) present value over gaps within each series."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    if direction == "forward":
        val = F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        val = F.first(col, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return df.withColumn(name or col, val)


def interpolate(df: DataFrame, col: str, keys: Sequence[str], order_by: Sequence[str],
                name: str | None = None) -> DataFrame:
    """Linear fill by row position between neighbouring readings of each series.

    Leading gaps stay NULL; trailing gaps repeat the last reading.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    df = df.withColumn("__pos", F.row_number().over(w))
    have = F.col(col).isNotNull()
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    df = df.withColumns({"__pv": F.last(col, ignorenulls=True).over(before),
                         "__pp": F.last(F.when(have, F.col("__pos")), ignorenulls=True).over(before),
                         "__nv": F.first(col, ignorenulls=True).over(after),
                         "__np": F.first(F.when(have, F.col("__pos")), ignorenulls=True).over(after)})
    line = F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (F.col("__pos") - F.col("__pp")) / (
        F.col("__np") - F.col("__pp"))
    filled = F.when(have, F.col(col)).when(F.col("__nv").isNotNull() & F.col("__pv").isNotNull(), line) \
        .otherwise(F.col("__pv"))
    return df.withColumn(name or col, filled).drop("__pos", "__pv", "__pp", "__nv", "__np")


# ---------------------------------------------------------------- integrity


def check_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys (NULL is a value) and rows beyond the first of each key."""
    per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__c"))
    return per.agg(F.sum("__c").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                   F.sum(F.col("__c") - 1).alias("duplicate_rows"))


def check_foreign_key(df: DataFrame, parent: DataFrame, on: Sequence[str],
                      parent_on: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose (composite) key has no parent; rows with any NULL key part pass."""
    parent_on = list(parent_on or on)
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_on, on)]).distinct()
    complete = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    return df.filter(complete).join(keys, list(on), "left_anti")


def check_columns(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row with the number of rows breaking each named rule (a NULL rule result does not break it)."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])


# ---------------------------------------------------------------- joins


def flag_membership(df: DataFrame, right: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1 when the key exists in ``right``, else 0 (no fan-out: keys are made distinct)."""
    keys = right.select(*on).distinct().withColumn("__hit", F.lit(1))
    return df.join(keys, list(on), "left").withColumn(name, F.coalesce("__hit", F.lit(0)).cast("int")).drop("__hit")


def join_aggregates(facts: dict[str, tuple[DataFrame, list[Column]]], key: Sequence[str],
                    how: str = "full") -> DataFrame:
    """Reduce each fact table to ``key`` with its own aggregates, then join the results.

    Aggregating before joining keeps one-to-many joins from multiplying any measure.
    """
    out = None
    for _, (df, aggs) in facts.items():
        reduced = df.groupBy(*key).agg(*aggs)
        out = reduced if out is None else out.join(reduced, list(key), how)
    return out


def join_full(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Chain full outer joins on the same key columns (keys are merged, not duplicated)."""
    return functools.reduce(lambda a, b: a.join(b, list(on), "full"), frames)


def aligned_arithmetic(df: DataFrame, right: DataFrame, key: Sequence[str], cols: Sequence[str],
                       op: str = "*", right_col: str = "factor") -> DataFrame:
    """Combine ``cols`` with a keyed series; keys are unioned and missing partners give NULL."""
    j = df.join(right.select(*key, right_col), list(key), "full")
    ops = {"*": lambda a, b: a * b, "/": lambda a, b: F.try_divide(a, b), "+": lambda a, b: a + b,
           "-": lambda a, b: a - b}
    return j.select(*key, *[ops[op](F.col(c), F.col(right_col)).alias(c) for c in cols])


MAX_GRID_LEVELS = 10_000


def complete_grid(df: DataFrame, row_keys: Sequence[str], level: str, measures: dict[str, object],
                  max_levels: int = MAX_GRID_LEVELS) -> DataFrame:
    """Every (row key, level) combination, absent ones added with ``measures`` filled.

    The levels of ``level`` (a bounded dimension such as quarters or regions) are read once
    and checked against ``max_levels``; each distinct row key is then exploded over them and
    left-joined to the data, so the grid grows with the row keys only.
    """
    levels = [r[0] for r in df.select(level).distinct().limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{level} has more than {max_levels} levels")
    dtype = df.schema[level].dataType
    grid = df.select(*row_keys).distinct().withColumn(level, F.explode(F.array(*[F.lit(v).cast(dtype) for v in levels])))
    return grid.join(df, [*row_keys, level], "left").na.fill(measures)


# ---------------------------------------------------------------- grouped statistics


def mode(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-NULL value per group; the smallest value wins ties."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(*by).agg(F.min_by(col, F.struct(-F.col("__n"), F.col(col))).alias(col))


def arg_extreme(df: DataFrame, value: str, ident: str, by: Sequence[str] = (), largest: bool = True) -> DataFrame:
    """Per group, the id of the row with the largest (or smallest) value; the smallest id wins ties."""
    v = -F.col(value) if largest else F.col(value)
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.min_by(ident, F.struct(v, F.col(ident))).alias(ident), (F.max if largest else F.min)(value).alias(value))


def cov_corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long table (x, y, n, covariance, correlation) on pairwise complete rows, sample divisor.

    Correlation is built from ``covar_samp`` and the pairwise standard deviations so a constant
    column yields NULL instead of failing under ANSI mode.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            tag = f"{i}_{len(pairs)}"
            aggs += [F.count_if(both).alias(f"n{tag}"), F.covar_samp(xa, xb).alias(f"c{tag}"),
                     F.stddev_samp(xa).alias(f"sa{tag}"), F.stddev_samp(xb).alias(f"sb{tag}")]
            pairs.append((a, b, tag))
    wide = df.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        corr = F.when((F.col(f"sa{tag}") > 0) & (F.col(f"sb{tag}") > 0),
                      F.col(f"c{tag}") / (F.col(f"sa{tag}") * F.col(f"sb{tag}")))
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n{tag}").alias("n"),
                             F.col(f"c{tag}").alias("covariance"), corr.alias("correlation")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"n{tag}").alias("n"),
                                 F.col(f"c{tag}").alias("covariance"), corr.alias("correlation")))
    return wide.select(F.inline(F.array(*rows)))


def crosstab(df: DataFrame, rows: Sequence[str], col: str, normalize: str | None = None,
             value: str | None = None) -> DataFrame:
    """Long cross-tabulation: count (or mean of ``value``) per cell, optionally as row/column/total shares."""
    cells = df.groupBy(*rows, col).agg(F.count(F.lit(1)).alias("count"),
                                       *( [F.avg(value).alias("mean")] if value else []))
    if normalize is None:
        return cells
    if normalize == "index":
        tot = cells.groupBy(*rows).agg(F.sum("count").alias("__t"))
        return cells.join(tot, list(rows)).withColumn("share", F.col("count") / F.col("__t")).drop("__t")
    if normalize == "columns":
        tot = cells.groupBy(col).agg(F.sum("count").alias("__t"))
        return cells.join(tot, col).withColumn("share", F.col("count") / F.col("__t")).drop("__t")
    total = cells.agg(F.sum("count")).first()[0] or 0
    return cells.withColumn("share", F.col("count") / F.lit(total) if total else F.lit(None).cast("double"))


def collect_group(df: DataFrame, keys: Sequence[str], col: str, order_by: str | None = None,
                  sep: str | None = None) -> DataFrame:
    """Per group, the values of ``col`` as an ordered list (or a joined string with ``sep``).

    A group's list is as long as the group: use for bounded groups (a conversation, an order).
    """
    order = order_by or col
    items = F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v")))),
                        lambda s: s["v"])
    out = df.groupBy(*keys).agg(items.alias(col))
    if sep is not None:
        out = out.withColumn(col, F.array_join(F.transform(col, lambda v: v.cast("string")), sep))
    return out


# ---------------------------------------------------------------- series


def lag_diff(df: DataFrame, col: str, keys: Sequence[str], order_by: Sequence[str], n: int = 1) -> DataFrame:
    """Previous value ``n`` rows back and the difference (days for dates)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    prev = F.lag(col, n).over(w)
    is_date = df.schema[col].dataType.simpleString() == "date"
    diff = F.datediff(F.col(col), prev) if is_date else F.col(col) - prev
    return df.withColumns({f"{col}_prev": prev, f"{col}_diff": diff})


def pct_change(df: DataFrame, col: str, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Change against the last known earlier value; NULL where the value itself is missing."""
    w = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(col, ignorenulls=True).over(w)
    return df.withColumn(f"{col}_pct_change", F.when(F.col(col).isNotNull(),
                                                     F.try_divide(F.col(col) - prev, prev)))


# ---------------------------------------------------------------- order, slices and sets


def slice_rows(df: DataFrame, order_by: Sequence[SortSpec], start: int = 0, stop: int | None = None,
               step: int = 1) -> DataFrame:
    """Rows at 0-based positions start, start+step, ... below stop, in ``order_by`` order (total order)."""
    idx = row_index(df, order_by, name="__p")
    cond = (F.col("__p") >= start) & (F.pmod(F.col("__p") - start, F.lit(step)) == 0)
    if stop is not None:
        cond = cond & (F.col("__p") < stop)
    return idx.filter(cond).drop("__p")


def repeat_rows(df: DataFrame, times) -> DataFrame:
    """Each row repeated a constant number of times or the number in a column (0 or NULL drops it)."""
    n = F.lit(times) if isinstance(times, int) else F.coalesce(F.col(times), F.lit(0))
    return df.withColumn("__r", F.explode(F.array_repeat(F.lit(1), F.greatest(n, F.lit(0))))).drop("__r")


def union_distinct(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Positional UNION removing duplicate rows."""
    return functools.reduce(lambda a, b: a.union(b), others, df).distinct()


def concat_rows(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Append by column name keeping duplicates; columns missing on one side become NULL."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, df)


def except_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present on the left only."""
    return df.select(*keys).distinct().subtract(other.select(*keys).distinct())


def intersect_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).intersect(other.select(*keys))


def concat_columns(df: DataFrame, other: DataFrame, order_by: Sequence[SortSpec],
                   other_order_by: Sequence[SortSpec]) -> DataFrame:
    """Place two tables side by side by row position (each in its own total order); unmatched positions pad."""
    a = row_index(df, order_by, name="__p")
    b = row_index(other, other_order_by, name="__p")
    return a.join(b, "__p", "full").orderBy("__p").drop("__p")


# ---------------------------------------------------------------- reshaping


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "variable", value: str = "value",
         drop_null: bool = False) -> DataFrame:
    """Wide to long in one scan; NULL cells kept unless ``drop_null``."""
    out = df.unpivot(list(ids), list(values), var, value)
    return out.filter(F.col(value).isNotNull()) if drop_null else out


def melt_groups(df: DataFrame, ids: Sequence[str], stubs: Sequence[str], suffixes: Sequence[str],
                suffix_name: str = "suffix") -> DataFrame:
    """Melt families of columns ``<stub><suffix>`` into one row per suffix with one column per stub."""
    structs = [F.struct(F.lit(s).alias(suffix_name), *[F.col(f"{stub}{s}").alias(stub) for stub in stubs])
               for s in suffixes]
    return df.select(*ids, F.inline(F.array(*structs)))


def pivot(df: DataFrame, index: Sequence[str], col: str, value: str, levels: Sequence, agg: str = "max",
          fill=None) -> DataFrame:
    """Long to wide with explicit levels (no extra pass to find them); duplicate cells are aggregated."""
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg, "count": F.count, "first": F.min}[agg]
    out = df.groupBy(*index).pivot(col, list(levels)).agg(fn(value))
    return out.na.fill(fill) if fill is not None else out
