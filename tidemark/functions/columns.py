"""Column functions whose Spark defaults differ from what analysts expect.

Two-digit years pivot into the right century, integer division and remainder floor like
Python, several text formats may appear in one column, and array columns get the
element-wise arithmetic, reshaping and projection that vector data needs. All are built-in
expressions, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(c, formats: Sequence[str], century_pivot: int | None = 69) -> Column:
    """First format (Spark pattern) that parses the text, as a timestamp; NULL when none does.

    With a two-digit-year pattern (``yy``), years at or above ``century_pivot`` land in the 1900s
    and the rest in the 2000s, as C and Python ``%y`` do (Spark alone would give 2069..2099).
    """
    parsed = F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(f)) for f in formats])
    if century_pivot is None or not any("yy" in f and "yyyy" not in f for f in formats):
        return parsed
    yr = F.year(parsed)
    return F.when(yr >= 2000 + century_pivot, parsed - F.expr("INTERVAL '100' YEAR")).otherwise(parsed)


def date_parts(c) -> dict[str, Column]:
    """Date, year, month, day and epoch microseconds (UTC) of a timestamp column."""
    c = _col(c)
    return {"date": F.to_date(c), "year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c),
            "epoch_micros": F.unix_micros(c.cast("timestamp"))}


def floor_div(a, b) -> Column:
    """Integer division rounding toward minus infinity (NULL when dividing by zero)."""
    return F.floor(F.try_divide(_col(a), _col(b))).cast("long")


def floor_mod(a, b) -> Column:
    """Remainder with the divisor's sign, so a = b * floor_div(a, b) + floor_mod(a, b)."""
    a, b = _col(a), _col(b)
    r = F.try_mod(a, b)
    return F.when((r != 0) & ((r < 0) != (b < 0)), r + b).otherwise(r)


def find(text, sub: str) -> Column:
    """0-based position of ``sub`` in the text, -1 when absent."""
    return F.instr(_col(text), sub) - 1


def element_wise(a, b, op: str) -> Column:
    """Element-wise arithmetic of two arrays, or of an array and a scalar (broadcast)."""
    ops = {"+": lambda x, y: x + y, "-": lambda x, y: x - y, "*": lambda x, y: x * y,
           "/": lambda x, y: F.try_divide(x, y)}
    fn = ops[op]
    a = _col(a)
    if isinstance(b, (int, float)):
        return F.transform(a, lambda x: fn(x, F.lit(b)))
    return F.zip_with(a, _col(b), fn)


def array_sum(a) -> Column:
    return F.aggregate(_col(a).cast("array<double>"), F.lit(0.0), lambda acc, v: acc + v)


def dot(a, b) -> Column:
    return array_sum(element_wise(a, b, "*"))


def reshape(a, rows: int, cols: int) -> Column:
    """A flat array as ``rows`` arrays of ``cols`` elements (row-major)."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda i: F.slice(_col(a), i * cols + 1, cols))


def transpose(m) -> Column:
    """Transpose of a rectangular array of arrays."""
    m = _col(m)
    return F.transform(F.sequence(F.lit(1), F.size(F.element_at(m, 1))),
                       lambda j: F.transform(m, lambda row: F.element_at(row, j)))


def project(a, matrix: Sequence[Sequence[float]]) -> Column:
    """Vector times a small constant matrix (len(a) x k): k dot products as literals."""
    k = len(matrix[0]) if matrix else 0
    cols = [[float(row[j]) for row in matrix] for j in range(k)]
    return F.array(*[dot(a, F.array(*[F.lit(v) for v in col])) for col in cols])


def argsort(a) -> Column:
    """0-based positions that would sort the array ascending (stable)."""
    a = _col(a)
    pairs = F.transform(a, lambda v, i: F.struct(v.alias("v"), i.alias("i")))
    return F.transform(F.array_sort(pairs), lambda s: s["i"])
