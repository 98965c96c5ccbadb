"""Read a folder of periodic exports whose column names drift between periods.

Exports land as one Parquet folder per period (``<tag>=<value>/``). Spark's partition
discovery turns the folder names into the tag column and ``mergeSchema`` unions the
column sets, so each spelling of a column appears once; :func:`read_tagged` then folds
every known alias into its canonical name. One scan reads all periods in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_tagged(spark: SparkSession, root: str, tag: str, aliases: dict[str, str],
                columns: list[str] | None = None) -> DataFrame:
    """All exports under ``root``, with ``aliases`` (old name -> canonical name) merged and ``tag`` kept.

    ``columns`` fixes the output order (the tag comes last).
    """
    df = spark.read.option("mergeSchema", "true").parquet(root)
    canon: dict[str, list[str]] = {}
    for name in df.columns:
        if name == tag:
            continue
        canon.setdefault(aliases.get(name, name), []).append(name)
    merged = {c: (F.coalesce(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0]))
              for c, names in canon.items()}
    order = columns or list(merged)
    return df.select(*[merged[c].alias(c) for c in order], F.col(tag).cast("int").alias(tag))
