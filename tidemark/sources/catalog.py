"""Tables in the catalog: create with declared columns and defaults, insert rows, materialise, define views.

These are Spark SQL statements on Parquet tables; rows inserted without some columns get
the column defaults declared at creation, as in a warehouse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_table(spark: SparkSession, name: str, columns: Sequence[tuple[str, str, str | None]],
                 replace: bool = False) -> None:
    """CREATE TABLE name (col type [DEFAULT expr], ...) USING parquet; drops an old one with ``replace``."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    cols = ", ".join(f"{_quote(c)} {t}" + (f" DEFAULT {d}" if d is not None else "") for c, t, d in columns)
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING parquet")


def insert_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """INSERT INTO name (the frame's columns) — columns not given take their declared defaults."""
    view = f"__insert_{abs(hash((name, tuple(df.columns))))}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(_quote(c) for c in df.columns)
    spark.sql(f"INSERT INTO {_quote(name)} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def materialize(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """CREATE TABLE AS SELECT: store the frame as a catalog table and continue from the stored copy."""
    df.write.mode("overwrite" if replace else "errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """A named query re-evaluated on every use."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
