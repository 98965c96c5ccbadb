"""Readers for text exports: CSV, other delimiters, fixed-width lines and whole text files.

Schemas are declared when known (no inference pass over the data); files are split and read
in parallel by Spark's file sources. Each reader returns a plain DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             header: bool = True, multiline: bool = False) -> DataFrame:
    """CSV with quoted fields (inner quotes doubled); types inferred only when no schema is given."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("quote", '"') \
        .option("escape", '"').option("multiLine", str(multiline).lower())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", names: Sequence[str] | None = None,
                   schema: T.StructType | str | None = None) -> DataFrame:
    """Delimited text (tab by default); with ``names`` the files have no header row."""
    if names is not None and schema is None:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return read_csv(spark, path, schema=schema, sep=sep, header=names is None)


def read_fixed_width(spark: SparkSession, path: str, widths: Sequence[int], names: Sequence[str],
                     types: Sequence[str] | None = None) -> DataFrame:
    """Cut each line at fixed widths, trim the pieces and cast them (NULL where a cast fails)."""
    lines = spark.read.text(path)
    cols, start = [], 1
    for i, (w, n) in enumerate(zip(widths, names)):
        piece = F.trim(F.substring("value", start, w))
        piece = F.when(piece != "", piece)
        if types is not None and types[i] != "string":
            piece = piece.try_cast(types[i])
        cols.append(piece.alias(n))
        start += w
    return lines.select(*cols)


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One row per line (or per file with ``whole``) with the source file path."""
    df = spark.read.text(path, wholetext=whole)
    return df.select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"))
