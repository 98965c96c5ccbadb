"""Incremental jobs over arriving invoice lines: a streaming daily revenue table and invoice upserts.

Both keep their progress in the shared state folder so a restarted job neither loses nor
double counts lines. The stream writes each micro-batch's partial aggregates to a folder
named by its batch id (a replayed batch overwrites its own folder, so replays are
idempotent) and republishes the running result. The upsert job merges batches of lines
cut by arrival time into a stored invoice table keyed by invoice_no, remembering the last
merged arrival time; exact re-deliveries are recognised by a hash of the whole line.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parsing import US_DATETIME, line_amount, parse_date
from tidemark.session import state_dir
from tidemark.sources.tables import RETAIL_LINES_SCHEMA, table_path


def _key(path: str) -> str:
    return hashlib.md5(os.path.abspath(path).encode("utf-8")).hexdigest()


def _line_stream(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.readStream.schema(RETAIL_LINES_SCHEMA)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def daily_partials(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (sale_date, country): revenue and line count; and the distinct invoices of each day and country."""
    day = lines.select(parse_date("invoice_date", US_DATETIME).alias("sale_date"), "country", "invoice_no",
                       line_amount().alias("amount"))
    sums = day.groupBy("sale_date", "country").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    invoices = day.select("sale_date", "country", "invoice_no").distinct()
    return sums, invoices


def daily_result(sums: DataFrame, invoices: DataFrame) -> DataFrame:
    totals = sums.groupBy("sale_date", "country").agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                                                     F.sum("lines").cast("long").alias("lines"))
    counts = invoices.distinct().groupBy("sale_date", "country").agg(F.count(F.lit(1)).alias("invoices"))
    return totals.join(counts, ["sale_date", "country"], "left").select(
        "sale_date", "country", "revenue", "lines", F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"))


def stream_daily_revenue(spark: SparkSession, base: str, table: str = "daily_revenue") -> DataFrame:
    """Daily revenue, lines and distinct invoices per country, kept current as lines stream in.

    Late lines update their own day whenever they arrive (no watermark drops them).
    """
    path = table_path(base, "retail_lines")
    root = state_dir(spark, "streams", "daily_revenue", _key(path))
    parts = os.path.join(root, "batches")

    def merge(batch: DataFrame, batch_id: int) -> None:
        sums, invoices = daily_partials(batch)
        sums.write.mode("overwrite").parquet(os.path.join(parts, "sums", f"batch={batch_id}"))
        invoices.write.mode("overwrite").parquet(os.path.join(parts, "invoices", f"batch={batch_id}"))
        result = daily_result(spark.read.parquet(os.path.join(parts, "sums")),
                              spark.read.parquet(os.path.join(parts, "invoices")).drop("batch"))
        result.write.mode("overwrite").saveAsTable(table)

    query = (_line_stream(spark, path).writeStream.foreachBatch(merge)
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return daily_result(spark.read.parquet(os.path.join(parts, "sums")),
                        spark.read.parquet(os.path.join(parts, "invoices")).drop("batch"))


# ---------------------------------------------------------------- batch upserts keyed by invoice

STORED_LINE_SCHEMA = T.StructType(RETAIL_LINES_SCHEMA.fields + [T.StructField("line_hash", T.LongType())])
_VERSIONED = T.StructType(STORED_LINE_SCHEMA.fields + [T.StructField("v", T.IntegerType())])


def _line_hash() -> F.Column:
    return F.xxhash64(*[F.col(f.name) for f in RETAIL_LINES_SCHEMA.fields])


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Invoice rows from distinct lines: customer, country, date, line count, decimal total, last arrival."""
    return lines.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"), F.min("country").alias("country"),
        F.min(parse_date("invoice_date", US_DATETIME)).alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).cast("decimal(18,2)").alias("total"),
        F.max("received_at").alias("last_received_at"))


def add_totals(parts: DataFrame) -> DataFrame:
    """One row per invoice from the totals of separate sets of its lines."""
    return parts.groupBy("invoice_no").agg(
        *[F.min(c).alias(c) for c in ("customer_id", "country", "invoice_date")], F.sum("lines").alias("lines"),
        F.sum("total").cast("decimal(18,2)").alias("total"), F.max("last_received_at").alias("last_received_at"))


def merge_batch(store: str, version: int, batch: DataFrame) -> int:
    """Merge one batch of lines into the store; returns the new version number.

    New distinct lines (not stored by an earlier version; compared null-safely on the whole
    row and its hash) are written as the version's own folder of the line store. A repeated line
    has the same arrival time, so only stored lines from the batch's span of arrival times, and those
    without one, are compared. The totals of the new lines are added to those of their invoices, and the invoice
    table is written as a new version; stored lines are not totalled again. Redoing a version after a crash
    overwrites the same folders, so it never double counts.
    """
    spark = batch.sparkSession
    lines_dir = os.path.join(store, "lines")
    new_version = version + 1
    fresh = batch.dropDuplicates().withColumn("line_hash", _line_hash())
    if version > 0:
        span = batch.agg(F.min("received_at"), F.max("received_at"), F.count_if(F.col("received_at").isNull())).first()
        arrival = F.col("received_at")
        near = arrival.between(*[F.lit(t).cast("timestamp_ntz") for t in span[:2]]) if span[0] else F.lit(False)
        seen = spark.read.schema(_VERSIONED).parquet(lines_dir).filter(
            (F.col("v") < new_version) & (near | arrival.isNull() if span[2] else near)).drop("v")
        if not seen.isEmpty():
            same = [fresh[c].eqNullSafe(seen[c]) for c in STORED_LINE_SCHEMA.fieldNames()]
            fresh = fresh.join(seen, same, "left_anti")
    fresh.write.mode("overwrite").parquet(os.path.join(lines_dir, f"v={new_version}"))
    added = spark.read.schema(STORED_LINE_SCHEMA).parquet(os.path.join(lines_dir, f"v={new_version}"))
    out = invoice_totals(added.where(F.col("invoice_no").isNotNull()))
    if version > 0:
        out = add_totals(spark.read.parquet(os.path.join(store, "invoices", f"v={version}")).unionByName(out))
    out.write.mode("overwrite").parquet(os.path.join(store, "invoices", f"v={new_version}"))
    return new_version


def _progress(spark: SparkSession, store: str):
    path = os.path.join(store, "progress")
    try:
        row = spark.read.json(path).orderBy(F.col("version").desc()).first()
    except Exception:
        return 0, None
    return (int(row["version"]), row["last_received_at"]) if row else (0, None)


def _record(spark: SparkSession, store: str, version: int, last) -> None:
    spark.createDataFrame([(version, str(last))], "version long, last_received_at string").coalesce(1).write \
        .mode("append").json(os.path.join(store, "progress"))


def invoice_totals_upsert(spark: SparkSession, base: str, batches: int = 6) -> DataFrame:
    """Maintain invoice totals by merging lines batch by batch in arrival order.

    Batches are ranges of received_at (all lines of one arrival time fall in one batch). After
    each merge the version and last merged received_at are recorded, so a restarted job
    resumes after it; a replayed batch adds no new distinct lines and changes nothing. Lines without an
    arrival time are part of the first batch of every run.
    """
    path = table_path(base, "retail_lines")
    store = state_dir(spark, "upserts", "invoice_totals", _key(path))
    lines = spark.read.schema(RETAIL_LINES_SCHEMA).parquet(path)
    version, last = _progress(spark, store)
    pending = lines if last is None else lines.filter(
        (F.col("received_at") > F.lit(last).cast("timestamp_ntz")) | F.col("received_at").isNull())
    arrival = F.unix_micros(F.col("received_at").cast("timestamp"))
    qs = pending.select(arrival.alias("t")).approxQuantile(
        "t", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    edges = sorted(set(qs))
    bounds = [None] + edges + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        t = arrival
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        if lo is None:
            cond = cond | t.isNull()
        batch = pending.filter(cond)
        if batch.isEmpty():
            continue
        last = batch.agg(F.max("received_at")).first()[0] or last or "1970-01-01"
        version = merge_batch(store, version, batch)
        _record(spark, store, version, last)
    if version == 0:
        return invoice_totals(lines.limit(0))
    return spark.read.parquet(os.path.join(store, "invoices", f"v={version}")).select(
        "invoice_no", "customer_id", "country", "invoice_date", "lines", "total", "last_received_at")


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(strptime(split_part(invoice_date, ' ', 1), '%m/%d/%Y') AS DATE) AS sale_date, country,
  CAST(sum(round(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2)) AS DECIMAL(18,2)) AS revenue,
  count(*) AS lines, count(DISTINCT invoice_no) AS invoices
FROM retail_lines GROUP BY ALL
"""

INVOICE_TOTALS_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_lines)
SELECT invoice_no, min(customer_id) AS customer_id, min(country) AS country,
  min(CAST(strptime(split_part(invoice_date, ' ', 1), '%m/%d/%Y') AS DATE)) AS invoice_date, count(*) AS lines,
  CAST(sum(round(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(20,6)), 2)) AS DECIMAL(18,2)) AS total,
  max(received_at) AS last_received_at
FROM d GROUP BY invoice_no
"""
