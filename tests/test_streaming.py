"""Incremental invoice upserts do not depend on batch cuts or replays; the revenue stream equals batch."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tidemark.sources.tables import read_table
from tidemark.streaming import retail as streaming
from tests.oracle import assert_same


def _copy(small, scratch):
    os.makedirs(scratch, exist_ok=True)
    shutil.copy(os.path.join(small, "retail_lines.parquet"), os.path.join(scratch, "retail_lines.parquet"))
    return scratch


def test_upsert_independent_of_batches(spark, small):
    scratch = tempfile.mkdtemp(prefix="upsert-")
    one = streaming.invoice_totals_upsert(spark, _copy(small, os.path.join(scratch, "a")), batches=1)
    many = streaming.invoice_totals_upsert(spark, _copy(small, os.path.join(scratch, "b")), batches=5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    replay = streaming.invoice_totals_upsert(spark, os.path.join(scratch, "b"), batches=5)
    assert sorted(map(tuple, replay.collect())) == sorted(map(tuple, many.collect()))
    assert_same(many, small, streaming.INVOICE_TOTALS_UPSERT_SQL)


def test_merge_replay_changes_nothing(spark, small):
    scratch = tempfile.mkdtemp(prefix="merge-")
    lines = spark.read.schema(streaming.RETAIL_LINES_SCHEMA).parquet(os.path.join(small, "retail_lines.parquet"))
    v1 = streaming.merge_batch(scratch, 0, lines)
    v2 = streaming.merge_batch(scratch, v1, lines)
    a = spark.read.parquet(os.path.join(scratch, "invoices", f"v={v1}"))
    b = spark.read.parquet(os.path.join(scratch, "invoices", f"v={v2}"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_daily_revenue_stream_equals_batch(spark, small):
    scratch = _copy(small, tempfile.mkdtemp(prefix="stream-"))
    got = streaming.stream_daily_revenue(spark, scratch)
    assert_same(got, small, streaming.STREAM_DAILY_REVENUE_SQL)
    again = streaming.stream_daily_revenue(spark, scratch)
    assert_same(again, small, streaming.STREAM_DAILY_REVENUE_SQL)


def test_upsert_keeps_lines_without_arrival_time(spark, small, tmp_path):
    lines = read_table(spark, small, "retail_lines").withColumn(
        "received_at", F.when(F.xxhash64("invoice_no") % 5 != 0, F.col("received_at")))
    lines.write.parquet(f"{tmp_path}/retail_lines.parquet")
    totals = streaming.invoice_totals_upsert(spark, str(tmp_path), batches=2).select("invoice_no", "lines", "total")
    want = streaming.invoice_totals(lines.distinct()).select("invoice_no", "lines", "total")
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, want.collect()))
