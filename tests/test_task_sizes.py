"""Jobs whose tasks stay small on large tables, on rows made up for the test."""

import datetime
import glob

import numpy as np
from tidemark.plans import  retail
from tidemark.plans.lookups import resolve_tool_calls
from tidemark.sources.tables import RETAIL_LINES_SCHEMA
from tidemark.streaming import retail as streaming


def lines(spark, n, start=0):
    day = datetime.datetime(2017, 1, 1)
    return spark.createDataFrame([(f"{i // 3}", f"s{i}", 'a "cup",\nblue ', 2, "1/2/2017 8:05", 1.5, i, "UK", day + datetime.timedelta(days=i))
                                  for i in range(start, start + n)], RETAIL_LINES_SCHEMA)
def test_calls_without_a_key_are_not_joined(spark):
    calls = spark.createDataFrame([(1, "find", '{"key": "a"}'), (2, "find", "[]"), (3, "find", '{"how": "x"}'), (4, "other", '{"key": "a"}'),
                                   (5, "find", '{"key": "a", "how": "y"}'), (1, "find", '{"key": "a"}')], "call_id int, name string, arguments string")
    specs = spark.createDataFrame([("find", "key", True, None), ("find", "how", False, ["x"])],
                                  "name string, field string, required boolean, allowed array<string>")
    answers = spark.createDataFrame([("find", "a", "yes")], "name string, key string, answer string")
    found = resolve_tool_calls(calls, specs, answers)
    assert sorted((r.call_id, r.error, r.answer) for r in found.collect()) == [
        (1, None, "yes"), (2, "arguments are not a JSON object", None), (3, "missing key", None), (4, "unknown tool", None),
        (5, "bad value for how", None)]
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()


def test_later_batches_do_not_total_stored_lines_again(spark, tmp_path, monkeypatch):
    totalled = []
    real = streaming.invoice_totals
    monkeypatch.setattr(streaming, "invoice_totals", lambda df: totalled.append(df.count()) or real(df))
    version = streaming.merge_batch(str(tmp_path), 0, lines(spark, 31))
    version = streaming.merge_batch(str(tmp_path), version, lines(spark, 9, start=31))
    version = streaming.merge_batch(str(tmp_path), version, lines(spark, 12, start=25))
    assert totalled == [31, 9, 0]
    rows = {r.invoice_no: r for r in spark.read.parquet(str(tmp_path / "invoices" / f"v={version}")).collect()}
    assert len(rows) == 14 and rows["10"].lines == 3 and float(rows["10"].total) == 9 and rows["10"].customer_id == 30


def test_csv_files_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(retail, "CSV_FILE_ROWS", 40)
    df = lines(spark, 200).coalesce(1)
    retail.write_csv(df, str(tmp_path / "csv"))
    assert len(glob.glob(str(tmp_path / "csv" / "*.csv"))) == 5
    assert sorted(retail.read_csv(spark, str(tmp_path / "csv"), RETAIL_LINES_SCHEMA).collect()) == sorted(df.collect())
