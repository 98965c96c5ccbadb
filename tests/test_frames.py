"""General operators against pandas or plain Python on small made-up rows, odd rows included."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.functions import columns as C
from tidemark.operators import frames
from tidemark.sources import files


def _series(spark):
    rows = [("a", 1, None), ("a", 2, 1.0), ("a", 3, None), ("a", 4, None), ("a", 5, 4.0), ("a", 6, None),
            ("b", 1, 2.0), ("b", 2, None), ("c", 1, None)]
    return spark.createDataFrame(rows, "k string, t int, v double")


def test_fills_and_interpolation(spark):
    df = _series(spark)
    fwd = {(r["k"], r["t"]): r["v"] for r in frames.fill_directional(df, "v", ["k"], ["t"]).collect()}
    bwd = {(r["k"], r["t"]): r["v"] for r in frames.fill_directional(df, "v", ["k"], ["t"], "backward").collect()}
    lin = {(r["k"], r["t"]): r["v"] for r in frames.interpolate(df, "v", ["k"], ["t"]).collect()}
    assert fwd[("a", 1)] is None and fwd[("a", 4)] == 1.0 and fwd[("a", 6)] == 4.0 and fwd[("b", 2)] == 2.0
    assert bwd[("a", 1)] == 1.0 and bwd[("a", 3)] == 4.0 and bwd[("a", 6)] is None
    assert lin[("a", 1)] is None and lin[("a", 3)] == 2.0 and lin[("a", 4)] == 3.0 and lin[("a", 6)] == 4.0
    assert lin[("c", 1)] is None


def test_missing_flags_and_checks(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (2, -9.0, None), (2, 3.0, "y"), (None, None, "y")],
                               "id int, v double, s string")
    counts = frames.missing_counts(df, ["v", "s"], sentinels=[-9.0]).first()
    assert counts["v"] == 3 and counts["s"] == 1
    key = frames.check_key(df, ["id"]).first()
    assert (key["rows"], key["distinct_keys"], key["duplicate_rows"]) == (4, 3, 1)
    parent = spark.createDataFrame([(1,)], "id int")
    assert sorted(r["id"] for r in frames.check_foreign_key(df, parent, ["id"]).collect()) == [2, 2]
    rules = frames.check_columns(df, {"positive": F.col("v") > 0, "short": F.length("s") <= 0}).first()
    assert rules["positive"] == 2 and rules["short"] == 0


def test_mode_arg_extreme_and_membership(spark):
    df = spark.createDataFrame([("g", 3, 10), ("g", 1, 10), ("g", 3, 5), ("g", 1, 7), ("h", None, 1)],
                               "g string, v int, id int")
    assert {r["g"]: r["v"] for r in frames.mode(df, "v", ["g"]).collect()} == {"g": 1}
    top = {r["g"]: (r["v"], r["id"]) for r in frames.arg_extreme(df, "id", "v", ["g"]).collect()}
    assert top["g"] == (1, 10)
    right = spark.createDataFrame([(3,), (3,)], "v int")
    flags = sorted((r["v"] or -1, r["in_right"]) for r in frames.flag_membership(df, right, ["v"], "in_right").collect())
    assert flags == [(-1, 0), (1, 0), (1, 0), (3, 1), (3, 1)]


def test_cov_corr_matches_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.normal(size=50), "b": rng.normal(size=50), "c": np.ones(50)})
    pdf.loc[3, "a"] = None
    got = {(r["x"], r["y"]): r for r in frames.cov_corr_matrix(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()}
    assert math.isclose(got[("a", "b")]["covariance"], pdf[["a", "b"]].dropna().cov().iloc[0, 1], rel_tol=1e-9)
    assert math.isclose(got[("b", "a")]["correlation"], pdf[["a", "b"]].dropna().corr().iloc[0, 1], rel_tol=1e-9)
    assert got[("a", "c")]["correlation"] is None


def test_reshape_grid_slices_and_sets(spark):
    wide = spark.createDataFrame([(1, 10.0, None), (2, 20.0, 21.0)], "id int, m1 double, m2 double")
    long = frames.melt(wide, ["id"], ["m1", "m2"])
    assert long.count() == 4 and frames.melt(wide, ["id"], ["m1", "m2"], drop_null=True).count() == 3
    back = {r["id"]: (r["m1"], r["m2"]) for r in frames.pivot(long, ["id"], "variable", "value", ["m1", "m2"]).collect()}
    assert back == {1: (10.0, None), 2: (20.0, 21.0)}
    fam = spark.createDataFrame([(1, 1.0, 2.0, "x", "y")], "id int, p1 double, p2 double, q1 string, q2 string")
    grouped = sorted(tuple(r) for r in frames.melt_groups(fam, ["id"], ["p", "q"], ["1", "2"]).collect())
    assert grouped == [(1, "1", 1.0, "x"), (1, "2", 2.0, "y")]
    facts = spark.createDataFrame([("a", "q1", 1), ("b", "q2", 2)], "k string, q string, n int")
    grid = sorted(tuple(r) for r in frames.complete_grid(facts, ["k"], "q", {"n": 0}).collect())
    assert grid == [("a", "q1", 1), ("a", "q2", 0), ("b", "q1", 0), ("b", "q2", 2)]
    nums = spark.range(20).withColumnRenamed("id", "x")
    assert [r["x"] for r in frames.slice_rows(nums, ["x"], 3, 15, 4).orderBy("x").collect()] == [3, 7, 11]
    assert frames.repeat_rows(nums.limit(3), 2).count() == 6
    assert frames.union_distinct(nums, nums).count() == 20
    assert frames.except_keys(nums, nums.filter("x < 5"), ["x"]).count() == 15
    assert frames.intersect_keys(nums, nums.filter("x < 5"), ["x"]).count() == 5
    side = frames.concat_columns(nums.filter("x < 3"), nums.filter("x < 2").withColumnRenamed("x", "y"), ["x"], ["y"])
    assert sorted((r["x"], r["y"] if r["y"] is not None else -1) for r in side.collect()) == [(0, 0), (1, 1), (2, -1)]


def test_column_functions(spark):
    df = spark.createDataFrame([("7/4/69", -7, 3), ("12/31/68", 7, -3), ("bad", 6, 0)], "d string, a int, b int")
    rows = df.select(C.parse_datetime("d", ["M/d/yy"]).alias("t"), C.floor_div("a", "b").alias("q"),
                     C.floor_mod("a", "b").alias("r")).collect()
    assert rows[0]["t"].year == 1969 and rows[1]["t"].year == 2068 and rows[2]["t"] is None
    assert (rows[0]["q"], rows[0]["r"]) == (-7 // 3, -7 % 3)
    assert (rows[1]["q"], rows[1]["r"]) == (7 // -3, 7 % -3)
    arr = spark.createDataFrame([([3.0, 1.0, 2.0, 0.0],)], "a array<double>")
    r = arr.select(C.reshape("a", 2, 2).alias("m"), C.transpose(C.reshape("a", 2, 2)).alias("t"),
                   C.project("a", [[1, 0], [0, 1], [1, 1], [0, 0]]).alias("p"), C.argsort("a").alias("s"),
                   C.element_wise("a", 2.0, "*").alias("e")).first()
    assert [list(x) for x in r["m"]] == [[3.0, 1.0], [2.0, 0.0]]
    assert [list(x) for x in r["t"]] == [[3.0, 2.0], [1.0, 0.0]]
    assert list(r["p"]) == [5.0, 3.0] and list(r["s"]) == [3, 1, 2, 0] and list(r["e"]) == [6.0, 2.0, 4.0, 0.0]


def test_file_readers(spark):
    folder = tempfile.mkdtemp(prefix="readers-")
    # Made-up export lines for the test.
    with open(os.path.join(folder, "fixed.txt"), "w") as fh:
        fh.write("001 alpha  12.5\n002 beta   xx  \n")
    with open(os.path.join(folder, "tabs.tsv"), "w") as fh:
        fh.write("1\tx, y\n2\t\"q\"\"t\"\n")
    fixed = files.read_fixed_width(spark, os.path.join(folder, "fixed.txt"), [3, 7, 6], ["id", "name", "v"],
                                   ["int", "string", "double"]).collect()
    assert [(r["id"], r["name"], r["v"]) for r in fixed] == [(1, "alpha", 12.5), (2, "beta", None)]
    tabs = files.read_delimited(spark, os.path.join(folder, "tabs.tsv"), names=["id", "text"]).collect()
    assert [r["text"] for r in tabs] == ["x, y", 'q"t']
    text = files.read_text(spark, os.path.join(folder, "fixed.txt"), whole=True).first()
    assert text["text"].count("\n") == 2 and text["path"].endswith("fixed.txt")


def test_crosstab_groups_and_joins(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("a", "y", 5.0), ("b", "x", 2.0)],
                               "r string, c string, v double")
    idx = {(r["r"], r["c"]): r["share"] for r in frames.crosstab(df, ["r"], "c", "index").collect()}
    assert np.isclose(idx[("a", "y")], 2 / 3) and np.isclose(idx[("b", "x")], 1.0)
    col = {(r["r"], r["c"]): r["share"] for r in frames.crosstab(df, ["r"], "c", "columns").collect()}
    assert np.isclose(col[("a", "x")], 0.5)
    tot = {(r["r"], r["c"]): r["share"] for r in frames.crosstab(df, ["r"], "c", "all").collect()}
    assert np.isclose(sum(tot.values()), 1.0)
    means = {(r["r"], r["c"]): r["mean"] for r in frames.crosstab(df, ["r"], "c", value="v").collect()}
    assert means[("a", "y")] == 4.0
    lists = {r["r"]: r["c"] for r in frames.collect_group(df, ["r"], "c", order_by="v", sep="|").collect()}
    assert lists == {"a": "x|y|y", "b": "x"}
    orders = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 7.0)], "k int, amount double")
    ships = spark.createDataFrame([(1, 2), (1, 3), (3, 1)], "k int, qty int")
    joined = {r["k"]: (r["amount"], r["qty"]) for r in frames.join_aggregates(
        {"o": (orders, [F.sum("amount").alias("amount")]), "s": (ships, [F.sum("qty").alias("qty")])}, ["k"]).collect()}
    assert joined == {1: (15.0, 5), 2: (7.0, None), 3: (None, 1)}
    factor = spark.createDataFrame([(1, 2.0), (4, 3.0)], "k int, factor double")
    scaled = {r["k"]: r["amount"] for r in frames.aligned_arithmetic(orders.filter("amount < 10"), factor, ["k"],
                                                                      ["amount"]).collect()}
    assert scaled == {1: 10.0, 2: None, 4: None}
    chained = frames.join_full([orders.groupBy("k").count(), ships.groupBy("k").agg(F.max("qty").alias("m"))], ["k"])
    assert sorted(r["k"] for r in chained.collect()) == [1, 2, 3]
    both = frames.concat_rows(orders, ships)
    assert both.count() == 6 and set(both.columns) == {"k", "amount", "qty"}
