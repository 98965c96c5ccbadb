"""Classifier evaluation as aggregates: confusion counts, per-class reports, ROC curves and thresholds.

All of them reduce the scored rows to a few counts per class (or per distinct score) in
one aggregation; only the final small tables are shaped on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.ordering import running_totals


def confusion_counts(df: DataFrame, actual: Column, predicted: Column, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One row per (actual, predicted) class pair, zero cells included."""
    counts = df.groupBy(actual.cast("int").alias("actual"), predicted.cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_report(spark: SparkSession, cells: dict[tuple[int, int], int], classes: Sequence[int] = (0, 1)
                          ) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means."""
    n = sum(cells.values())
    rows, prec, rec, f1s, sup = [], [], [], [], []
    for c in classes:
        tp = cells.get((c, c), 0)
        pred = sum(v for (a, p), v in cells.items() if p == c)
        act = sum(v for (a, p), v in cells.items() if a == c)
        p = tp / pred if pred else 0.0
        r = tp / act if act else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        rows.append((str(c), p, r, f, act))
        prec.append(p), rec.append(r), f1s.append(f), sup.append(act)
    acc = sum(cells.get((c, c), 0) for c in classes) / n if n else None
    rows.append(("accuracy", None, None, acc, n))
    m = len(classes)
    rows.append(("macro avg", sum(prec) / m, sum(rec) / m, sum(f1s) / m, n))
    w = sum(sup)
    rows.append(("weighted avg", sum(a * s for a, s in zip(prec, sup)) / w if w else None,
                 sum(a * s for a, s in zip(rec, sup)) / w if w else None,
                 sum(a * s for a, s in zip(f1s, sup)) / w if w else None, n))
    schema = "label string, precision double, recall double, f1 double, support bigint"
    return spark.createDataFrame(rows, schema)


def threshold_table(df: DataFrame, label: Column, score: Column, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts, precision and recall when ``score >= threshold`` predicts the positive class."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = score >= F.lit(float(t))
        aggs += [F.count(F.when(pred & label, 1)).alias(f"tp{i}"), F.count(F.when(pred & ~label, 1)).alias(f"fp{i}"),
                 F.count(F.when(~pred & ~label, 1)).alias(f"tn{i}"), F.count(F.when(~pred & label, 1)).alias(f"fn{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, t in enumerate(thresholds):
        tp, fp, tn, fn = (row[f"{x}{i}"] for x in ("tp", "fp", "tn", "fn"))
        out.append((float(t), tp, fp, tn, fn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None))
    schema = "threshold double, tp bigint, fp bigint, tn bigint, fn bigint, precision double, recall double"
    return df.sparkSession.createDataFrame(out, schema)


def roc_curve(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """ROC points at every distinct score (plus +inf) and the trapezoid AUC on every row.

    Rows collapse to (score, positives, negatives) per distinct score; running totals in
    descending score order give the points. The AUC is the sum over scores of
    ``neg_i * (pos_above + pos_i / 2)`` over ``P * N``, the trapezoid rule in closed form.
    """
    per_score = df.select(score.cast("double").alias("threshold"), label.alias("__l")).groupBy("threshold").agg(
        F.count(F.when(F.col("__l"), 1)).alias("__p"), F.count(F.when(~F.col("__l"), 1)).alias("__n"))
    tot = per_score.agg(F.sum("__p").alias("P"), F.sum("__n").alias("N")).first()
    pos, neg = int(tot["P"] or 0), int(tot["N"] or 0)
    cum = running_totals(per_score, [("threshold", False)], ["__p", "__n"])
    auc = None
    if pos and neg:
        part = cum.agg(F.sum(F.col("__n") * (F.col("__p_cum") - F.col("__p") / 2.0)).alias("a")).first()["a"]
        auc = float(part) / (pos * neg)
    points = cum.select("threshold",
                        (F.col("__n_cum") / F.lit(neg)).alias("fpr") if neg else F.lit(None).cast("double").alias("fpr"),
                        (F.col("__p_cum") / F.lit(pos)).alias("tpr") if pos else F.lit(None).cast("double").alias("tpr"))
    start = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return points.unionByName(start).withColumn("auc", F.lit(auc).cast(T.DoubleType()))


def masked_token_metrics(df: DataFrame, logits: str, labels: str, pad_label: int = -1) -> DataFrame:
    """Mean cross-entropy and accuracy of per-token class scores over the non-padding tokens.

    ``logits`` is array<array<double>> (tokens x classes), ``labels`` array<int> of the same
    length; tokens whose label is ``pad_label`` are ignored. Loss uses a stable log-sum-exp.
    One row: tokens, loss, accuracy.
    """
    pairs = df.select(F.explode(F.arrays_zip(F.col(logits).alias("z"), F.col(labels).alias("y"))).alias("t")).select(
        F.col("t.z").alias("z"), F.col("t.y").alias("y")).filter(F.col("y") != pad_label)
    mx = F.array_max("z")
    lse = mx + F.log(F.aggregate("z", F.lit(0.0), lambda a, v: a + F.exp(v - mx)))
    loss = lse - F.element_at("z", F.col("y") + 1)
    hit = (F.array_position("z", mx) - 1 == F.col("y")).cast("double")
    return pairs.agg(F.count(F.lit(1)).alias("tokens"), F.avg(loss).alias("loss"), F.avg(hit).alias("accuracy"))
