"""Kernel features and classifiers on planted shapes, and frost months judged from other places."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.kernels import landmark_features, polynomial, radial
from tidemark.operators.svm import fit_pairs, margins_from_other_folds
from tidemark.plans import climate


@pytest.fixture(scope="module")
def rings(spark):
    rng = np.random.default_rng(4)
    # Made up for the test: an inner disc and an outer ring, which no straight line parts.
    r, t = np.r_[rng.uniform(0, 1, 300), rng.uniform(2, 3, 300)], rng.uniform(0, 2 * np.pi, 600)
    x = np.c_[r * np.cos(t), r * np.sin(t)]
    return spark.createDataFrame([(i, a.tolist(), int(i >= 300), i % 3) for i, a in enumerate(x)],
                                 "id long, x array<double>, y int, fold int").repartition(3), x


@pytest.mark.parametrize("kernel,marks,error", [(radial(0.5), 100, 0.02), (polynomial(2), 12, 1e-6), (polynomial(3), 20, 1e-5)])
def test_dot_products_approximate_the_kernel(rings, kernel, marks, error):
    rows, x = rings
    z = np.array([r[0] for r in landmark_features(rows, "x", kernel, marks).orderBy("id").select("x_features").collect()])
    exact = kernel(x, x)
    assert np.linalg.norm(z @ z.T - exact) < error * np.linalg.norm(exact)


@pytest.mark.parametrize("kernel", [radial(0.5), polynomial(2)])
def test_rings_are_parted(rings, kernel):
    rows = landmark_features(rings[0], "x", kernel, 40).withColumn("name", F.col("y").cast("string"))
    votes = fit_pairs(rows.where("fold < 2"), "x_features", "name", c=10).vote("x_features")
    assert rows.where("fold = 2").agg(F.avg((votes == F.col("name")).cast("int"))).first()[0] > 0.97


def test_a_fold_teaches_only_the_others(rings):
    rows = landmark_features(rings[0], "x", radial(0.5), 30)
    margins = lambda r: {i: m for i, m in margins_from_other_folds(r, "x_features", "y", "fold", 3).select("id", "margin").collect()}
    before = margins(rows)
    after = margins(rows.withColumn("y", F.when(F.col("fold") == 1, 1 - F.col("y")).otherwise(F.col("y"))))
    assert all(before[i] == pytest.approx(after[i], abs=1e-6) for i in before if i % 3 == 1)
    assert any(before[i] * after[i] < 0 for i in before if i % 3 != 1)
    assert set(margins(rows.where("fold = 1")).values()) == {None}


def test_frost_months_of_unseen_places(spark, tmp_path):
    # Made up for the test: 60 places that are colder towards the poles and in their winter.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(60):
        lat, lon = rng.uniform(-70, 70), rng.uniform(-180, 180)
        for m in range(1, 13):
            t = 28 - abs(lat) * 0.6 + np.sign(lat) * -abs(lat) / 5 * np.cos((m - 1) * np.pi / 6) + rng.normal()
            rows.append((f"2001-{m:02}-01", float(t), 1.0, f"c{i}", "x", f"{abs(lat):.2f}{'N' if lat > 0 else 'S'}",
                         f"{abs(lon):.2f}{'E' if lon > 0 else 'W'}"))
    columns = ["dt", "average_temperature", "average_temperature_uncertainty", "city", "country", "latitude", "longitude"]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "temperatures.parquet"))
    found = climate.frost_month_classifier(spark, str(tmp_path)).toPandas()
    assert len(found) == 720
    frost = found["frost"] == 1
    assert found[frost]["predicted"].mean() >= 0.8 and found[~frost]["predicted"].mean() <= 0.1


def test_a_single_place_has_no_teachers(spark, tmp_path):
    rows = [("2001-01-01", -3.0, 1.0, "c", "x", "60.00N", "10.00E")]
    columns = ["dt", "average_temperature", "average_temperature_uncertainty", "city", "country", "latitude", "longitude"]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "temperatures.parquet"))
    row = climate.frost_month_classifier(spark, str(tmp_path)).first()
    assert (row["frost"], row["predicted"]) == (1, None)
