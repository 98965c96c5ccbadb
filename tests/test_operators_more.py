"""Inference, retrieval, decoding, ordered splits and label codes against plain Python."""

import math

import numpy as np
import pandas as pd
from tidemark.operators import splits


def _groups(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 300), "x": rng.normal(2, 3, 300),
                        "w": rng.uniform(0, 2, 300)})
    pdf.loc[::17, "x"] = None
    pdf.loc[3, "g"] = "solo"
    return pdf, spark.createDataFrame(pdf)


def test_split_ordered_and_label_codes(spark):
    df = spark.createDataFrame([(i, ["x", "y", None, "z"][i % 4]) for i in range(100)], "t long, c string")
    lab = {r["t"]: r["split"] for r in splits.split_ordered(df, {"train": 0.7, "test": 0.3}, ["t"]).collect()}
    assert all(lab[i] == ("train" if i < 70 else "test") for i in range(100))
    out, codes = splits.label_encode(df, "c")
    assert {r["c"]: r["code"] for r in codes.collect()} == {"x": 0, "y": 1, "z": 2}
    assert out.filter("c IS NULL AND c_code IS NOT NULL").count() == 0
