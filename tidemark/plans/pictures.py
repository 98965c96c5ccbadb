"""Jobs on photos: message payloads for a model that reads pictures, and a classifier of the folders they lie in."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.svm import fit_pairs
from tidemark.session import cut_lineage
from tidemark.sources.images import image_payloads_from
from tidemark.sources.png import read_png
from tidemark.sources.tables import read_table

#: Fields that a picture is divided into, down and across.
GRID = 4
#: The folder of files that nobody has sorted.
UNSORTED = "unsorted"


def image_payloads(spark: SparkSession, base: str) -> DataFrame:
    """A message payload for every stored photo; files that are no pictures are reported as not readable."""
    return image_payloads_from(read_table(spark, base, "images"))


def colour_grid(content: pd.Series) -> pd.Series:
    """Mean red, green and blue, from -1 to 1, in each field of a grid over the picture; null if it can't be read."""
    def one(raw):
        pixels = read_png(None if raw is None else bytes(raw))
        if pixels is None:
            return None
        down, across = (np.arange(GRID + 1) * n // GRID for n in pixels.shape[:2])
        fields = [pixels[a:max(b, a + 1), c:max(d, c + 1)].mean(axis=(0, 1)) for a, b in zip(down, down[1:]) for c, d in zip(across, across[1:])]
        return (np.array(fields) * np.ones(3) / 127.5 - 1).ravel()
    return content.map(one)


def image_folder_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Which folder each held-out or unsorted photo belongs to, learned from the other sorted photos."""
    images = read_table(spark, base, "images")
    folder = F.regexp_extract("path", r"([^/]+)/[^/]*$", 1)
    draw = F.conv(F.substring(F.md5("content"), 1, 8), 16, 10).cast("double") / 2 ** 32
    seen = images.select("image_id", F.when(~folder.isin("", UNSORTED), folder).alias("label"), draw.alias("draw"),
                         F.pandas_udf(colour_grid, "array<double>")("content").alias("features"))
    seen = cut_lineage(seen.where("features is not null").withColumn("learned", F.col("label").isNotNull() & (F.col("draw") < 0.8)))
    model = fit_pairs(seen.where("learned"), "features", "label")
    return seen.where("not learned").select("image_id", "label", model.vote("features").alias("predicted"))
