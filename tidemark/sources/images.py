"""Images into message payloads: decode, brighten, subsample, re-encode as base64 data URLs.

Files come from a table or from Spark's ``binaryFile`` source, so many images load in parallel. PNG and Netpbm files
(P5 grey, P6 colour) of 8 bits are handled, each by NumPy inside an Arrow-batched function. Base64 text is one line, as
data URLs need.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.png import read_png, write_png

_HEADER = re.compile(rb"^(P[56])\s+(?:#[^\n]*\n\s*)*(\d+)\s+(\d+)\s+(\d+)\s")


def read_netpbm(content: bytes) -> np.ndarray | None:
    """Pixels of an 8-bit P5 or P6 file as (height, width, 1 or 3); None for anything else."""
    m = _HEADER.match(content)
    if not m or int(m.group(4)) > 255:
        return None
    shape = int(m.group(3)), int(m.group(2)), 1 if m.group(1) == b"P5" else 3
    data = np.frombuffer(content, np.uint8, offset=m.end())[:np.prod(shape)]
    return data.reshape(shape) if len(data) == np.prod(shape) else None


def write_netpbm(pixels: np.ndarray) -> bytes:
    height, width, step = pixels.shape
    return (b"P5" if step == 1 else b"P6") + f"\n{width} {height}\n255\n".encode() + pixels.tobytes()


def adjusted(pixels: np.ndarray, percent: float, stride: int) -> np.ndarray:
    """Every ``stride``-th row and column, with values scaled by (1 + percent/100), rounded half to even and cut to 0..255."""
    return np.clip(np.round(pixels[::stride, ::stride] * (1 + percent / 100)), 0, 255).astype(np.uint8)


def image_payloads_from(files: DataFrame, percent: float = 20.0, stride: int = 2, prompt: str = "Describe this image.",
                        ) -> DataFrame:
    """One chat message payload per image file (path, content) with a base64 data URL of the adjusted image.

    Files that are no readable picture have ``readable`` false and no payload.
    """
    @F.pandas_udf("height int, width int, kind string, file binary")
    def adjust(content: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in content:
            raw = bytes(raw or b"")
            png, pixels = True, read_png(raw)
            if pixels is None:
                png, pixels = False, read_netpbm(raw)
            if pixels is None:
                rows.append((None, None, None, None))
                continue
            small = adjusted(pixels, percent, stride)
            kind = "png" if png else "x-portable-graymap" if small.shape[2] == 1 else "x-portable-pixmap"
            rows.append((*small.shape[:2], kind, write_png(small) if png else write_netpbm(small)))
        return pd.DataFrame(rows, columns=["height", "width", "kind", "file"]).astype({"height": "Int32", "width": "Int32"})

    url = F.concat(F.lit("data:image/"), "image.kind", F.lit(";base64,"), F.regexp_replace(F.base64("image.file"), r"\s", ""))
    message = F.to_json(F.struct(F.lit("user").alias("role"), F.array(
        F.struct(F.lit("text").alias("type"), F.lit(prompt).alias("text"), F.lit(None).cast("struct<url:string>")
                 .alias("image_url")),
        F.struct(F.lit("image_url").alias("type"), F.lit(None).cast("string").alias("text"),
                 F.struct(F.col("data_url").alias("url")).alias("image_url"))).alias("content")))
    made = files.select("path", adjust("content").alias("image")).select(
        "path", F.col("image.file").isNotNull().alias("readable"), "image.height", "image.width", url.alias("data_url"))
    return made.withColumn("payload", F.when(F.col("readable"), message))


def image_payloads(spark: SparkSession, folder: str, pattern: str = "*.p[gp]m", **kw) -> DataFrame:
    """Payloads for every image file below ``folder`` matching ``pattern``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true") \
        .load(folder)
    return image_payloads_from(files.select("path", "content"), **kw)


def read_labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Images below ``root`` (PNG, JPEG, ...) decoded by Spark's image source, labelled by their folder.

    One row per readable image: path, label (the name of the folder holding the file), height,
    width, channels and the raw bytes in Spark's BGR order; undecodable files are dropped.
    """
    df = spark.read.format("image").option("dropInvalid", "true").option("recursiveFileLookup", "true").load(root)
    return df.select(F.col("image.origin").alias("path"),
                     F.regexp_extract(F.col("image.origin"), r"([^/]+)/[^/]+$", 1).alias("label"),
                     F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                     F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))
