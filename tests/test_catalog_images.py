"""Catalog helpers (defaults on insert, views re-evaluated) and labelled image folders."""

import os
import struct
import tempfile
import zlib

from pyspark.sql import functions as F

from tidemark.sources import catalog
from tidemark.sources.images import read_labelled_images


def test_defaults_and_views(spark):
    catalog.create_table(spark, "t_defaults", [("id", "INT", None), ("status", "STRING", "'new'"),
                                                ("qty", "INT", "1")], replace=True)
    catalog.insert_rows(spark, "t_defaults", spark.createDataFrame([(1,), (2,)], "id int"))
    catalog.insert_rows(spark, "t_defaults", spark.createDataFrame([(3, "done")], "id int, status string"))
    rows = sorted(tuple(r) for r in spark.table("t_defaults").collect())
    assert rows == [(1, "new", 1), (2, "new", 1), (3, "done", 1)]
    view = catalog.define_view(spark.table("t_defaults").filter("qty = 1"), "v_defaults")
    catalog.insert_rows(spark, "t_defaults", spark.createDataFrame([(4,)], "id int"))
    assert view.count() == 4
    stored = catalog.materialize(spark.table("t_defaults").groupBy("status").count(), "t_counts")
    assert {r["status"]: r["count"] for r in stored.collect()} == {"new": 3, "done": 1}


def _png(width, height, rgb):
    raw = b"".join(b"\x00" + bytes(rgb) * width for _ in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_labelled_images(spark):
    root = tempfile.mkdtemp(prefix="images-")
    # Made-up pictures for the test: solid colours in two labelled folders, plus a file that is no image.
    for label, colour in [("cats", (200, 10, 10)), ("dogs", (10, 200, 10))]:
        os.makedirs(os.path.join(root, label))
        with open(os.path.join(root, label, "a.png"), "wb") as fh:
            fh.write(_png(3, 2, colour))
    with open(os.path.join(root, "cats", "broken.png"), "wb") as fh:
        fh.write(b"not an image")
    rows = {r["label"]: r for r in read_labelled_images(spark, root).collect()}
    assert set(rows) == {"cats", "dogs"}
    assert (rows["cats"]["height"], rows["cats"]["width"], rows["cats"]["channels"]) == (2, 3, 3)
    assert bytes(rows["cats"]["data"][:3]) == bytes([10, 10, 200])
