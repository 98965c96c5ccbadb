"""Photos: the PNG reader, payloads with unreadable files, and pairwise classifiers against their own objective."""

import base64
import struct
import zlib

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import svm
from tidemark.plans import pictures
from tidemark.sources.png import SIGNATURE, read_png, write_png


def filtered_png(pixels, kinds):
    """A file that stores each line by another of the five ways."""
    height, width, step = pixels.shape
    flat, lines = pixels.reshape(height, -1).astype(int), []
    for i, kind in enumerate(kinds):
        up = flat[i - 1] if i else np.zeros_like(flat[0])
        left, corner = (np.concatenate([np.zeros(step, int), v[:-step]]) for v in (flat[i], up))
        guess = left + up - corner
        near = np.where((abs(guess - left) <= abs(guess - up)) & (abs(guess - left) <= abs(guess - corner)), left,
                        np.where(abs(guess - up) <= abs(guess - corner), up, corner))
        lines.append(bytes([kind]) + ((flat[i] - [0, left, up, (left + up) // 2, near][kind]) % 256).astype(np.uint8).tobytes())
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[step]
    return SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)) + chunk(
        b"IDAT", zlib.compress(b"".join(lines))) + chunk(b"IEND", b"")


def test_png():
    rng = np.random.default_rng(1)
    for step in (1, 2, 3, 4):
        pixels = rng.integers(0, 256, (10, 7, step), dtype=np.uint8)
        file = filtered_png(pixels, [i % 5 for i in range(10)])
        kept = pixels[:, :, :1 if step < 3 else 3]
        assert (read_png(file) == kept).all() and (read_png(write_png(kept)) == kept).all()
        assert read_png(file[:40]) is None and read_png(file[:-30]) is None
    assert read_png(b"") is None and read_png(None) is None and read_png(b"no picture") is None


def test_payloads_of_stored_photos(spark, medium):
    files = {r.path: bytes(r.content) for r in spark.read.parquet(f"{medium}/images.parquet").collect()}
    rows = pictures.image_payloads(spark, medium).collect()
    assert len(rows) == len(files) and any(not r.readable for r in rows)
    for r in rows:
        pixels = read_png(files[r.path])
        assert r.readable == (pixels is not None) == (r.payload is not None) == (r.data_url is not None)
        if r.readable:
            want = np.minimum(np.round(pixels * 1.2), 255)[::2, ::2]
            assert (read_png(base64.b64decode(r.data_url.removeprefix("data:image/png;base64,"))) == want).all()


def test_folder_classifier(spark, medium, odd):
    rows = pictures.image_folder_classifier(spark, medium).collect()
    right = [r.label == r.predicted for r in rows if r.label]
    assert np.mean(right) >= 0.8 and all(r.predicted for r in rows) and len(rows) > len(right)
    assert pictures.image_folder_classifier(spark, odd).where("predicted is null").count() == 0


def test_pairs_reach_the_least_objective(spark):
    rng = np.random.default_rng(3)
    # Made-up points around four centres; the labels overlap.
    label = rng.integers(0, 4, 400)
    x = np.array([[0, 0], [2, 0], [0, 2], [3, 3]])[label] + rng.normal(size=(400, 2))
    rows = spark.createDataFrame([(p.tolist(), f"c{k}") for p, k in zip(x, label)] + [([0.0, 0.0], None)], "features array<double>, label string")
    model = svm.fit_pairs(rows, "features", "label")
    assert model.classes == ["c0", "c1", "c2", "c3"] and len(model.pairs) == 6

    def objective(w, a, b):
        own = (label == a) | (label == b)
        sign = np.where(label[own] == a, 1, -1)
        return (w[:-1] ** 2).sum() / 2 + np.maximum(0, 1 - sign * (x[own] @ w[:-1] + w[-1])).sum()

    for (a, b), w in zip(model.pairs, model.weights):
        near = min(objective(w + rng.normal(size=3) * scale, a, b) for scale in (0.3, 0.1, 0.03, 0.01) for _ in range(500))
        assert objective(w, a, b) <= near * 1.01
    right = rows.where("label is not null").agg(F.avg((model.vote("features") == F.col("label")).cast("int"))).first()[0]
    assert right > 0.75
    assert svm.fit_pairs(rows.where("label = 'c1'"), "features", "label").classes == ["c1"]
    assert svm.fit_pairs(rows.limit(0), "features", "label").classes == []
