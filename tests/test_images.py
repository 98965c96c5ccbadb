"""Image payloads: decode, brighten with clipping, subsample and re-encode against NumPy."""

import base64
import os
import tempfile

import numpy as np

from tidemark.sources.images import image_payloads


def test_payload_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="images-")
    rng = np.random.default_rng(3)
    # Made-up pixels for the test: one grey and one colour image of odd sizes.
    grey = rng.integers(0, 256, size=(5, 7), dtype=np.uint8)
    colour = rng.integers(0, 256, size=(4, 3, 3), dtype=np.uint8)
    with open(os.path.join(folder, "a.pgm"), "wb") as fh:
        fh.write(b"P5\n7 5\n255\n" + grey.tobytes())
    with open(os.path.join(folder, "b.ppm"), "wb") as fh:
        fh.write(b"P6\n# made-up comment\n3 4\n255\n" + colour.tobytes())
    rows = {os.path.basename(r["path"]): r for r in image_payloads(spark, folder, percent=50.0, stride=2).collect()}
    for name, img in [("a.pgm", grey[:, :, None]), ("b.ppm", colour)]:
        want = np.clip(np.round(img.astype(np.int64) * 1.5), 0, 255).astype(np.uint8)[::2, ::2, :]
        url = rows[name]["data_url"]
        raw = base64.b64decode(url.split(",", 1)[1])
        assert "\n" not in url
        h, w = want.shape[:2]
        assert rows[name]["height"] == h and rows[name]["width"] == w
        header = (b"P5" if img.shape[2] == 1 else b"P6") + f"\n{w} {h}\n255\n".encode()
        assert raw == header + want.tobytes()
        assert '"image_url"' in rows[name]["payload"]
