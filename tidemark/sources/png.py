"""PNG pictures as pixel arrays, for 8-bit grey and colour without interlacing."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Values of a pixel by colour type: grey, colour, grey and opacity, colour and opacity.
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def _nearest(left: int, up: int, corner: int) -> int:
    """Which of three neighbours is nearest to left + up - corner."""
    estimate = left + up - corner
    return min((left, up, corner), key=lambda v: abs(estimate - v))


def _restore(kind: int, line: np.ndarray, above: np.ndarray, step: int) -> np.ndarray:
    """A line of values from what it stores: differences to the left, above, their mean or the nearest of three."""
    if kind == 0:
        return line
    if kind == 1:
        return np.cumsum(line.reshape(-1, step), axis=0, dtype=np.uint8).ravel()
    if kind == 2:
        return line + above
    values, up = line.tolist(), above.tolist()
    for i in range(len(values)):
        left, corner = (values[i - step], up[i - step]) if i >= step else (0, 0)
        values[i] = (values[i] + ((left + up[i]) // 2 if kind == 3 else _nearest(left, up[i], corner))) & 255
    return np.array(values, np.uint8)


def read_png(content: bytes | None) -> np.ndarray | None:
    """Pixels as (height, width, 1 or 3); None for anything that is not a whole picture of a known kind. Opacity is dropped."""
    try:
        if not content or not content.startswith(SIGNATURE):
            return None
        at, data, header = len(SIGNATURE), [], None
        while at < len(content):
            size, kind = struct.unpack(">I4s", content[at:at + 8])
            body = content[at + 8:at + 8 + size]
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"IDAT":
                data.append(body)
            at += 12 + size
        width, height, depth, colour, _, _, interlaced = header
        if depth != 8 or interlaced or colour not in CHANNELS or not width * height:
            return None
        step = CHANNELS[colour]
        lines = np.frombuffer(zlib.decompress(b"".join(data)), np.uint8).reshape(height, width * step + 1)
    except (struct.error, zlib.error, TypeError, ValueError):
        return None
    if lines[:, 0].max() > 4:
        return None
    pixels = np.zeros((height, width * step), np.uint8)
    for i, line in enumerate(lines):
        pixels[i] = _restore(line[0], line[1:], pixels[i - 1] if i else np.zeros_like(line[1:]), step)
    return pixels.reshape(height, width, step)[:, :, :1 if step < 3 else 3]


def write_png(pixels: np.ndarray) -> bytes:
    """A PNG file of (height, width, 1 or 3) values."""
    height, width, step = pixels.shape
    lines = np.zeros((height, width * step + 1), np.uint8)
    lines[:, 1:] = pixels.reshape(height, -1)
    parts = [(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0 if step == 1 else 2, 0, 0, 0)),
             (b"IDAT", zlib.compress(lines.tobytes())), (b"IEND", b"")]
    return SIGNATURE + b"".join(struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
                                for kind, body in parts)
