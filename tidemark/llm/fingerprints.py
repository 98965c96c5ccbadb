"""Document fingerprints from closed syncmers, compared by position.

A substring of ``LENGTH`` bytes is chosen when the smallest hash among its inner substrings of ``INNER`` bytes stands
at its start or its end. The choice looks at nothing outside the substring, so a passage keeps its anchors
wherever it is copied to, and an edit only touches the anchors that it overlaps. A fingerprint has all anchors with their
positions. Two texts are alike as far as neighbouring anchors stand in both at the same distance and in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.blocks import SubstringHash, blocks, mix, sliding_min

LENGTH, INNER = 12, 4
#: Values of the short digest of a fingerprint; each is the smallest anchor hash of its class, as two hexadecimal digits.
CLASSES = 128


def syncmers(data: np.ndarray, length: int = LENGTH, inner: int = INNER) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of the closed syncmers of a buffer, in order of their start."""
    hashes = SubstringHash(data)
    small = hashes.windows(inner)
    least = sliding_min(small, length - inner + 1)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = ((small[:len(least)] == least) | (small[length - inner:] == least)).nonzero()[0]
    return starts, hashes(starts, starts + length)


class Anchors(NamedTuple):
    """Anchors of several texts: those of text i, by position in bytes, are ``offsets[i]`` to ``offsets[i + 1]``."""
    offsets: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray


def anchors(column: pa.Array, length: int = LENGTH, inner: int = INNER) -> Anchors:
    """All anchors of each text. A text too short for any has itself as its only one; an empty or null text has none."""
    counts, positions, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
    for first, last, data, offsets in blocks(column):
        starts, hashes = syncmers(data, length, inner)
        owner = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + length <= offsets[owner + 1]
        owner, starts, hashes = owner[inside], starts[inside], hashes[inside]
        bare = np.setdiff1d(np.diff(offsets).nonzero()[0], owner)
        at = np.searchsorted(owner, bare)
        hashes = np.insert(hashes, at, SubstringHash(data)(offsets[bare], offsets[bare + 1]))
        owner, starts = np.insert(owner, at, bare), np.insert(starts, at, offsets[bare])
        counts.append(np.bincount(owner, minlength=last - first))
        positions.append((starts - offsets[owner]).astype(np.int32))
        found.append(hashes)
    return Anchors(np.cumsum(np.concatenate(counts)), np.concatenate(positions), np.concatenate(found))


def digests(found: Anchors) -> list[str]:
    """A short form of each fingerprint: two hexadecimal digits a class, ``--`` where a class has no anchor.

    A single anchor fills the first classes too. Equal texts have equal digests.
    """
    counts = np.diff(found.offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    table = np.full(len(counts) * CLASSES, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(table, owner * CLASSES + (found.hashes % np.uint64(CLASSES)).astype(np.int64), found.hashes)
    table = table.reshape(-1, CLASSES)
    table[counts == 1, :8] = found.hashes[found.offsets[:-1][counts == 1]][:, None]
    digits = ((table >> np.uint64(16)) & np.uint64(255)).astype(np.uint8)
    text = np.frombuffer(b"".join(b"%02x" % i for i in range(256)), "S2")[digits]
    text[table == np.iinfo(np.uint64).max] = b"--"
    return [row.tobytes().decode() for row in text]


def links(found: Anchors) -> np.ndarray:
    """For each anchor a hash of it, the next one of its text and the distance between them.

    Equal links mean two anchors that match at one common offset.
    """
    after, gap = np.zeros_like(found.hashes), np.zeros(len(found.hashes), np.uint64)
    after[:-1], gap[:-1] = found.hashes[1:], np.diff(found.positions).astype(np.uint64)
    ends = found.offsets[1:][np.diff(found.offsets) > 0] - 1
    after[ends], gap[ends] = 0, 0
    return mix(found.hashes * np.uint64(3) + mix(after + gap))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest sequence of values that both arrays have in the same order."""
    n = min(len(a), len(b))
    front = int(np.append(a[:n] != b[:n], True).argmax())
    a, b = a[front:], b[front:]
    n = min(len(a), len(b))
    back = int(np.append(a[::-1][:n] != b[::-1][:n], True).argmax())
    a, b = a[:len(a) - back], b[:len(b) - back]
    a, b = a.tolist(), b.tolist()
    both = set(a).intersection(b)
    a, b, places = [v for v in a if v in both], [v for v in b if v in both], {}
    for i, value in enumerate(b):
        places.setdefault(value, []).append(i)
    if sum(len(places[value]) for value in a) <= 16 * len(a):  # few repeats: the longest rising row of places
        ends = []
        for value in a:
            for i in reversed(places[value]):
                k = bisect_left(ends, i)
                ends[k:k + 1] = [i]
        return front + back + len(ends)
    full = left = (1 << len(b)) - 1  # many repeats: one row of the table of common lengths at a time, as bits
    masks = {value: int.from_bytes(np.packbits(np.bincount(own, minlength=len(b)).astype(bool), bitorder="little").tobytes(), "little")
             for value, own in places.items()}
    for value in a:
        met = left & masks[value]
        left = ((left + met) | (left - met)) & full
    return front + back + len(b) - left.bit_count()


def likeness(a: Anchors, b: Anchors) -> np.ndarray:
    """Share of the anchors of either text that match along common offsets, from 0 to 1; 1 for two empty texts."""
    own, other = links(a), links(b)
    found = np.ones(len(a.offsets) - 1)
    for i, (s, e, t, f) in enumerate(zip(a.offsets, a.offsets[1:], b.offsets, b.offsets[1:])):
        if e > s or f > t:
            same = common_length(own[s:e], other[t:f])
            found[i] = same / (e - s + f - t - same)
    return found


def compare_fingerprints(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``rows`` with the fingerprints of ``text`` and of other text columns, and the likeness of each to the first.

    ``others`` maps a column to a short name. The texts are replaced by ``anchors`` (position in bytes and hash of every
    anchor of ``text``), the digests ``fingerprint`` and ``<name>_fingerprint``, and ``near_<name>``; all other columns stay.
    """
    kept = [c for c in rows.columns if c not in (text, *others)]
    fields = "".join(f", {n}_fingerprint string, near_{n} double" for n in others.values())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = anchors(batch[text])
            pairs = pa.StructArray.from_arrays([pa.array(own.positions), pa.array(own.hashes.view(np.int64))], ["position", "hash"])
            columns = [*(batch[c] for c in kept), pa.ListArray.from_arrays(pa.array(own.offsets, pa.int32()), pairs),
                       pa.array(digests(own), pa.string())]
            names = [*kept, "anchors", "fingerprint"]
            for column, name in others.items():
                other = anchors(batch[column])
                columns += [pa.array(digests(other), pa.string()), pa.array(likeness(own, other), pa.float64())]
                names += [f"{name}_fingerprint", f"near_{name}"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, f"{schema}, anchors array<struct<position:int,hash:long>>, fingerprint string{fields}")
