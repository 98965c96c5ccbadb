"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly in tiles.

The fingerprint of a text has a bit for each bit that is set in over half of its shingles' hashes.
Two documents are linked when their fingerprints differ in at most ``radius`` bits; linked documents
form groups. The comparison misses no link: the 64 bits are cut into parts, and two fingerprints within
the radius agree on enough whole parts to meet in one table of equal parts. There, fingerprints sorted by
their number of set bits are compared tile against tile with exclusive-or and bit counts, and tile pairs
whose counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import row_key
from tidemark.llm.components import components
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
TILE = 1024
#: Fingerprints of one table entry that a single task compares; larger entries are cut into stripes.
STRIPE = 16384


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles of ``words`` white-space separated words, A-Z lower-cased.

    A text of fewer words has one shingle, all of it; a text without words (or null) has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row, fingerprint as a long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(found)], ["doc_id", "row", "bits"])

    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, bits long")


def part_masks(n: int, radius: int = RADIUS) -> list[int]:
    """Masks such that any two fingerprints within ``radius`` bits agree under at least one of them.

    With ``radius + c`` parts, at least c stay untouched by ``radius`` differing bits, so the masks are all
    choices of c parts. A larger c makes more tables of smaller entries; the cheapest for n values is taken.
    """
    def masks(c: int) -> list[int]:
        edges = [64 * i // (radius + c) for i in range(radius + c + 1)]
        parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
        return [sum(chosen) for chosen in combinations(parts, c)]

    def cost(found: list[int]) -> float:
        return sum(1000 + n / 2 ** m.bit_count() for m in found)

    return min((masks(c) for c in range(1, 5)), key=cost)


def _tile_links(bits: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (value, smaller value) that connect all values within ``radius`` bits, few for dense groups."""
    counts = np.bitwise_count(bits)
    order = np.argsort(counts, kind="stable")
    bits, counts = bits[order], counts[order].astype(np.int64)
    found = []
    for i in range(0, len(bits), TILE):
        row, top = bits[i:i + TILE], counts[min(i + TILE, len(bits)) - 1]
        for j in range(i, len(bits), TILE):
            if counts[j] - top > radius:
                break
            column = bits[j:j + TILE]
            near = np.bitwise_count(row[:, None] ^ column) <= radius
            if i == j:
                np.fill_diagonal(near, False)
            found += _forest(near, row, column)
    return np.concatenate(found) if found else np.zeros((0, 2), np.uint64)


def _forest(near: np.ndarray, row: np.ndarray, column: np.ndarray) -> list[np.ndarray]:
    """Links that join what a tile pair joins: each row to its first partner, each column to its first."""
    a, b = near.any(axis=1).nonzero()[0], near.any(axis=0).nonzero()[0]
    if not len(a):
        return []
    label = np.arange(len(a))
    near = near[np.ix_(a, b)]
    while True:  # rows that share a column take the smallest label of them
        least = np.where(near, label[:, None], len(a)).min(axis=0)
        new = np.where(near, least, len(a)).min(axis=1)
        if (new == label).all():
            break
        label = new
    root = row[a][label]
    return [np.stack([row[a], root], axis=1), np.stack([column[b], row[a][least]], axis=1)]


def near_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect the distinct longs ``bits`` of ``values`` within ``radius`` differing bits."""
    n = values.count()
    masks = part_masks(n, radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = values.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed))))
    sizes = keyed.groupBy("pos", "col").count().where("count > 1")
    striped = (keyed.join(sizes, ["pos", "col"])
               .withColumn("stripes", F.ceil(F.col("count") / STRIPE))
               .withColumn("own", F.pmod(F.xxhash64("bits"), "stripes"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stripes") - 1)))
               .select(F.xxhash64("pos", "col", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []
        for batch in batches:
            tiles, bits = batch["tile"].to_numpy(), batch["bits"].to_numpy().view(np.uint64)
            cuts = [0, *((tiles[1:] != tiles[:-1]).nonzero()[0] + 1), len(tiles)]
            links = []
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    if tiles[a] != tile:
                        links.append(_tile_links(np.concatenate(held), radius) if held else np.zeros((0, 2), np.uint64))
                        tile, held = tiles[a], []
                    held.append(bits[a:b])
            yield _as_links(links)
        yield _as_links([_tile_links(np.concatenate(held), radius)] if held else [])

    return (striped.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "a long, b long").where("a <> b").distinct())


def _as_links(links: list[np.ndarray]) -> pa.RecordBatch:
    both = np.concatenate([np.zeros((0, 2), np.uint64), *links]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def _groups(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """(doc_id, row, bits, component, component_id) of every document; ``component`` is a fingerprint that names the group."""
    marked = cut_lineage(fingerprints(docs, words))
    firsts = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = components(near_links(firsts.select("bits"), radius)).withColumnRenamed("node", "bits")
    named = firsts.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "component").select("bits", "component", "component_id"), "bits")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id, row) of every document; reads ``doc_id`` and ``text``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included (null only
    where no document of the group has an id). ``row`` keys a row's content. Repeated rows give repeated
    rows; an empty table gives an empty result.
    """
    return _groups(docs, words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "row")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, one for each group of near-duplicates: that of the smallest ``doc_id``.

    Groups are told apart by their fingerprints, as several can have the same smallest ``doc_id``, or none.
    """
    first = (_groups(docs, words, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component").agg(F.min("row").alias("_row")).select("_row"))
    rows = docs.select(row_key("doc_id", "text").alias("_row"), F.struct("*").alias("_doc"))
    return rows.join(first, "_row").dropDuplicates(["_row"]).select("_doc.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents")).drop("row")
