"""Removal of every passage of 100 bytes or more that an earlier document, or an earlier place, already holds.

Only text that can repeat is sorted. Each window of ``LENGTH`` bytes has an anchor, the k-gram of smallest hash inside
it, which equal windows share; stretches around anchors that occur once in the corpus are left out. The others go to
shards by their anchor. A shard sorts its suffixes by Larsson-Sadakane refinement, finds their common prefixes
with Kasai's rule, and keeps the first of all windows that agree. An anchor with very many occurrences is spread over
several shards, whose first windows are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import SubstringHash, blocks, row_key, sliding_min
from tidemark.sources.tables import read_table

LENGTH = 100
ANCHOR = 24
#: Bytes that are sorted at a time, and occurrences of one anchor that stay in one shard.
SHARD_BYTES = 1 << 21
STRIPE = 4096
_LOW = np.uint64(0xFFFFFFFF)
#: Lowest bits of an anchor's hash, kept free for the number of shards it is spread over.
SPREAD_BITS = 0xFFFF


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, one after the last, hash of the anchor) of each run of windows with one anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.view(np.uint64)
    hashes = SubstringHash(data).windows(ANCHOR)
    places = np.arange(len(hashes), dtype=np.uint64)
    at = (sliding_min((hashes & ~_LOW) | places, LENGTH - ANCHOR + 1) & _LOW).astype(np.int64)
    starts = np.arange(len(at))
    ends = offsets[1:][np.minimum(np.searchsorted(offsets[1:], starts, "right"), len(offsets) - 2)]
    starts = starts[starts + LENGTH <= ends]
    if not len(starts):
        return none, none, none.view(np.uint64)
    at = at[starts]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first = new.nonzero()[0]
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + 1, hashes[at[first]] & ~np.uint64(SPREAD_BITS)


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are first sorted by eight bytes. Each further pass doubles the depth and only touches suffixes that still
    share their rank with others, ordering them by the rank of the suffix that starts where they are known up to.
    """
    n, h = len(text), 8
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = (head << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(head)
    new = np.concatenate([[True], head[order[1:]] != head[order[:-1]]])
    rank = np.zeros(n + 1, np.int64)  # the suffix past the end has rank 0
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    while h < depth:
        alone = new & np.append(new[1:], True)
        slots = (~alone).nonzero()[0]
        if not len(slots):
            break
        open_ones = order[slots]
        key = (rank[open_ones] << 32) | rank[np.minimum(open_ones + h, n)]
        by = np.argsort(key)
        open_ones, key = open_ones[by], key[by]
        order[slots] = open_ones
        new[slots] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[open_ones] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[slots] + 1
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Bytes that each sorted suffix shares with the one before it; ``depth`` stands for that many or more.

    Kasai's rule: a suffix shares one byte more with its neighbour than the next suffix does with the next neighbour. So only
    the last suffix of a run with neighbours side by side is compared byte by byte.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    same = (before >= 0) & (text == text[before])
    last = np.append(before[1:] != before[:-1] + 1, True)
    stops = (last | ~same).nonzero()[0]
    ends = stops.copy()
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    compared = (same[stops]).nonzero()[0]
    for part in np.array_split(compared, len(compared) // 20_000 + 1):
        a, b = stops[part], before[stops[part]]
        differ = padded[a[:, None] + np.arange(depth)] != padded[b[:, None] + np.arange(depth)]
        ends[part] += np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    places = np.arange(n)
    shared = np.minimum(ends[np.searchsorted(stops, places)] - places, depth)
    shared = np.minimum(shared, n - np.maximum(places, before))
    return shared[order]


def repeated_windows(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, start in it, whether an earlier window is equal) of every window, in order."""
    sizes = np.array([len(s) for s in stretches])
    offsets = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(stretches), np.uint8)
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order) < LENGTH)
    owner = np.repeat(np.arange(len(stretches)), sizes)
    valid = np.arange(len(text)) - offsets[owner] <= sizes[owner] - LENGTH
    order, group = order[valid[order]], group[valid[order]]
    least = np.full(group.max() + 1, len(text))
    np.minimum.at(least, group, order)
    again = np.zeros(len(text), bool)
    again[order] = least[group] < order
    places = valid.nonzero()[0]
    return owner[places], places - offsets[owner[places]], again[places]


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last) of runs of consecutive starts."""
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1)])[:len(rows)]
    first = new.nonzero()[0]
    return rows[first], starts[first], starts[np.append(first[1:], len(rows)) - 1] if len(first) else starts


def _sizes(rows: pa.Table) -> np.ndarray:
    return pc.binary_length(rows["stretch"]).to_numpy().astype(np.int64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of about ``SHARD_BYTES``, never parting rows of one key."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held["stretch"].nbytes > SHARD_BYTES:
            keys = held["key"].to_numpy()
            sizes = np.cumsum(_sizes(held))
            ends, at = np.append((keys[1:] != keys[:-1]).nonzero()[0] + 1, []).astype(int), 0
            for end in ends:
                if sizes[end - 1] - (sizes[at - 1] if at else 0) >= SHARD_BYTES:
                    yield held.slice(at, end - at)
                    at = end
            held = held.slice(at)
    if held is not None and held.num_rows:
        yield held


_FOUND = "row long, first long, last long, key long, rank long, stretch binary"


def _output(row, first, last, key=None, rank=None, stretch=None) -> pa.RecordBatch:
    n = len(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(row, pa.int64()), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
         pa.nulls(n, pa.int64()) if key is None else pa.array(key, pa.int64()),
         pa.nulls(n, pa.int64()) if rank is None else pa.array(rank, pa.int64()),
         pa.nulls(n, pa.binary()) if stretch is None else pa.array(stretch, pa.binary())],
        ["row", "first", "last", "key", "rank", "stretch"])


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows; of spread anchors also the windows that are first in their shard."""
    for shard in _shards(batches):
        same = [np.diff(shard[c].to_numpy()) == 0 for c in ("key", "row", "start")]
        shard = shard.filter(pa.array(np.append(True, ~np.logical_and.reduce(same))))  # repeated rows count once
        shard = shard.sort_by([(c, "ascending") for c in ("rank", "row", "start")])
        firsts = {}
        stretches = shard["stretch"].to_pylist()
        distinct = np.array([firsts.setdefault(s, i) == i for i, s in enumerate(stretches)])
        copies = shard.filter(pa.array(~distinct))  # of an earlier stretch, so all of their windows are
        start = copies["start"].to_numpy()
        yield _output(copies["row"].to_numpy(), start, start + _sizes(copies) - LENGTH)
        shard, stretches = shard.filter(pa.array(distinct)), list(firsts)
        rows, at, spread = shard["row"].to_numpy(), shard["start"].to_numpy(), shard["spread"].to_numpy()
        owner, start, again = repeated_windows(stretches)
        yield _output(*_runs(rows[owner[again]], (at[owner] + start)[again]))
        firsts = (~again & spread[owner]).nonzero()[0]
        for part in np.array_split(firsts, len(firsts) // 20_000 + 1):
            windows = [stretches[o][s:s + LENGTH] for o, s in zip(owner[part], start[part])]
            key = SubstringHash(np.frombuffer(b"".join(windows), np.uint8))(
                np.arange(len(part)) * LENGTH, np.arange(1, len(part) + 1) * LENGTH) if len(part) else np.zeros(0, np.uint64)
            place = (at[owner] + start)[part]
            yield _output(rows[owner[part]], place, place, key.view(np.int64), shard["rank"].to_numpy()[owner[part]], windows)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs found in shards, which have no key and come first, then windows first in their shard but not in the corpus.

    The runs are in order, and those that continue one another become one.
    """
    batches = iter(batches)
    for batch in batches:
        done = batch["key"].null_count
        row, first, last = (batch[c].slice(0, done).to_numpy() for c in ("row", "first", "last"))
        if done:
            at = np.append(True, (row[1:] != row[:-1]) | (first[1:] > last[:-1] + 1)).nonzero()[0]
            yield _output(row[at], first[at], np.maximum.reduceat(last, at))
        if done < batch.num_rows:
            batches = chain([batch.slice(done)], batches)
            break
    for shard in _shards(batches):
        shard = shard.sort_by([(c, "ascending") for c in ("rank", "row", "first")])
        windows = np.array(shard["stretch"].to_pylist(), f"S{LENGTH}")
        distinct, first = np.unique(windows, return_index=True)
        again = first[np.searchsorted(distinct, windows)] < np.arange(len(windows))
        row, start = shard["row"].to_numpy()[again], shard["first"].to_numpy()[again]
        yield _output(row, start, start)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(row, first, last): runs of windows, by their start, that occur earlier; ``docs`` has doc_id, text and row.

    Documents are in order of ``doc_id``, a missing one first, then ``row``.
    """
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for first, last, data, offsets in blocks(batch["text"]):
                start, _, hashes = anchors(data, offsets)
                owner = rows[first:last][np.searchsorted(offsets, start, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(owner)], ["anchor", "row"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ranks = batch["row"].to_numpy(), batch["rank"].to_numpy()
            lists = batch["shared"]
            for first, last, data, offsets in blocks(batch["text"]):
                known = np.unique(lists.slice(first, last - first).flatten().to_numpy())
                wanted, stripes = known & ~SPREAD_BITS, known & SPREAD_BITS
                start, end, hashes = anchors(data, offsets)
                hashes = hashes.view(np.int64)
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                real = (wanted[place] == hashes).nonzero()[0]
                start, end, hashes, spread = start[real], end[real], hashes[real], stripes[place[real]]
                owner = np.searchsorted(offsets, start, "right") - 1
                row, text = rows[first:last][owner], data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes + row % spread), pa.array(ranks[first:last][owner]), pa.array(row),
                     pa.array(start - offsets[owner]), pa.array(spread > 1),
                     pa.array([text[a:b + LENGTH - 1] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
                    ["key", "rank", "row", "start", "spread", "stretch"])

    marked = docs.select("row", "text").mapInArrow(marks, "anchor long, row long")
    stripes = F.least(F.ceil(F.col("count") / STRIPE), F.lit(SPREAD_BITS))
    shared = marked.groupBy("anchor").count().where("count > 1").select("anchor", F.col("anchor").bitwiseOR(stripes).alias("spread"))
    shared = marked.join(shared, "anchor").groupBy("row").agg(F.collect_set("spread").alias("shared"))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("rank")
    found = docs.join(shared, "row").select(rank, "row", "text", "shared").mapInArrow(
        stretches, "key long, rank long, row long, start long, spread boolean, stretch binary")
    found = found.repartition("key").sortWithinPartitions("key", "rank", "row", "start").mapInArrow(_sort_shards, _FOUND)
    return (found.repartition(F.coalesce("key", "row"))
            .sortWithinPartitions("key", "rank", "row", "first").mapInArrow(_merge_shards, _FOUND).select("row", "first", "last"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row; reads ``doc_id`` and ``text``.

    ``kept`` is the text's UTF-8 bytes without those covered by a string of ``LENGTH`` bytes that also starts in a document of
    smaller id or earlier in the same one. Null counts as empty, and a missing id as the smallest. Repeated rows
    are one document and all get its result; texts that share an id are ordered by a hash. Shorter texts stay whole.
    """
    texts = docs.select("doc_id", "text", row_key("doc_id", "text").alias("row"))  # both joins share one shuffle of it
    runs = repeated_runs(texts).groupBy("row").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for text, runs in zip(batch["text"], batch["runs"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                for r in runs.as_py() or ():
                    change[r["first"]] += 1
                    change[r["last"] + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                results.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = list(zip(*results)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64() if i < 3 else pa.binary()) for i, c in enumerate(columns))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(runs, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without passages that occur earlier in the corpus."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
