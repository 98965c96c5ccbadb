"""Best-fit packing of tokenized documents into training sequences of one size.

The packing is planned on counts: how many pieces there are of each length, at most as many numbers as a sequence has
tokens. From the longest length down, all pieces of a length go to the sequences whose free space they fill best, whole
ranges of like sequences at a time. Each piece then takes the planned slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.vocabularies import WordEncoder, parts, read_file
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

#: Tokens of a training sequence.
SEQUENCE = 4096
#: Id that ends each document.
END = 1
#: Pieces of one length that are ranked together; a frequent length is ranked in several shares.
SHARE = 10_000
#: Characters that are encoded at a time, and tokens that are handed over at a time.
PART_CHARS = 1 << 20
HANDED_OVER = 1 << 20


def token_pieces(docs: DataFrame, vocabulary: bytes, size: int = SEQUENCE, end: int = END, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids) of each document's tokens, cut only where there are more than ``size``.

    Reads ``doc_id`` and ``text``. Every document ends with the id ``end``, so null and empty texts have that alone. The
    checksum is that of the ids as little-endian 32-bit numbers. Without ``with_ids`` the last column is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def handed_over(rows: list[tuple], ids: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        owner, piece, start, length, checksum = zip(*rows)
        columns = {"doc_id": pa.array(owner, kind), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                   "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(checksum, pa.int64())}
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32), np.concatenate(ids).astype(np.int32))
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, pieces, held = WordEncoder(shared.value), [], [], 0
        for batch in batches:
            kind = batch["doc_id"].type
            for owner, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = np.concatenate([*map(encode, parts(text.as_py() or "", PART_CHARS)), [end]]).astype("<u4")
                for start in range(0, len(tokens), size):
                    ids = tokens[start:start + size]
                    rows.append((owner, start // size, start, len(ids), zlib.crc32(ids)))
                    pieces += [ids] * with_ids
                    held += len(ids)
                    if held >= HANDED_OVER:
                        yield handed_over(rows, pieces, kind)
                        rows, pieces, held = [], [], 0
        if rows:
            yield handed_over(rows, pieces, kind)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def plan(counts: dict[int, int], size: int = SEQUENCE) -> np.ndarray:
    """Best-fit decreasing over counts of lengths: rows (length, rank, per_sequence, sequence, offset).

    The pieces of a length from ``rank`` on, up to the next row's, fill one sequence after the other from ``sequence`` on,
    ``per_sequence`` in each, side by side from ``offset``. Lengths fall and ranks rise from row to row. A sequence is
    used again only after its free space has more than halved, so the number of rows is bounded by ``size``, not by pieces.
    """
    free, spaces, used, rows = defaultdict(list), 0, 0, []  # ranges of sequences by free space; a bit for each space there is
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = spaces >> length
            if fitting:
                space = length + (fitting & -fitting).bit_length() - 1
                first, n = free[space].pop()
                spaces ^= (not free[space]) << space
            else:
                space, first, n = size, used, math.ceil(left / (size // length))
                used += n
            each = space // length
            taken = min(left, n * each)
            full, rest = divmod(taken, each)
            rows.append((length, rank, each, first, size - space))
            for start, many, now in ((first, full, space - each * length), (first + full, rest > 0, space - rest * length),
                                     (first + full + (rest > 0), n - full - (rest > 0), space)):
                if many and now:
                    free[now].append((start, int(many)))
                    spaces |= 1 << now
            rank, left = rank + taken, left - taken
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """The rows of ``pieces`` with the ``sequence_id`` and ``offset`` that each gets, by their ``length`` of 1 to ``size``.

    Sequences are filled from offset 0 without gaps, and no piece is cut. Equal rows are packed one by one; a table
    without rows gives none.
    """
    rows = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = rows.groupBy("length").count()
    found = {r["length"]: r["count"] for r in counts.collect()}
    if not found:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    planned = plan(found, size)
    lengths = rows.sparkSession.createDataFrame([(k, 1 + n // SHARE) for k, n in found.items()], "length long, _shares long")
    # At most ``size`` lengths.
    dealt = rows.join(F.broadcast(lengths), "length").withColumn("_share", F.pmod(F.xxhash64("_row"), "_shares")).drop("_shares")
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1))
    shares = dealt.groupBy("length", "_share").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(before, F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("length", "_share").orderBy("_row")) - 1
    ranked = dealt.withColumn("_rank", rank).join(shares.drop("_n"), ["length", "_share"])
    shared = rows.sparkSession.sparkContext.broadcast((planned, max(found.values())))

    @F.pandas_udf("sequence_id long, offset long")
    def slots(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan, most = shared.value
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(plan[:, 1] - plan[:, 0] * most, rank - length * most, "right") - 1
        _, first, each, sequence, offset = plan[at].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length})

    placed = ranked.withColumn("_slot", slots("length", F.col("_before") + F.col("_rank")))
    return placed.select(*pieces.columns, "_slot.*")


def training_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of packed pieces that have their ``ids``."""
    found = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("found"))
    return found.select("sequence_id", F.flatten("found.ids").alias("ids"))


def packed_documents(spark: SparkSession, base: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """The place of every document's tokens in as few sequences as best fit finds."""
    return pack(token_pieces(read_table(spark, base, "documents"), read_file(vocabulary), with_ids=False))
