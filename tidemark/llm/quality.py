"""Text quality by importance resampling: how much likelier a text is in good documents than in all of them.

Two generative models count hashed n-grams: one in documents labelled as good, one in the whole corpus. A
document's weight is the ratio of its likelihoods, and documents are sampled by the largest sums of
log weight and Gumbel noise, which draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import LOWER, SubstringHash, blocks, mix, row_key
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

BUCKETS = 1 << 14
#: Parts of the labelled good documents, by a hash of their ids. Each is weighed by the counts of the others to set the size
#: of the sample.
FOLDS = 4
#: Share of the good documents whose weight is enough for the sample.
KEEP = 0.998
#: Kind of each byte: 0 white space, 1 letters and digits, 2 anything else.
KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word or run of signs and of every pair of neighbours.

    A pair of equal words has a bucket of its own, whatever the word, so endless repetition is seen in any language.
    """
    data = LOWER[data]
    kind = KIND[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    at = edge.nonzero()[0]
    start, end = at[:-1], at[1:]
    real = kind[start] > 0
    start, end = start[real], end[real]
    words = SubstringHash(data)(start, end)
    owner = np.searchsorted(offsets, start, "right") - 1
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), mix(words[:-1] * np.uint64(3) + words[1:]))
    together = owner[1:] == owner[:-1]
    found = np.concatenate([words, pairs[together]])
    return np.concatenate([owner, owner[1:][together]]), (mix(found) >> np.uint64(50)).astype(np.int64)


def _fold() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(FOLDS))


def ngram_counts(docs: DataFrame, good: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each bucket in each fold of the documents whose key is an ``id`` of ``good``, and in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((FOLDS + 1, BUCKETS), np.int64)
        for batch in batches:
            fold = batch["fold"].to_numpy()
            for first, last, data, offsets in blocks(batch["text"]):
                if len(data):
                    owner, bucket = ngram_buckets(data, offsets)
                    counts += np.bincount(fold[first:last][owner] * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
        places = counts.ravel().nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts.ravel()[places])], ["place", "n"])

    # Documents without an id match no label; the key of their text spreads them over the tasks of the join, which is made the
    # same way for few labels as for many.
    key = F.when(F.col("doc_id").isNull(), row_key("doc_id", "text")).otherwise(row_key("doc_id"))
    marked = docs.select(key.alias("id"), "text").join(good.select("id", _fold().alias("fold")).hint("merge"), "id", "left")
    rows = marked.select(F.coalesce("fold", F.lit(FOLDS)).cast("long").alias("fold"), "text").mapInArrow(run, "place long, n long")
    counts = np.zeros((FOLDS + 1) * BUCKETS)
    for place, n in rows.groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    counts = counts.reshape(FOLDS + 1, BUCKETS)
    return counts[:FOLDS], counts.sum(axis=0)


def log_ratios(good: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in good text over that in all text, both smoothed by the whole corpus."""
    base = (everything + 1) / (everything + 1).sum()
    weight = min(20 * BUCKETS, good.sum() + 1)
    share = lambda counts: (counts + weight * base) / (counts.sum() + weight)
    return np.log(share(good) / share(everything))


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, row, id, log_weight, apart) of every document.

    ``ratios`` has a row for each fold left out, which gives ``apart`` to the documents of that fold, and a last one for
    ``log_weight``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, fold = np.zeros((2, batch.num_rows)), batch["fold"].to_numpy()
            for first, last, data, offsets in blocks(batch["text"]):
                if len(data):
                    owner, bucket = ngram_buckets(data, offsets)
                    scores[0, first:last] = np.bincount(owner, shared.value[-1][bucket], last - first)
                    scores[1, first:last] = np.bincount(owner, shared.value[fold[first:last][owner], bucket], last - first)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], batch["id"], *map(pa.array, scores)],
                                             ["doc_id", "row", "id", "log_weight", "apart"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row"), row_key("doc_id").alias("id"), "text")
    return rows.withColumn("fold", _fold()).mapInArrow(run, f"doc_id {kind}, row long, id long, log_weight double, apart double")


def largest(rows: DataFrame, name: str, k: int) -> float:
    """The value that exactly the ``k`` largest of a column reach (more where it is tied), found by narrowing its range."""
    low, high = rows.agg(F.min(name), F.max(name)).first()
    above = 0
    while low < high:
        step = (high - low) / 1024
        if low + step == low:
            break
        place = F.least(F.floor((F.col(name) - low) / step), F.lit(1023))
        slices = {r[0]: r[1:] for r in rows.where(F.col(name).between(low, high)).groupBy(place).agg(
            F.count("*"), F.min(name), F.max(name)).collect()}
        for i in sorted(slices, reverse=True):
            count, low, high = slices[i]
            if above + count >= k:
                break
            above += count
    return low


def resample(docs: DataFrame, labels: DataFrame, keep: float = KEEP) -> DataFrame:
    """(doc_id, log_weight, score, selected, row) of every document.

    Reads ``doc_id`` and ``text``, and ``doc_id`` and ``quality`` of the labels. The size of the sample is the number of
    documents whose weight reaches that of all but the lowest ``1 - keep`` of the labelled good ones. All of these count for
    the weights and for that bound, for which each is weighed without the counts of its own fold. Null and empty texts have
    weight 1 (log 0). Without labelled good documents nothing is known and all are selected.
    """
    good = cut_lineage(labels.where("quality = 1 and doc_id is not null").select(row_key("doc_id").alias("id")).distinct())
    counts, everything = ngram_counts(docs, good)
    ratios = np.array([log_ratios(c, everything) for c in (*(counts.sum(axis=0) - counts), counts.sum(axis=0))])
    scored = cut_lineage(log_weights(docs, ratios))
    noise = -F.log(-F.log((F.pmod(F.xxhash64("row", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)))
    scored = scored.withColumn("score", F.col("log_weight") + noise)
    known = scored.join(good, "id").select("apart")
    n = known.count()
    if not n:
        return scored.select("doc_id", "log_weight", "score", F.lit(True).alias("selected"), "row")
    least = largest(known, "apart", math.ceil(keep * n))
    k = scored.where(F.col("log_weight") >= least).count()
    return scored.select("doc_id", "log_weight", "score", (F.col("score") >= largest(scored, "score", k)).alias("selected"), "row")


def keep_selected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are selected, with all their columns."""
    out = resample(docs, labels).where("not selected").select(F.col("row").alias("_row")).distinct()
    rows = docs.select(row_key("doc_id", "text").alias("_row"), F.struct("*").alias("_doc"))
    return rows.join(out, "_row", "left_anti").select("_doc.*")


def document_quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Importance weight of every document and whether the sample takes it."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "labels")).drop("row")
