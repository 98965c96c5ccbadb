"""Toxicity by weak supervision: many lexicon and pattern voters, a model of their errors, and a linear classifier.

Voters are word beginnings and whole words that stand out in documents labelled as toxic. A generative model
estimates how often each, and the label itself, fires on toxic and on other texts; voters that fire together are
counted as one. A linear classifier is then trained on the posterior labels, so it also weighs words that are no
voters, and its scores are calibrated on the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import LOWER, SubstringHash, blocks, row_key
from tidemark.sources.tables import read_table

#: Labelled documents used for training, drawn by a hash of their id.
MOST_LABELLED = 8_000
#: Terms are whole words and their first so many bytes.
BEGINNINGS = (4, 5, 6)
VOTERS, FEATURES = 200, 1_000
THRESHOLD = 0.3
_TABLE_BITS = 20


class Model(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    bias: float


def held_out() -> Column:
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every word and of its beginnings, repeats included."""
    data = LOWER[data]
    word = (data > 127) | ((data >= 97) & (data <= 122))
    edge = np.diff(np.concatenate([[0], word.view(np.int8), [0]]))
    cuts = offsets[1:-1][(word[np.maximum(offsets[1:-1] - 1, 0)] & word[np.minimum(offsets[1:-1], len(data) - 1)])]
    start = np.sort(np.concatenate([(edge == 1).nonzero()[0], cuts]))
    end = np.sort(np.concatenate([(edge == -1).nonzero()[0], cuts]))
    hashes = SubstringHash(data)
    owner = np.searchsorted(offsets, start, "right") - 1
    found = [(owner, hashes(start, end))]
    for n in BEGINNINGS:
        long = end - start > n
        found.append((owner[long], hashes(start[long], start[long] + n)))
    return np.concatenate([o for o, _ in found]), np.concatenate([h for _, h in found])


def term_sets(docs: DataFrame) -> DataFrame:
    """(row, toxic, terms) of documents, each term once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                sets = [np.zeros(0, np.int64)] * (last - first)
                if len(data):
                    owner, term = terms(data, offsets)
                    sets = [np.unique(term[owner == i]).view(np.int64) for i in range(last - first)]
                yield pa.RecordBatch.from_arrays([batch["toxic"][first:last], pa.array(sets, pa.list_(pa.int64()))],
                                                 ["toxic", "terms"])

    return docs.select("toxic", "text").mapInArrow(run, "toxic int, terms array<long>")


def presence(sets: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row for each text and a column for each of the sorted ``chosen`` terms: 1 where the text has it."""
    found = np.zeros((len(sets), len(chosen)), np.float32)
    for row, own in zip(found, sets):
        row[np.searchsorted(chosen, np.intersect1d(own, chosen))] = 1
    return found


def label_model(votes: np.ndarray, prior: float, steps: int = 50) -> np.ndarray:
    """Posterior probability of each text being toxic; the last voter is its label, which can err like the others.

    Expectation maximisation over how often each voter fires on either kind of text. A voter's evidence is divided by
    the sum of its correlations with all voters, so that ten voters which always fire together weigh as much as one.
    The label keeps its full weight.
    """
    spread = votes - votes.mean(axis=0)
    norm = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    overlap = 1 / np.maximum(1, np.clip(spread.T @ spread / np.outer(norm, norm), 0, 1).sum(axis=0))
    overlap[-1] = 1
    belief = np.clip(votes[:, -1], 0.01, 0.99)
    for _ in range(steps):
        on = np.clip((belief @ votes + 1) / (belief.sum() + 2), 1e-4, 1 - 1e-4)
        off = np.clip(((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 2), 1e-6, 1 - 1e-4)
        odds = (votes * np.log(on / off) + (1 - votes) * np.log((1 - on) / (1 - off))) @ overlap
        belief = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def linear_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y, top = y.astype(np.float32), np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        top = x.T @ (x @ (top / np.linalg.norm(top)))
    rate = np.float32(1 / (0.3 * np.linalg.norm(top) + penalty))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - rate * slope
        w, ahead = new, new + np.float32((t - 1) / (t + 2)) * (new - w)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Model | None:
    """Fit on at most ``most_labelled`` labelled documents that are not held out; None without both kinds of label."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    found = term_sets(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")).toArrow()
    y = found["toxic"].to_numpy().astype(float)
    if not 0 < y.sum() < len(y):
        return None
    lists = found["terms"].combine_chunks()
    every = lists.flatten().to_numpy()
    sets = np.split(every, np.cumsum(lists.value_lengths().to_numpy())[:-1])
    seen, place = np.unique(every, return_inverse=True)
    toxic = np.bincount(place, np.repeat(y, [len(s) for s in sets]))
    other = np.bincount(place) - toxic
    lift = np.log((toxic + 0.1) / (y.sum() + 1)) - np.log((other + 0.1) / (len(y) - y.sum() + 1))
    worth = np.where(toxic >= min(3, y.sum()), lift * np.sqrt(toxic), -np.inf)
    order = np.argsort(-worth, kind="stable")
    order = order[np.isfinite(worth[order])]
    voters = np.sort(seen[order[:VOTERS][lift[order[:VOTERS]] > 2]])
    belief = label_model(np.column_stack([presence(sets, voters), y]).astype(float), y.mean()) if len(voters) else y
    features = np.sort(seen[order[:FEATURES][lift[order[:FEATURES]] > 1]])
    if not len(features):
        return None
    x = presence(sets, features)
    weights, bias = linear_fit(x, belief)
    (slope,), shift = linear_fit((x @ weights + bias)[:, None], y, 0.01)
    return Model(features, (weights * slope).astype(float), float(bias * slope + shift))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, row, score) of every document; a text without known terms has the score of the bias alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = model or Model(np.zeros(0, np.int64), np.zeros(0), -30.0)
        known = np.zeros(1 << _TABLE_BITS, bool)
        slot = lambda h: (h >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        known[slot(found.terms.view(np.uint64))] = True
        for batch in batches:
            scores = np.full(batch.num_rows, found.bias)
            for first, last, data, offsets in blocks(batch["text"]):
                if len(data) and len(found.terms):
                    owner, term = terms(data, offsets)
                    maybe = known[slot(term)]
                    owner, term = owner[maybe], term[maybe].view(np.int64)
                    place = np.minimum(np.searchsorted(found.terms, term), len(found.terms) - 1)
                    real = found.terms[place] == term
                    once = np.unique(owner[real] * len(found.terms) + place[real])
                    scores[first:last] += np.bincount(once // len(found.terms), found.weights[once % len(found.terms)],
                                                      last - first)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))))], ["doc_id", "row", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text").mapInArrow(
        run, f"doc_id {kind}, row long, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document being toxic, and whether it was kept from training."""
    docs = read_table(spark, base, "documents")
    return score(docs, train(docs, read_table(spark, base, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
