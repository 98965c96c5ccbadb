"""Secrets in documents: patterns for known forms, and a small convolutional network for all other candidates.

Every long run of key-like characters is a candidate. The network reads its characters and those around it in
overlapping windows, and the highest of their scores counts, so a secret is seen wherever it stands in the run. It is
trained on the findings of the patterns against the other candidates; in half of the findings the text before the
secret is blanked, so the network also learns what a secret looks like where nothing announces it, and in a quarter
another candidate's characters stand there, as in a run that joins a path and a key. Its outputs are calibrated, and the
threshold is the highest that still finds ``RECALL`` of the findings.

All different windows train the network, and all of them count for calibration and threshold: each is scored by a helper
network that was trained without its fold. More windows than one task should hold are dealt into parts: the networks of the
first part are trained on by every part, the results are averaged, and the scores come from all parts.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

#: Pattern, number of the group that must be long enough, and its least length, in the order in which kinds are listed.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Characters that a window has before a place in a candidate, and from there on, and the step from window to window.
#: Any ``AFTER`` characters in a row stand together in one of the windows.
BEFORE, AFTER, STEP = 24, 48, 24
FILTERS, WIDTH = 16, 5
#: Different windows of each kind, findings of the patterns and others, that a task trains the network on at a time.
MOST_EXAMPLES = 20_000
#: How often all parts train the network and their results are averaged.
ROUNDS = 2
#: Parts of the windows, by their characters, without each of which a helper network is trained.
FOLDS = 4
RECALL = 0.95
#: Both kinds of example that are needed before a network is trained at all.
LEAST_EXAMPLES = 20


class Network(NamedTuple):
    filters: np.ndarray
    offsets: np.ndarray
    out: np.ndarray
    bias: float
    slope: float
    shift: float
    threshold: float


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, order of the kind, kind, end) of every finding of the patterns, sorted."""
    lower, found = text.lower(), []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind != "assign" or any(k in lower for k in KEYWORDS):
            found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def candidates(text: str, spans: list[tuple[int, int, str, int]]) -> list[tuple[int, int, bool, bytes]]:
    """(start, end, whether a pattern found it, characters around it) of every key-like run.

    A run with findings is listed once for each, with the window at the finding's start. The characters of any other run
    reach over all of its windows.
    """
    found = []
    for a, b in (m.span() for m in CANDIDATE.finditer(text)):
        known = [max(s, a) for s, _, _, e in spans if s < b and a < e]
        for first, last in [(k, k) for k in known] or [(a, a + (b - a - 1) // STEP * STEP)]:
            around = text[max(0, first - BEFORE):first].rjust(BEFORE) + text[first:last + AFTER].ljust(last - first + AFTER)
            found.append((a, b, bool(known), around.encode("latin-1", "replace")))
    return found


def windows(around: bytes) -> list[bytes]:
    """The windows of a candidate, from the characters around it."""
    return [around[i:i + BEFORE + AFTER] for i in range(0, len(around) - BEFORE - AFTER + 1, STEP)]


def _forward(net: Network, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = x.shape[1] - WIDTH + 1
    maps = sum(net.filters[k][x[:, k:k + n]] for k in range(WIDTH)) + net.offsets
    top = maps.argmax(axis=1)
    best = np.maximum(np.take_along_axis(maps, top[:, None], 1)[:, 0], 0)
    return best @ net.out + net.bias, best, top


def probabilities(net: Network, windows: list[bytes]) -> np.ndarray:
    """Calibrated probability of each candidate being a secret."""
    x = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)
    logits = np.concatenate([_forward(net, x[i:i + 1024])[0] for i in range(0, len(x), 1024)] or [np.zeros(0)])
    return 1 / (1 + np.exp(-np.clip(logits * net.slope + net.shift, -30, 30)))


def _examples(windows: list[bytes], known: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The windows' characters, with what announces a finding taken away from many, and the fold of each window."""
    x = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1).copy()
    place, at = random.random(len(x)), np.arange(BEFORE + AFTER)
    inside = (known & (place >= 0.75)).nonzero()[0]
    front = x[random.choice((~known).nonzero()[0], len(inside))][:, BEFORE + at % AFTER]
    shift = random.integers(0, STEP, (len(inside), 1))
    x[inside] = np.where(at < BEFORE + shift, front, np.take_along_axis(x[inside], np.maximum(at - shift, 0), 1))
    x[(place < 0.5) & known, :BEFORE] = 32
    return x, np.array([zlib.crc32(w) % FOLDS for w in windows])


def _descend(net: Network, x: np.ndarray, y: np.ndarray, batches: Iterable[np.ndarray]) -> Network:
    """Train the network on one batch of rows after the other."""
    values = [net.filters, net.offsets, net.out, np.array([net.bias])]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for t, rows in enumerate(batches, 1):
        logits, best, top = _forward(net, x[rows])
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
        back = error[:, None] * net.out * (best > 0)
        filters = 1e-4 * net.filters
        for k in range(WIDTH):
            np.add.at(filters[k], (np.take_along_axis(x[rows], top + k, 1), np.arange(FILTERS)), back)
        for i, slope in enumerate((filters, back.sum(axis=0), best.T @ error, np.array([error.sum()]))):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
            values[i] = values[i] - 0.01 * (means[i] / (1 - 0.9 ** t)) / (np.sqrt(squares[i] / (1 - 0.99 ** t)) + 1e-8)
        net = net._replace(filters=values[0], offsets=values[1], out=values[2], bias=float(values[3][0]))
    return net


def _descend_apart(nets: list[Network], x: np.ndarray, known: np.ndarray, fold: np.ndarray, random: np.random.Generator,
                   steps: int = 0) -> list[Network]:
    """Train each network on every row at least once: the last on all folds, the others on all but their own."""
    trained = []
    for i, net in enumerate(nets):
        sides = [s for s in ((known & (fold != i)).nonzero()[0], (~known & (fold != i)).nonzero()[0]) if len(s)]
        times = max([steps, *(-(-len(s) // 64) for s in sides)])
        passes = [np.concatenate([random.permutation(s) for _ in range(-(-64 * times // len(s)))]) for s in sides]
        batches = np.hstack([rows[:64 * times].reshape(times, 64) for rows in passes]) if sides else []
        trained.append(_descend(net, x, known.astype(float), batches))
    return trained


def _logits_apart(nets: list[Network], x: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """The output for each row of the network that was trained without its fold."""
    logits = np.zeros(len(x))
    for i in range(FOLDS):
        own = (fold == i).nonzero()[0]
        for rows in np.array_split(own, len(own) // 1024 + 1):
            logits[rows] = _forward(nets[i], x[rows])[0]
    return logits


def _calibrate(net: Network, logits: np.ndarray, truth: np.ndarray, times: np.ndarray, recall: float, odds: float) -> Network | None:
    """Calibration and threshold from logits of networks that did not see the examples, each of which counts ``times``."""
    if not truth.any():
        return None
    slope, shift, total = 1.0, 0.0, times.sum()
    spread = np.sqrt(times @ (logits - times @ logits / total) ** 2 / total)
    for _ in range(200):  # Platt scaling
        error = times * (1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30))) - truth) / total
        slope, shift = slope - 0.05 * (error @ logits) / (spread + 1), shift - 0.5 * error.sum()
    net = net._replace(slope=float(slope), shift=float(shift + np.log(odds)))
    scores = 1 / (1 + np.exp(-np.clip(slope * logits + net.shift, -30, 30)))[truth == 1]
    order = np.argsort(scores)
    upto = np.cumsum(times[truth == 1][order])
    return net._replace(threshold=float(scores[order][np.searchsorted(upto, int((1 - recall) * upto[-1]), "right")]))


def _start(windows: list[bytes], known: np.ndarray, steps: int = 400) -> tuple[list[Network], np.ndarray]:
    """Networks trained without each fold and, last, with all of them; and each window's output without its fold."""
    random = np.random.default_rng(5)
    x, fold = _examples(windows, known, random)
    net = Network(random.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.3, FILTERS), 0.0, 1.0, 0.0, 0.5)
    nets = _descend_apart([net] * (FOLDS + 1), x, known, fold, random, steps)
    return nets, _logits_apart(nets, x, fold)


def fit(windows: list[bytes], known: np.ndarray, recall: float = RECALL, steps: int = 400) -> Network | None:
    """Train, calibrate and set the threshold; None if there are too few examples of either kind."""
    if min(known.sum(), (~known).sum()) < LEAST_EXAMPLES:
        return None
    nets, logits = _start(windows, known, steps)
    return _calibrate(nets[-1], logits, known.astype(float), np.ones(len(known)), recall, 1.0)


_FOUND = "array<struct<start:int,kind:string,end:int>>"
_OTHER = "array<struct<start:int,end:int,known:boolean,around:binary>>"


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, found, others) of every row: findings of the patterns, and all candidates for the network."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])),
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("around", pa.binary())]))]
        for batch in batches:
            found, others = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = pattern_spans(text)
                found.append([{"start": a, "kind": kind, "end": b} for a, _, kind, b in spans])
                others.append([dict(zip(("start", "end", "known", "around"), c)) for c in candidates(text, spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kinds[0]), pa.array(others, kinds[1])],
                                             ["doc_id", "found", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found {_FOUND}, others {_OTHER}")


def train(scanned: DataFrame, most: int = MOST_EXAMPLES) -> Network | None:
    """A network from all different windows, of which a task holds about ``most`` of either kind at a time."""
    starts = F.sequence(F.lit(1), F.length("c.around") - (BEFORE + AFTER - 1), F.lit(STEP))
    examples = cut_lineage(scanned.select(F.explode("others").alias("c")).select("c.known", "c.around", F.explode(starts).alias("at"))
                           .select("known", F.substring("around", F.col("at"), F.lit(BEFORE + AFTER)).alias("window")).distinct())
    counts = {r[0]: r[1] for r in examples.groupBy("known").count().collect()}
    if min(counts.get(True, 0), counts.get(False, 0)) < LEAST_EXAMPLES:
        return None
    piles = {known: -(-n // most) for known, n in counts.items()}
    pile = F.pmod(F.xxhash64("window"), F.when(F.col("known"), piles[True]).otherwise(piles[False]))
    first = examples.where(pile == 0).orderBy(F.col("known").desc(), F.xxhash64("window"), "window").collect()
    windows, known = [bytes(r.window) for r in first], np.array([r.known for r in first], bool)
    if max(piles.values()) == 1:
        return fit(windows, known)
    return _train_on(_start(windows, known)[0], examples.withColumn("pile", pile), piles)


def _train_on(nets: list[Network], examples: DataFrame, piles: dict[bool, int]) -> Network | None:
    """Train the networks on all windows. Each part has a pile of either kind, so those of the rarer kind are in several."""
    parts = max(piles.values())
    own = F.when(F.col("known"), piles[True]).otherwise(piles[False])
    dealt = cut_lineage(examples.select("known", "window", F.explode(F.sequence("pile", F.lit(parts - 1), own)).alias("part")))

    def read(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.random.Generator]:
        part = part.sort_by([("known", "descending"), ("window", "ascending")])
        known, random = part["known"].to_numpy(), np.random.default_rng([5, part["part"][0].as_py()])
        return *_examples(part["window"].to_pylist(), known, random), known, random

    for _ in range(ROUNDS):
        def learn(part: pa.Table) -> pa.Table:
            x, fold, known, random = read(part)
            new = _descend_apart(nets, x, known, fold, random)
            values = np.concatenate([v for n in new for v in (n.filters.ravel(), n.offsets, n.out, [n.bias])])
            return pa.table({"place": np.arange(len(values)), "value": values})

        means = dealt.groupBy("part").applyInArrow(learn, "place long, value double").groupBy("place").agg(F.avg("value"))
        values = np.array([r[1] for r in sorted(means.collect())]).reshape(len(nets), -1)
        sizes = np.cumsum([nets[0].filters.size, FILTERS, FILTERS])
        nets = [net._replace(filters=f.reshape(net.filters.shape), offsets=offsets, out=out, bias=float(bias[0]))
                for net, (f, offsets, out, bias) in zip(nets, (np.split(v, sizes) for v in values))]

    def score(part: pa.Table) -> pa.Table:
        x, fold, known, _ = read(part)
        return pa.table({"known": known, "logit": np.round(np.clip(_logits_apart(nets, x, fold), -30, 30), 2)})

    scores = dealt.groupBy("part").applyInArrow(score, "known boolean, logit double").groupBy("known", "logit").count().collect()
    known, logits, times = (np.array(c, float) for c in zip(*sorted(scores)))
    return _calibrate(nets[-1], logits, known, times, RECALL, piles[False] / piles[True])


def _added(net: Network | None, others: list[dict]) -> list[tuple[int, int, str, int]]:
    open_ones = [c for c in others if not c["known"]]
    if net is None or not open_ones:
        return []
    parts = [windows(c["around"]) for c in open_ones]
    likely = probabilities(net, [w for part in parts for w in part]) >= net.threshold
    first = np.cumsum([0, *map(len, parts[:-1])])
    return [(c["start"], len(KINDS), "network", c["end"]) for c, yes in zip(open_ones, np.logical_or.reduceat(likely, first)) if yes]


def _listed(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row: doc_id, n_assign, n_access, n_hex, base_sha256 and spans; reads ``doc_id`` and ``text``.

    Spans are ``kind:start:end`` in characters, the end exclusive, sorted and joined by commas; ``base_sha256`` covers those
    of the patterns. Null counts as empty; repeated rows give repeated rows; an empty table gives an empty result.
    """
    scanned = cut_lineage(scan(docs))
    net = train(scanned)  # travels with the function, so tasks need no copy of this package
    order = {kind: i for i, kind in enumerate(KINDS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found, others in zip(batch["found"].to_pylist(), batch["others"].to_pylist()):
                base = [(s["start"], order[s["kind"]], s["kind"], s["end"]) for s in found]
                rows.append([*(sum(s[2] == kind for s in base) for kind in KINDS),
                             hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + _added(net, others))])
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64() if i < 3 else pa.string()) for i, c in enumerate(columns))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return scanned.mapInArrow(run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and other columns stay.

    Where a pattern finds only a part of a key-like run, the whole run goes.
    """
    net = train(cut_lineage(scan(docs)))

    def masked(text: str | None) -> str | None:
        spans = pattern_spans(text or "")
        others = [dict(zip(("start", "end", "known", "around"), c)) for c in candidates(text or "", spans)]
        parts, at = [], 0
        whole = [(c["start"], 0, "", c["end"]) for c in others if c["known"]]  # runs that a pattern finds a part of
        for start, _, _, end in sorted(spans + whole + _added(net, others)):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch["text"]], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, base, "documents"))
