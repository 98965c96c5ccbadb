"""Mixing the sources of a corpus to target weights, by Pareto order sampling.

A source's target says how often each of its words is wanted. Every document first gets the whole copies
that are certain; for the fraction left, documents are ranked by random odds divided by the odds of their
inclusion and taken in that order until the source's words are used up. The order is a hash of the
document, so reruns agree and the choice needs no sort: the rank at which a source is full is found by
summing sizes per slice of ranks and looking closer into one slice, again and again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.blocks import row_key
from tidemark.llm.words import piece_count
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

#: Weights of the sources in order of their names, repeating; a missing name comes last.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Times that what is left of a target is offered to the documents that still fit.
FILLS = 3
#: Ranks are whole numbers of so many bits, and so many of them are told apart at a time.
RANK_BITS, SLICE_BITS = 24, 12


def target_sizes(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> list[float]:
    """Each source's share of the total by weight, at most ``most`` times its size.

    What a source can't take is shared by weight among those that still can.
    """
    left, targets, free = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    share = {i: weights[i % len(weights)] for i in free}
    while free:
        unit = left / sum(share[i] for i in free)
        full = {i for i in free if share[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else share[i] * unit
            left -= targets[i]
        free = free - full if full else set()
    return targets


def pareto_rank(key: Column, inclusion: Column) -> Column:
    """Random odds of a row, drawn by its key, over the odds of its inclusion, as a whole number.

    The quotient r is stored as r / (1 + r), which keeps the order.
    """
    draw = (F.pmod(F.xxhash64(key, F.lit("pareto")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = draw / (1 - draw) * (1 - inclusion) / F.greatest(inclusion, F.lit(1e-12))
    return F.floor(odds / (1 + odds) * ((1 << RANK_BITS) - 1))


def _last_ranks(rows: DataFrame, plan: list[dict]) -> dict[str, tuple[int, int]]:
    """(highest rank up to which a source's open rows fit into its ``room``, their size) of each source with such rows."""
    found, at = {}, {p["source"]: (0, 0) for p in plan if p["room"] > 0}
    for done in range(SLICE_BITS, RANK_BITS + 1, SLICE_BITS):
        if not at:
            break
        slices = rows.sparkSession.createDataFrame([(s, *a) for s, a in at.items()], "source string, within long, used long")
        sums = (_open_rows(rows, plan).withColumn("slice", F.shiftright("rank", RANK_BITS - done))
                .join(F.broadcast(slices), "source").where(F.shiftright("slice", SLICE_BITS) == F.col("within"))
                .groupBy("source", "room", "used", "slice").agg(F.sum("size").alias("size")))
        upto = sums.withColumn("upto", F.col("used") + F.sum("size").over(Window.partitionBy("source").orderBy("slice")))
        fits = F.col("upto") <= F.col("room")
        full = upto.groupBy("source", "used").agg(F.max(F.when(fits, F.col("upto"))).alias("sum"),
                                                  F.min(F.when(~fits, F.col("slice"))).alias("next"))
        at = {}
        for r in full.collect():
            used = r.used if r.sum is None else r.sum
            if r.next is None:  # all of them fit
                found[r.source] = ((1 << RANK_BITS) - 1, used)
            else:
                at[r.source] = (r.next, used)
    return found | {s: (place - 1, used) for s, (place, used) in at.items()}


def _plan_rows(spark: SparkSession, plan: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(p.values()) for p in plan], _PLAN).coalesce(1)


def _open_rows(rows: DataFrame, plan: list[dict]) -> DataFrame:
    """(source, room, size, rank) of the rows that a plan does not take yet but whose size is within the room left."""
    return (rows.join(F.broadcast(_plan_rows(rows.sparkSession, [p for p in plan if p["room"] > 0])), "source")
            .withColumn("rank", pareto_rank(F.col("row"), F.col("fraction")))
            .where((F.col("size") > 0) & (F.col("size") <= F.col("room")) & ~_is_taken()).select("source", "room", "size", "rank"))


_PLAN = ("source string, source_size long, target double, whole int, fraction double, room long, "
         "taken array<struct<least:long,upto:long,last:long>>")


def mixture_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """A row for each source: source, source_size, target, whole copies, fraction, room left, and which ranks are taken.

    A document is taken once more if, for any entry of ``taken``, its size is from ``least`` to ``upto`` and its rank at
    most ``last``. Sizes are numbers of white-space separated words. The plan has as many rows as there are
    sources, so it is small enough for the driver and for every executor.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # a missing source is one of its own
    sized = cut_lineage(docs.select(name.alias("source"), piece_count("text").alias("size"), row_key("doc_id", "text").alias("row")))
    sizes = sorted((tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (not r[0], r[0]))
    plan = []
    for (source, size), target in zip(sizes, target_sizes([n for _, n in sizes], weights, most)):
        whole = int(target / size + 1e-9) if size else 0
        plan.append({"source": source, "source_size": size, "target": target, "whole": whole,
                     "fraction": max(0.0, target / size - whole) if size else 0.0,
                     "room": max(0, round(target - whole * size)), "taken": []})
    for _ in range(FILLS):
        found = _last_ranks(sized, plan)
        for p in plan:
            last, used = found.get(p["source"], (-1, 0))
            p["taken"], p["room"] = [*p["taken"], (0, p["room"], last)], p["room"] - used
    doubled = [p | {"room": 2 * p["room"] - 1} for p in plan]  # one more comes nearer than none
    over = dict(map(tuple, _open_rows(sized, doubled).groupBy("source").agg(F.min(F.struct("size", "rank"))).collect()))
    for p in plan:
        if p["source"] in over:
            size, rank = over[p["source"]]
            p["taken"] = [*p["taken"], (size, size, rank)]
    return _plan_rows(docs.sparkSession, plan)


def _is_taken() -> Column:
    return F.exists("taken", lambda t: F.col("size").between(t["least"], t["upto"]) & (F.col("rank") <= t["last"]))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(doc, size, source_size, target, copies) for every row; ``doc`` holds the row itself.

    Reads ``doc_id``, ``source`` and ``text``. Null and empty texts have size 0 and no copies. Rows of equal id and
    text are taken together. An empty table gives an empty result.
    """
    plan = mixture_plan(docs, weights, most)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
                       piece_count("text").alias("size"), row_key("doc_id", "text").alias("row"))
    rows = rows.join(F.broadcast(plan), "source").withColumn("rank", pareto_rank(F.col("row"), F.col("fraction")))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + _is_taken().cast("int"))
    return rows.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    mixed = mix_sources(docs, weights, most).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
