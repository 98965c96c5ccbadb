"""Documents that contain passages of benchmark items, found by winnowed fingerprints.

Of every ``WINDOW - GRAM + 1`` neighbouring word k-grams the one with the smallest hash is kept, so any
``WINDOW`` words that a document shares with an item also share a kept k-gram at the same place. Equal
fingerprints are joined and each hit is extended along its alignment, word by word, which makes the result
exact. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import row_key
from tidemark.llm.words import words
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

WINDOW = 13
GRAM = 4
#: A document counts as contaminated from one word in so many inside shared windows.
ONE_IN = 20
#: Benchmark fingerprints up to which they are sent to every executor (some 30 bytes each).
BROADCAST_ROWS = 1_000_000
#: Bits of a fingerprint that hold the place; a string has fewer words than 2^30.
PLACE_BITS = 30


def _merged(rows: DataFrame, name: str, width: int, merge: Callable[[Column, Column], Column]) -> DataFrame:
    """Each value of an array merged with the ``width - 1`` after it, by doubling what is merged so far."""
    done = 1
    while done < width:
        step = min(done, width - done)
        left = F.greatest(F.size(name) - step, F.lit(0))
        rows = rows.withColumn(name, F.zip_with(F.slice(name, 1, left), F.slice(name, step + 1, left), merge))
        done += step
    return rows


def winnowed(rows: DataFrame, name: str, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``rows`` with a column ``name``: of each run of ``window`` of its ``words``, the k-gram of smallest hash.

    An entry holds the hash above the place of the k-gram. Texts of fewer words have none; neighbouring runs
    mostly keep the same k-gram, which is listed once.
    """
    rows = rows.withColumn(name, F.transform("words", lambda w: F.xxhash64(w)))
    rows = _merged(rows, name, gram, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b))
    rows = rows.withColumn(name, F.transform(name, lambda h, i: h.bitwiseAND(F.lit(-1 << PLACE_BITS)) + i))
    return _merged(rows, name, window - gram + 1, lambda a, b: F.least(a, b)).withColumn(name, F.array_distinct(name))


def _opened(rows: DataFrame, name: str, *keep: str) -> DataFrame:
    """One row for each winnowed k-gram, with its hash and place apart."""
    return rows.select(*keep, F.explode(name).alias("mark")).select(
        *keep, F.shiftright("mark", PLACE_BITS).alias("hash"),
        F.col("mark").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int").alias("place"))


def _extended(hits: DataFrame, window: int) -> DataFrame:
    """(row, item_id, places): the words inside windows of the item that stand where the hit aligns it."""
    width = F.least(F.lit(window), F.size("item_words"))
    same = F.transform("item_words", lambda w, i: F.when(
        (F.col("shift") + i >= 0) & (F.col("shift") + i < F.size("words")),
        F.get("words", F.col("shift") + i) == w).otherwise(False))
    starts = F.filter(F.sequence(F.lit(0), F.size("same") - width),
                      lambda i: F.forall(F.slice("same", i + 1, width), lambda x: x))
    places = F.flatten(F.transform("starts", lambda i: F.sequence(
        F.col("shift") + i, F.col("shift") + i + width - 1)))
    return (hits.withColumn("same", same).withColumn("starts", starts).where(F.size("starts") > 0)
            .select("row", "item_id", places.alias("places")))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """What each document shares with the benchmark; reads ``doc_id``, ``text`` and ``item_id``, ``text``.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Returns for every row of
    ``docs``: doc_id, n_words, n_hit (words inside any occurrence of a window), item_ids (of the items with such
    windows, sorted as strings; items without an id hit but are not listed) and ``row``, a key of the row's
    content. Null and empty texts have no words and no hits; repeated rows give repeated rows; an empty
    benchmark hits nothing.
    """
    items = cut_lineage(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
                        .where(F.size("words") > 0).distinct())
    width = F.least(F.size("words"), F.lit(window))
    widths = [r[0] for r in items.select(width).distinct().collect()]  # a shorter item has a window of its own width
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("row"), words("text").alias("words"))
    marked = texts
    for own in widths:
        marked = winnowed(marked, f"marks{own}", own, min(gram, own))
    marked = cut_lineage(marked.withColumn("n_words", F.size("words").cast("long")).drop("words"))
    hits = []
    for own in widths:
        marks = cut_lineage(_opened(winnowed(items.where(width == own), "marks", own, min(gram, own)), "marks", "item_id", "words")
                            .withColumnsRenamed({"words": "item_words", "place": "item_place"}))
        if marks.count() <= BROADCAST_ROWS:
            marks = F.broadcast(marks)
        hits.append(_opened(marked, f"marks{own}", "row").join(marks, "hash").select(
            "row", "item_id", "item_words", (F.col("place") - F.col("item_place")).alias("shift")))
    if not hits:
        return marked.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                             F.array().cast("array<string>").alias("item_ids"), "row")
    hits = reduce(DataFrame.unionByName, hits).distinct().groupBy("row").agg(
        F.collect_list(F.struct("item_id", "item_words", "shift")).alias("hits"))
    found = docs.select(row_key("doc_id", "text").alias("row"), "text").join(hits, "row").dropDuplicates(["row"])
    found = found.select("row", words("text").alias("words"), "hits").select("row", "words", F.inline("hits"))
    shared = (_extended(found, window).groupBy("row")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
                   F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return marked.join(shared, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "row")


def contaminated(one_in: int = ONE_IN) -> Column:
    """Whether shared windows hold at least one in ``one_in`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    bad = benchmark_overlap(docs, benchmark, window).where(contaminated()).select(F.col("row").alias("_row")).distinct()
    rows = docs.select(row_key("doc_id", "text").alias("_row"), F.struct("*").alias("_doc"))
    return rows.join(bad, "_row", "left_anti").select("_doc.*")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document: shared words, the items and whether it counts as contaminated."""
    found = benchmark_overlap(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
