"""License statements in documents: fixed phrases, and text blocks that contain most words of a template.

Blocks are overlapping stretches of words over the whole text, so a statement may run over several lines.
The second part is an exact set-similarity join. Words are ordered from rare to frequent over the whole corpus. A
block that holds the needed share of a template's words has at least one of them among the rarest few of both, so
only blocks that meet a template there are compared, and the places of the shared word and the number of words
left bound what they can share at all. Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import words
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_table

#: Phrases that state a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Statements that common licenses ask for, in lower case and without signs.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "all rights reserved": "all-rights-reserved",
}
CONTAINMENT = 0.9
#: Words of a block, and from the start of one to the next. Any ``BLOCK_WORDS - BLOCK_STEP`` words in a row, more than any
#: template has, stand together in one block.
BLOCK_WORDS, BLOCK_STEP = 40, 20


def phrase_places(phrase: str) -> Column:
    """Places in the column ``words`` where the words of ``phrase`` stand together, counted from 0."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: _all(
        [F.get("words", i + k) == part for k, part in enumerate(parts)]))
    return F.when(F.array_contains("words", parts[-1]) & F.array_contains("words", parts[0]), starts).otherwise(
        F.array().cast("array<int>"))


def labelled(phrase: str, label: str) -> Column:
    return F.transform(phrase_places(phrase), lambda i: F.struct(i.alias("place"), F.lit(label).alias("label")))


def needed(template: str, containment: float = CONTAINMENT) -> int:
    """How many of a template's different words make a match."""
    return math.ceil(containment * len(set(template.split())) - 1e-9)


def template_blocks() -> Column:
    """The distinct template words of each block of the column ``words`` that can match a template.

    A match misses too few words to miss all of the longest ones, so blocks without any of these are left out.
    """
    vocabulary = F.array(*map(F.lit, sorted({w for t in TEMPLATES for w in t.split()})))
    longest = {w for t in TEMPLATES for w in sorted(set(t.split()), key=lambda w: (-len(w), w))[:len(set(t.split())) - needed(t) + 1]}
    marks = F.array(*map(F.lit, sorted(longest)))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (BLOCK_WORDS - BLOCK_STEP), F.lit(1)), F.lit(BLOCK_STEP))
    found = F.filter(F.transform(starts, lambda i: F.array_intersect(vocabulary, F.slice("words", i, BLOCK_WORDS))),
                     lambda tokens: F.arrays_overlap(tokens, marks) & (F.size(tokens) >= min(map(needed, TEMPLATES))))
    return F.when(F.arrays_overlap("words", marks), found).otherwise(F.array().cast("array<array<string>>"))


def _all(conditions: list[Column]) -> Column:
    found = conditions[0]
    for c in conditions[1:]:
        found = found & c
    return F.coalesce(found, F.lit(False))


def template_matches(blocks: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """(id, label, score): templates of whose words a block holds at least the share ``containment``.

    ``blocks`` has an ``id`` and the distinct template words of a block, ``tokens``.
    """
    counts = dict(map(tuple, blocks.select(F.explode("tokens").alias("token")).groupBy("token").count().collect()))
    order = sorted({w for t in templates for w in t.split()}, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for text, label in templates.items():
        own = sorted(set(text.split()), key=order.index)
        need = needed(text, containment)
        rows += [(token, place, own, need, label) for place, token in enumerate(own[:len(own) - need + 1])]
    prefixes = blocks.sparkSession.createDataFrame(
        rows, "token string, template_place int, template array<string>, need int, label string")
    ordered = blocks.select("id", F.array_intersect(F.array(*map(F.lit, order)), "tokens").alias("tokens"))
    met = (ordered.select("id", "tokens", F.posexplode("tokens").alias("place", "token"))
           .join(F.broadcast(prefixes), "token")
           .where((F.size("tokens") >= F.col("need")) & (F.least(
               F.size("tokens") - F.col("place"), F.size("template") - F.col("template_place")) >= F.col("need"))))
    score = F.size(F.array_intersect("template", "tokens")) / F.size("template")
    return met.where(F.size(F.array_intersect("template", "tokens")) >= F.col("need")).select("id", "label", score.alias("score"))


def license_statements(docs: DataFrame) -> DataFrame:
    """License statements of every row; reads ``doc_id`` and ``text``.

    Returns doc_id, n_words, n_base (places of ``PHRASES``), first_word and last_word (the first and last of these places;
    null without any), base_labels, labels (those of similar blocks too; both distinct, sorted and joined by commas) and
    score (the largest share of a template's words in one block; 1 with a phrase). Null counts as empty; repeated rows
    give repeated rows; an empty table gives an empty result.
    """
    places = F.concat(*(labelled(phrase, label) for phrase, label in PHRASES.items()))
    found = cut_lineage(docs.select("doc_id", words("text").alias("words")).select(
        F.monotonically_increasing_id().alias("id"), "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.size("words") > 0, places).otherwise(F.array().cast("array<struct<place:int,label:string>>")).alias("places"),
        template_blocks().alias("blocks")))
    similar = template_matches(found.select("id", F.explode("blocks").alias("tokens"))).groupBy("id").agg(
        F.collect_set("label").alias("similar"), F.max("score").alias("score"))
    base, none = F.array_distinct("places.label"), F.array().cast("array<string>")
    return found.join(similar, "id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").cast("long").alias("first_word"), F.array_max("places.place").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("similar", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License statements of every document."""
    return license_statements(read_table(spark, base, "documents"))
