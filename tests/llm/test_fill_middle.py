"""Fill-in-the-middle texts against a version that works on decoded characters."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import fill_middle

SCHEMA = "doc_id long, text string, form string, draw0 string"


def plainly(i, text):
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return i, n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return i, n, form, a, b - a, out


def test_against_decoded_characters(spark):
    rng = random.Random(5)
    signs = "ab \n<P>SMéßя中😀\x00́"
    texts = [(i, "".join(rng.choices(signs, k=rng.randint(0, 40)))) for i in range(1200)]
    texts += [(None, None), (None, "no id"), (7, "again"), (7, "again"), (2000, ""), (2001, None), (2002, "a<M>b"), (2003, "😀"),
              (2004, "中é" * 700_000), (2005, "<"), (2006, "<P")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(3)
    made = fill_middle.fill_in_middle(docs)
    rows = made.withColumn("back", fill_middle.original("output", "form")).collect()
    assert sorted((tuple(r)[:-1] for r in rows), key=str) == sorted((plainly(i, t) for i, t in texts), key=str)
    assert sorted(r.back for r in rows) == sorted(t or "" for _, t in texts)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_own_shares_and_marks(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some (text) here").alias("text"))
    made = fill_middle.fill_in_middle(docs, moved=100, suffix_first=100, marks=("(p)", "(s)", "[m]"))
    assert {r[0] for r in made.select("form").distinct().collect()} == {"spm"}
    assert made.where(fill_middle.original("output", "form", ("(p)", "(s)", "[m]")) == "some (text) here").count() == 300


def test_character_positions():
    text = "aé中😀" * 9 + "z"
    places = fill_middle.Characters(np.frombuffer(text.encode(), np.uint8))
    n = np.arange(len(text) + 1)
    want = [len(text[:k].encode()) for k in n]
    assert places.after(n).tolist() == want and places.before(np.array(want)).tolist() == n.tolist()
