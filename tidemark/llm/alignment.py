"""Alignment of two tokenizers' ids over the same text, and how common each linked pair of ids is.

Both tokenizers keep every byte, so each token ends at a known byte. Where tokens of both end at the same byte, the text is
cut: the ends of one side are looked up among those of the other, and the common ones, in order, slice both id lists into
groups. Tokens of a group are linked where they share bytes. No token reaches over the start of a word, so words are
aligned one at a time and each distinct word only once per task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.vocabularies import ByteEncoder, read_file
from tidemark.session import cut_lineage, fresh_dir
from tidemark.sources.tables import read_table

#: Where a word starts: a blank behind anything but white space. Neither tokenizer has tokens that reach across.
WORD_START = re.compile(r"(?<=\S)(?= )")
#: Blanks that do not start a word.
INNER_BLANK = re.compile(r"\s |\A ")
#: Words of which a task remembers the alignment.
REMEMBERED = 1 << 18
#: Characters whose new words are aligned together.
BLOCK_CHARS = 1 << 20
#: A linked pair is the first id times this, plus the second.
SECOND_IDS = 1 << 20
#: Pairs that are sent to every task, at most; these are the ones that most documents hold.
BROADCAST_PAIRS = 1 << 20


class Word(NamedTuple):
    """The alignment of a word: numbers of tokens and groups, linked pairs as 64-bit numbers, and the groups in writing."""

    first: int
    second: int
    groups: int
    links: bytes
    written: str


def split_words(text: str) -> list[str]:
    """The text cut before each word; the blank that starts a word, and one before the text, are left out."""
    return [word[1:] for word in WORD_START.split(" " + text)] if INNER_BLANK.search(text) else text.split(" ")


def cuts(first: list[int], second: list[int]) -> Iterator[tuple[int, int, int]]:
    """Each byte where tokens of both sides end, with the number of tokens of each side up to there."""
    count_first, count_second = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (first, second))
    for end in sorted(count_first.keys() & count_second.keys()):
        yield end, count_first[end], count_second[end]


def overlaps(first: list[int], second: list[int], i: int, j: int, k: int, m: int) -> Iterator[tuple[int, int]]:
    """Pairs of tokens i to j - 1 and k to m - 1 that share bytes; both stretches cover the same bytes."""
    while i < j:
        yield i, k
        a, b = first[i], second[k]
        i += a <= b
        k += b <= a


class Aligner:
    """Aligns texts word by word and remembers the words."""

    def __init__(self, first: bytes, second: bytes):
        self.known: dict[str, Word | None] = {}
        self.first = ByteEncoder(first)
        self.first_size = {i: len(token) for i, token in self.first.tokens.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        piece, size = self.second.id_to_piece, self.second.get_piece_size()
        self.pieces = [bytes([int(piece(i)[3:5], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode()
                       for i in range(size)]
        self.blank = [self.second.piece_to_id("▁")]

    def learn(self, words: list[str]) -> None:
        """Align new words side by side, or each alone if the second tokenizer changes one; such a word has no alignment."""
        ids = [found or self.blank for found in self.second.encode(words, num_threads=1)]
        b = list(chain.from_iterable(ids))
        pieces = [self.pieces[i] for i in b]
        text = " " + " ".join(words)
        if b"".join(pieces) != text.encode():
            if len(words) == 1:
                self.known[words[0]] = None
            else:
                for word in words:
                    self.learn([word])
            return
        a = self.first(text)
        ends_a, ends_b = list(accumulate(map(self.first_size.__getitem__, a))), list(accumulate(map(len, pieces)))
        links, written, i, k, start_a, start_b, word = [], [], 0, 0, 0, 0, 0
        word_end = len(ids[0])
        for _, j, m in cuts(ends_a, ends_b):
            if j - i == m - k == 1:
                links.append(a[i] * SECOND_IDS + b[k])
                written.append(f"{a[i]}|{b[k]}")
            else:
                links += [a[x] * SECOND_IDS + b[y] for x, y in overlaps(ends_a, ends_b, i, j, k, m)]
                written.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}")
            i, k = j, m
            if m == word_end:
                self.known[words[word]] = Word(j - start_a, m - start_b, len(written), array("q", links).tobytes(), ";".join(written))
                links, written, start_a, start_b, word = [], [], j, m, word + 1
                word_end += len(ids[word]) if word < len(ids) else 0

    def align(self, texts: list[str]) -> list[list[Word]]:
        """The alignments of each text's words; none if the text is empty or its bytes are changed."""
        split = [split_words(text) if text else [] for text in texts]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        new = {word for words in split for word in words if word not in self.known}
        # Behind white space a blank starts no word, so words that end in it are aligned alone.
        self.learn_all([word for word in new if word and not word[-1].isspace()])
        for word in new:
            if not word or word[-1].isspace():
                self.learn([word])
        found = [[self.known[word] for word in words] for words in split]
        return [[] if None in words else words for words in found]

    def learn_all(self, words: list[str]) -> None:
        for i in range(0, len(words), 1000):
            self.learn(words[i:i + 1000])


def align(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) of every row; reads ``doc_id`` and ``text``.

    ``first`` is the file of a byte-level vocabulary, which encodes a blank and the text; ``second`` is a piece model, which
    adds that blank itself. ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``. ``pairs`` has the distinct linked
    pairs of ids and ``times`` how often each is linked. Null and empty texts, and texts that the second tokenizer does not
    keep byte for byte, have no tokens: zeros and an empty list. Repeated rows are repeated; a table without rows gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy())
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + BLOCK_CHARS, "right")))
                part = batch.slice(first, last - first)
                rows, pairs, times = [], [], []
                for words in aligner.align(pc.fill_null(part["text"], "").to_pylist()):
                    links = np.frombuffer(b"".join([w.links for w in words]), np.int64)
                    distinct, n = np.unique(links, return_counts=True)
                    pairs.append(distinct)
                    times.append(n)
                    rows.append((sum(w.first for w in words), sum(w.second for w in words), sum(w.groups for w in words), len(links),
                                 ";".join([w.written for w in words])))
                ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
                *numbers, groups = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(n, pa.int64()) for n in numbers), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(ends, np.concatenate(pairs)), pa.ListArray.from_arrays(ends, np.concatenate(times))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                first = last

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): documents that hold each linked pair, and whether no pair of its first id is in more of them."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    # The pairs of one id are at most as many as the second tokenizer has ids.
    most = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / SECOND_IDS)))
    return counts.withColumn("best", F.col("count") == most)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned``, without the pairs, with ``n_best`` and ``count_sum`` over their links.

    Pairs that many documents hold go to every task, so no task gets all links of a common pair; how many such pairs there
    can be follows from the number of links. The links of all other pairs are joined by shuffling them.
    """
    spark = aligned.sparkSession
    path = fresh_dir(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = cut_lineage(pair_counts(rows))
    least = 1 + (counts.agg(F.sum("count")).first()[0] or 0) // BROADCAST_PAIRS
    common = F.broadcast(counts.where(F.col("count") >= least))
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select(
        "_row", F.col("_link.pairs").alias("pair"), F.col("_link.times").alias("times"))
    rare = links.join(common, "pair", "left_anti").join(counts.where(F.col("count") < least), "pair")
    sums = links.join(common, "pair").unionByName(rare).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, base: str, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model") -> DataFrame:
    """Groups and links between two tokenizers' ids in every document, and how common the links are in all documents."""
    aligned = align(read_table(spark, base, "documents"), read_file(first), read_file(second))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
