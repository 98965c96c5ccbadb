"""Token counts of whole documents, attributed to their sections.

A document is encoded once, as a whole. The bytes that each token stands for give its span, and the spans are
joined with those of the sections by binary search. A token that crosses a boundary counts for the section
that holds its first byte, so the counts of the sections always add up to that of the document.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import read_table

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at a time; longer texts are cut where a blank follows a letter.
PIECE_CHARS = 100_000


def read_ranks(spark: SparkSession, path: str) -> list[str]:
    """The lines of a rank file (a base64 token and its rank each); a few megabytes at most."""
    return [r[0] for r in spark.read.text(path if "://" in path else f"file://{os.path.abspath(path)}").collect()]


class Encoder:
    """A byte-pair encoder that also knows how many bytes each of its tokens stands for."""

    def __init__(self, lines: list[str]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.width[rank] = len(token)

    def starts(self, text: str) -> np.ndarray:
        """The byte at which each token of ``text`` starts."""
        tokens, at = [], 0
        while at < len(text):
            end = at + PIECE_CHARS
            while end < len(text) and not (text[end] == " " and text[end - 1].isalpha()):
                end += 1
            tokens += self.encoding.encode_ordinary(text[at:end])
            at = end
        widths = self.width[np.array(tokens, np.int64)]
        return np.cumsum(widths) - widths


def attribute(starts: np.ndarray, section_starts: np.ndarray) -> np.ndarray:
    """Tokens of each section, by the section that holds a token's first byte; sections are in text order."""
    return np.bincount(np.searchsorted(section_starts, starts, "right") - 1, minlength=len(section_starts))


def line_starts(text: bytes) -> np.ndarray:
    """The byte at which each line starts; a line feed belongs to the line that it ends."""
    ends = (np.frombuffer(text, np.uint8) == 10).nonzero()[0] + 1
    return np.concatenate([[0], ends[ends < len(text)]])


def count_tokens(docs: DataFrame, ranks: list[str]) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_sections, section_tokens) for every row; reads ``doc_id`` and ``text``.

    Sections are the text's lines. Null and empty texts have no tokens and no sections; repeated rows give
    repeated rows; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                data = text.encode()
                found = attribute(encoder.starts(text), line_starts(data)) if text else np.zeros(0, np.int64)
                rows.append((len(data), int(found.sum()), len(found), found))
            sizes, tokens, sections, each = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(sections, pa.int64()), pa.array(each, pa.list_(pa.int64()))],
                ["doc_id", "n_bytes", "n_tokens", "n_sections", "section_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long, n_sections long, section_tokens array<long>")


def document_token_counts(spark: SparkSession, base: str, vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Tokens of every document and of each of its lines; ``vocabulary`` is a rank file below TOKENIZER_DIR."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    return count_tokens(read_table(spark, base, "documents"), read_ranks(spark, path))
