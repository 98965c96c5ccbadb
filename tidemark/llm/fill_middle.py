"""Fill-in-the-middle training texts: the middle of a text moves behind its prefix and suffix.

Texts are cut between characters. Their UTF-8 bytes are read as 64-bit words; arithmetic on whole words marks the byte
that ends each character, bit counts per word are summed up, and a cut is found by searching these sums for its word
and then selecting the marked byte within the word. No text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import blocks
from tidemark.sources.tables import read_table

#: Signs in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_LOW = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_BYTE = np.uint64(8)


class Characters:
    """Character positions in a buffer of UTF-8 text."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros(len(data) // 8 * 8 + 16, np.uint8)
        padded[:len(data)] = data
        word = padded.view("<u8")
        # The lowest bit of every byte that starts a character: all but those with the two top bits 10.
        starts = (~(word >> np.uint64(7)) | (word >> np.uint64(6))) & _LOW
        # A byte ends a character where the next one starts one; that of a word's last byte is in the next word.
        self.ends = starts >> _BYTE
        self.ends[:-1] |= starts[1:] << np.uint64(56)
        self.ends[len(data) // 8:] &= self._below(np.uint64(len(data) % 8))
        self.ends[-1] = 0
        self.sums = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    @staticmethod
    def _below(byte: np.ndarray) -> np.ndarray:
        return (np.uint64(1) << byte * _BYTE) - np.uint64(1)

    def before(self, at: np.ndarray) -> np.ndarray:
        """Characters that end before each byte."""
        word = at // 8
        return self.sums[word] + np.bitwise_count(self.ends[word] & self._below((at % 8).astype(np.uint64)))

    def after(self, n: np.ndarray) -> np.ndarray:
        """The byte that follows the first ``n`` characters, for each n."""
        word = np.maximum(np.searchsorted(self.sums, n) - 1, 0)
        wanted = (n - self.sums[word]).astype(np.uint64)
        # Each byte of the product counts the marks up to it; the top bit of a byte then tells whether it has enough.
        enough = ((self.ends[word] * _LOW | _HIGH) - wanted * _LOW) & _HIGH
        return np.where(n > 0, 8 * word + 9 - np.bitwise_count(enough).astype(np.int64), 0)


def rearrange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, ...]) -> bytes:
    """The text cut at two bytes, in the order of ``form``."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))
    return b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))


def draw(i: int, seed: int) -> Column:
    """The ``i``-th random number from 0 to 2^32 - 1 of a document, from a hash of its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}")


def fill_in_middle(docs: DataFrame, moved: int = 90, suffix_first: int = 20, seed: int = 1,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row; reads ``doc_id`` and ``text``.

    ``moved`` percent of the texts are cut at two random places, chosen by a hash of the id, so that reruns agree and
    rows that share an id are cut alike. ``suffix_first`` percent of those start with the suffix (form ``spm``), the others
    with the prefix (``psm``). The rest, empty texts and texts that contain one of ``marks`` stay as they are (``plain``,
    without lengths). Null texts count as empty, null ids as an id of their own. Tables without rows give none.
    """
    signs = tuple(m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = [batch[f"draw{i}"].to_numpy() for i in range(4)]
            for first, last, data, offsets in blocks(batch["text"]):
                places = Characters(data)
                counts = places.before(offsets)
                n = np.diff(counts)
                cuts = np.sort([d[first:last] % (n + 1) for d in draws[:2]], axis=0)
                at = places.after(counts[:-1] + cuts) - offsets[:-1]
                forms = np.where(draws[3][first:last] % 100 < suffix_first, "spm", "psm").astype(object)
                forms[(n == 0) | (draws[2][first:last] % 100 >= moved)] = "plain"
                raw, bounds, texts = data.tobytes(), offsets.tolist(), []
                for i, (form, a, b) in enumerate(zip(forms.tolist(), *at.tolist())):
                    text = raw[bounds[i]:bounds[i + 1]]
                    if form != "plain" and any(s in text for s in signs):
                        form = forms[i] = "plain"
                    texts.append(text if form == "plain" else rearrange(text, a, b, form, signs))
                plain = forms == "plain"
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:last], pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *(draw(i, seed) for i in range(4))).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks))
    prefix, suffix = (F.when(form == "psm", F.get(parts, F.lit(a))).otherwise(F.get(parts, F.lit(b))) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """Form and cuts of every document, with the hashes of its training text and of the text rebuilt from that."""
    moved = fill_in_middle(read_table(spark, base, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original("output", "form"), 256).alias("restored_sha256"))
