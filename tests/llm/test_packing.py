"""Packed documents against the tokenizer itself and against best fit over single pieces."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing
from tidemark.llm.vocabularies import WordEncoder, read_file

SCHEMA = "doc_id long, text string, length string, ids string"
VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    signs = "abcdestrel   ''.,!0123\nÉßñ²中́<>"
    found = [(i, "".join(rng.choices(signs, k=int(rng.paretovariate(0.6)) % 3000))) for i in range(300)]
    found += [(i % 7, "the same again") for i in range(60)]
    return found + [(None, None), (None, "x"), (301, ""), (302, None), (303, "<|endoftext|> it's"), (304, "word " * 9000), (305, "a" * 5000)]


def single_best_fit(lengths, size):
    free = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(free, length)
        insort(free, (free.pop(at) if at < len(free) else size) - length)
    return len(free)


def planned(counts, size):
    """Every planned slot as (sequence, offset, length)."""
    rows = packing.plan(counts, size)
    for i, (length, rank, each, sequence, offset) in enumerate(rows):
        last = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
        for k in range(last - rank):
            yield int(sequence + k // each), int(offset + k % each * length), int(length)


def gapless(slots, size):
    filled = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert filled[sequence] == offset
        filled[sequence] += length
    assert max(filled.values()) <= size
    return len(filled)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = random.Random(seed)
    size = rng.choice([1, 7, 64, 501])
    lengths = [min(size, 1 + int(rng.paretovariate(rng.choice([0.3, 0.8])) - 1)) for _ in range(3000)]
    counts = Counter(lengths)
    slots = list(planned(counts, size))
    assert Counter(length for *_, length in slots) == counts
    assert gapless(slots, size) == single_best_fit(lengths, size)


def test_encoder_gives_the_tokenizers_ids(tokenizer):
    rng, encode = random.Random(8), WordEncoder(read_file(VOCABULARY))
    assert all(encode.encoding._core_bpe.encode_single_piece(token) == [i] for token, i in encode.encoding._mergeable_ranks.items()
               if token != b"  ")
    for signs in ("abcdesSTRVElmd'''  \n\t.,;:!?-_0123éÉßİñ<>’€", "abST' \x1c\x85\xa0σΣ²½中😀́<|>"):
        for _ in range(3000):
            text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
            assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_documents(spark, texts, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARE", 20)  # frequent lengths are ranked in several shares
    monkeypatch.setattr(packing, "PART_CHARS", 1000)
    monkeypatch.setattr(packing, "HANDED_OVER", 500)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(3)
    size = 512
    packed = packing.pack(packing.token_pieces(docs, read_file(VOCABULARY), size), size).cache()
    rows = packed.collect()
    want = []
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(i, s // size, s, ids[s:s + size]) for s in range(0, len(ids), size)]
    assert sorted(((r.doc_id, r.piece, r.start, r.ids) for r in rows), key=str) == sorted(want, key=str)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    assert gapless([(r.sequence_id, r.offset, r.length) for r in rows], size) == single_best_fit([len(w[-1]) for w in want], size)
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(packed).collect()}
    assert all(sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    assert packing.pack(packing.token_pieces(docs.limit(0), read_file(VOCABULARY))).count() == 0
