"""Aligned ids against a version that encodes whole texts and compares every pair of tokens."""

import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.vocabularies import byte_signs, read_file

SCHEMA = "doc_id long, text string, pair string, count string"
FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "thereof", "Über", "l'été", "naïve,", "x=1;", "中文字", "\n", "  ", "\t", "😀!", "internationalisation", "don't"]
    found = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(150)]
    found += [(200 + i, "".join(rng.choices("ab \n\t\x0b\x00\x1c\x85\xa0▁é中́.'<s>|", k=rng.randint(0, 25)))) for i in range(600)]
    return found + [(None, None), (None, "no id"), (5, "again and again"), (5, "again and again"), (900, ""), (901, None), (902, " "),
                    (903, "<|endoftext|> <unk></s>"), (904, "some words " * 400), (905, "word ▁ word")]


def plainly(texts):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FIRST))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], SECOND))
    byte, documents = byte_signs(), []
    for i, text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a_bytes = [bytes(byte[c] for c in token) for token in a.tokens]
        b = second.encode(text or "")
        b_bytes = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            documents.append((i, [], [], 0, "", Counter()))
            continue
        spans = [list(pairwise(accumulate(map(len, side), initial=0))) for side in (a_bytes, b_bytes)]
        common = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups, start = [], 0
        links = Counter()
        for end in common:
            own = [[(k, s) for k, s in zip(ids, side) if start < s[1] <= end] for ids, side in zip((a.ids, b), spans)]
            groups.append("|".join(",".join(str(k) for k, _ in side) for side in own))
            links.update((x, y) for x, s in own[0] for y, t in own[1] if s[0] < t[1] and t[0] < s[1])
            start = end
        documents.append((i, a.ids, b, len(common), ";".join(groups), links))
    return documents


def test_against_whole_texts(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA).repartition(3)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 500)
    monkeypatch.setattr(alignment, "REMEMBERED", 50)
    aligned = alignment.align(docs, read_file(FIRST), read_file(SECOND)).cache()
    plain = plainly(texts)
    want = sorted(((i, len(a), len(b), n, sum(links.values()), groups) for i, a, b, n, groups, links in plain), key=str)
    assert sorted((tuple(r)[:6] for r in aligned.collect()), key=str) == want
    assert sum(bool(d[1]) for d in plain) > 400

    counts = Counter(pair for d in plain for pair in d[5])
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = sorted(((i, sum(n for (a, b), n in links.items() if counts[a, b] == best[a]), sum(n * counts[p] for p, n in links.items()))
                   for i, _, _, _, _, links in plain), key=str)
    for most in (1 << 20, 20, 0.01):  # all pairs are sent to every task, some, none
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
        weighed = alignment.weigh_links(aligned).select("doc_id", "n_best", "count_sum")
        assert sorted((tuple(r) for r in weighed.collect()), key=str) == want
    assert alignment.weigh_links(alignment.align(docs.limit(0), read_file(FIRST), read_file(SECOND))).count() == 0
