"""Corpus operators against brute-force versions on small made-up texts, with null, empty, long and repeated rows."""

import base64
import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, fingerprints, licenses, mixing, quality, secret_scan, simhash, suffix_dedup,
                          token_counts, toxicity)
from tidemark.llm.blocks import row_key

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# An extra column that clashes with names used inside the operators.
SCHEMA = "doc_id long, text string, source string, row string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    names = ["".join(rng.choice("abcdeÉé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(names, k=40))
    rows = [(i, " ".join(rng.choices(names, k=rng.randint(1, 90)))) for i in range(40)]
    rows += [(40 + i, f"{rows[i][1]} {passage}") for i in range(5)]
    rows += [(50, rows[7][1]), (51, rows[30][1]), (7, rows[7][1]), (None, None), (60, ""), (61, None), (62, " \t\n"),
             (63, " ".join(rng.choices(names, k=6000))), (64, "Under the MIT\nLicense"), (None, passage)]
    return [(i, t, f"s{(i or 0) % 3}" if i != 60 else None, "x") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(rows):
    return sorted((tuple(r) for r in rows), key=str)


def simhash_of(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    parts = [" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, texts, none):
    prints = [(i, simhash_of(t)) for i, t, *_ in texts]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{p:016x}", least[g]) for (i, p), g in zip(prints, group)]
    assert plain(simhash.near_duplicate_groups(docs).drop("row").collect()) == plain(want)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicate_groups(none).count() == 0


def test_groups_without_an_id_of_their_own_are_kept_apart(spark):
    texts = ["one two three four five", "six seven eight nine ten", "red green blue black white", "north south east west up"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in zip([None, None, 5, 5], texts)] * 2, SCHEMA)
    assert sorted(r.text for r in simhash.keep_one_per_group(docs).collect()) == sorted(texts)


def test_every_close_pair_shares_a_mask():
    rng = random.Random(1)
    for n in (10, 10**6, 10**9):
        for _ in range(200):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << k for k in rng.sample(range(64), 4))
            assert any(a & m == b & m for m in simhash.part_masks(n))


def test_benchmark_overlap(spark, docs, texts, none):
    items = [(1, texts[40][1][-150:]), (2, "under the mit"), (None, texts[3][1]), (3, None), (1, texts[40][1][-150:]), (4, "")]
    known = [(i, words(t)) for i, t in items if words(t)]
    want = []
    for i, t, *_ in texts:
        own, hit, found = words(t), set(), set()
        for item, w in known:
            n = min(13, len(w))
            grams = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
            places = [k for k in range(len(own) - n + 1) if tuple(own[k:k + n]) in grams]
            hit.update(p for k in places for p in range(k, k + n))
            found |= {str(item)} if places and item is not None else set()
        want.append((i, len(own), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert plain(decontamination.benchmark_overlap(docs, benchmark).drop("row").collect()) == plain(want)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == sum(not (h and 20 * h >= n) for _, n, h, _ in want)
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_overlap(none, benchmark).count() == 0


def test_repeated_passages(docs, texts, none, monkeypatch):
    seen, want = set(), {}
    for i, t in sorted({(i, t) for i, t, *_ in texts}, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None)):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        want[i, t] = (i, len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    want = plain(want[i, t] for i, t, *_ in texts)
    assert plain(suffix_dedup.remove_repeats(docs).collect()) == want
    monkeypatch.setattr(suffix_dedup, "STRIPE", 2)  # anchors spread over shards, merged afterwards
    assert plain(suffix_dedup.remove_repeats(docs).collect()) == want
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_repeats_side_by_side_are_one_run(spark):
    """A copied document has one run, however many anchors its windows have."""
    text = "".join(random.Random(3).choices("abcdefgh ", k=3000))
    docs = spark.createDataFrame([(1, text, 1), (2, text + "!", 2)], "doc_id long, text string, row long")
    assert plain(suffix_dedup.repeated_runs(docs).collect()) == [(2, 0, 3000 - suffix_dedup.LENGTH)]


def test_suffix_array_and_common_prefixes():
    text = np.frombuffer(b"abracadabra" * 30 + b"banana" * 20, np.uint8)
    data = text.tobytes()
    order = suffix_dedup.suffix_array(text, len(text))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = suffix_dedup.common_prefixes(text, order, 100)
    for k in range(1, len(order)):
        a, b = data[order[k]:], data[order[k - 1]:]
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == min(n, 100)


def test_source_mixture(docs, texts, none):
    assert mixing.target_sizes([100, 100, 100]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.target_sizes([10, 500, 500]) == pytest.approx([30, 2 / 3 * 980, 1 / 3 * 980])
    assert mixing.target_sizes([0, 5]) == [0, 5]
    rows = mixing.mix_sources(docs).collect()
    assert plain((r.doc.doc_id, r.size) for r in rows) == plain((i, len((t or "").split())) for i, t, *_ in texts)
    assert all(0 <= r.copies <= 3 for r in rows)
    for source in {r.doc.source for r in rows}:
        own = [r for r in rows if r.doc.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(0.1 * own[0].target, max(r.size for r in own) / 2)
    assert plain(mixing.mix_sources(docs).collect()) == plain(rows)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mixed_documents(none).count() == 0


def test_license_statements(spark, none):
    rows = [(1, "So it is. Under the MIT License, under the mit license"), (2, "This work is licensed under the GNU General Public"
             " License, version 3."), (3, "the license of mit"), (4, None), (5, "CC-BY-NC"), (5, "CC-BY-NC"), (6, "")]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    found = {r.doc_id: tuple(r)[1:] for r in licenses.license_statements(docs).collect()}
    assert found[1] == (11, 2, 3, 7, "mit", "mit", 1.0)
    assert found[2][1:6] == (0, None, None, "", "gpl-3")
    assert found[3] == (4, 0, None, None, "", "", 0.0) and found[4] == found[6] == (0, 0, None, None, "", "", 0.0)
    assert found[5] == (3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)
    assert licenses.license_statements(none).count() == 0


def test_license_statements_over_several_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    apart = f"all {'of these ' * 40} rights {'of those ' * 40} reserved"
    texts = [f"{'some words ' * n}\n{t}" for n in range(0, 25, 3) for t in (mit, bsd, apart)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.labels for r in licenses.license_statements(docs).collect()}
    assert [found[i] for i in range(len(texts))] == ["mit", "bsd", ""] * (len(texts) // 3)


def test_secrets(spark, none):
    # Made-up credentials.
    text = 'é Token = "abcdefghijkl" AKIAABCDEFGHIJKLMN0 password: short 0123456789abcdef'
    docs = spark.createDataFrame([(1, text, "s", "x"), (2, None, "s", "x"), (2, None, "s", "x")], SCHEMA)
    rows = plain(secret_scan.find_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex", "spans").collect())
    assert rows == [(1, 1, 1, 1, "assign:2:23,access:25:44,hex:61:77"), (2, 0, 0, 0, ""), (2, 0, 0, 0, "")]
    assert secret_scan.mask_secrets(docs).where("doc_id = 1").first().text == 'é [secret]" [secret] password: short [secret]'
    assert secret_scan.find_secrets(none).count() == 0


def test_no_part_of_a_key_is_left(spark):
    # A made-up key with a hexadecimal stretch inside.
    key = "ZxQpLmWvKjHg0123456789abcdefQwErTyUiOpZxCv"
    docs = spark.createDataFrame([(1, f"See {key}, and go on", "s", "x")], SCHEMA)
    assert secret_scan.mask_secrets(docs).first().text == "See [secret], and go on"


def test_models_travel_to_tasks_without_this_package(tmp_path):
    """Fitted models reach workers that cannot import the library."""
    models = toxicity.Model(np.arange(2), np.ones(2), 0.5), secret_scan.fit([bytes(secret_scan.BEFORE + secret_scan.AFTER)] * 40, np.arange(40) % 2 == 0)
    path = tmp_path / "function"
    path.write_bytes(cloudpickle.dumps(lambda: [type(m).__name__ for m in models]))
    code = f"import pickle; print(pickle.load(open({str(path)!r}, 'rb'))())"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True,
                          env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
    assert done.stdout.strip() == "['Model', 'Network']", done.stderr


def test_network_tells_keys_from_words():
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("abcdefXYZ0123456789", k=30))
    word = lambda: "".join(rng.choices("aeinrst", k=30))
    window = lambda s: ("key is".rjust(secret_scan.BEFORE) + s.ljust(secret_scan.AFTER)).encode()
    known = np.arange(600) % 2 == 0
    net = secret_scan.fit([window(key() if k else word()) for k in known], known)
    likely = secret_scan.probabilities(net, [window(key()) for _ in range(50)] + [window(word()) for _ in range(50)]) >= net.threshold
    assert likely[:50].mean() >= 0.8 and likely[50:].mean() <= 0.1


def test_network_learns_from_rare_findings(spark):
    rng = random.Random(6)
    # Made-up credentials among far more other runs.
    texts = ["password = " + "".join(rng.choices("abcdefXYZ0123456789", k=30)) for _ in range(60)]
    texts += [" ".join("".join(rng.choices("aeinrst", k=24)) for _ in range(100)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    assert secret_scan.train(secret_scan.scan(docs), 2000) is not None


def test_network_learns_from_all_windows(spark, monkeypatch):
    rng = random.Random(7)
    # Made-up credentials and other runs; a task holds few of them at a time.
    key = lambda: "".join(rng.choices("abcdefXYZ0123456789", k=30))
    word = lambda: "".join(rng.choices("aeinrst", k=30))
    docs = spark.createDataFrame([(i, f"password = {key()} {word()} {word()} {word()}", "s", "x") for i in range(800)], SCHEMA)
    seen = spark.sparkContext.accumulator(0)
    real = secret_scan._examples
    monkeypatch.setattr(secret_scan, "_examples", lambda windows, known, random: seen.add(len(windows)) or real(windows, known, random))
    scanned = secret_scan.scan(docs).localCheckpoint()
    net = secret_scan.train(scanned, 400)
    window = lambda s: (" " * secret_scan.BEFORE + s.ljust(secret_scan.AFTER)).encode()
    likely = secret_scan.probabilities(net, [window(key()) for _ in range(50)] + [window(word()) for _ in range(50)]) >= net.threshold
    assert likely[:50].mean() >= 0.8 and likely[50:].mean() <= 0.1
    assert seen.value >= (secret_scan.ROUNDS + 1) * 800 * 4


def test_secrets_are_masked_by_a_network_of_all_windows(spark, monkeypatch):
    rng = random.Random(9)
    # Made-up credentials: some are announced, and the last twenty are not.
    key = lambda: "".join(rng.choices("ghijklXYZ0123456789", k=30))
    word = lambda: "".join(rng.choices("aeinrst", k=30))
    texts = [f"password = {key()} {word()} {word()}" for _ in range(800)] + [f"{word()} {key()}" for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    dealt, real = [], secret_scan._train_on
    monkeypatch.setattr(secret_scan, "_train_on", lambda net, examples, piles: dealt.append(examples.count()) or real(net, examples, piles))
    train = secret_scan.train
    monkeypatch.setattr(secret_scan, "train", lambda scanned: train(scanned, 400))
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert dealt and dealt[0] >= 800 * 3
    assert np.mean([masked[i].endswith(" [secret]") for i in range(800, 820)]) >= 0.8


def test_network_reads_whole_runs(spark, monkeypatch):
    rng = random.Random(8)
    # Made-up credentials.
    key = lambda: "".join(rng.choices("abcdefXYZ0123456789", k=30))
    word = lambda n=30: "".join(rng.choices("aeinrst", k=n))
    window = lambda s: (" " * secret_scan.BEFORE + s.ljust(secret_scan.AFTER)).encode()
    known = np.arange(600) % 2 == 0
    net = secret_scan.fit([window(key() if k else word()) for k in known], known)
    monkeypatch.setattr(secret_scan, "train", lambda scanned: net)
    rows = [(i, word(n) + (key() if i < 20 else word()) + word(m), "s", "x") for i, (n, m) in enumerate([(60, 0), (100, 70)] * 20)]
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert np.mean(["network:0:" in found[i] for i in range(20)]) >= 0.8
    assert np.mean([found[i] == "" for i in range(20, 40)]) >= 0.8


def test_fingerprints(spark, docs):
    pairs = docs.selectExpr("doc_id", "text", "text as same", "concat(text, ' and more') as longer")
    rows = fingerprints.compare_fingerprints(pairs, "text", {"same": "same", "longer": "longer"}).collect()
    assert all(r.near_same == 1 and r.fingerprint == r.same_fingerprint for r in rows)
    assert next(r for r in rows if r.doc_id == 63).near_longer > 0.95
    data = np.frombuffer(b"the quick brown fox jumps over the lazy dog", np.uint8)
    shifted = np.concatenate([data[:3], data])
    assert set(fingerprints.syncmers(data)[1]) <= set(fingerprints.syncmers(shifted)[1])


def test_likeness_follows_order_and_sees_short_passages(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    parts, passage = [prose(30) for _ in range(20)], prose(40)
    pairs = [(" ".join(parts), " ".join(parts[::-1])), (prose(20_000) + passage + prose(20_000), prose(20_000) + passage + prose(20_000)),
             (prose(9000), prose(9000)), (" ".join(parts), " ".join([*parts[:9], "and", *parts[9:]]))]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, text string, other string")
    turned, passage, nothing, edited = (r.near_other for r in fingerprints.compare_fingerprints(
        rows, "text", {"other": "other"}).orderBy("i").collect())
    assert turned < 0.1 and 0 < passage < 0.001 and nothing == 0 and edited > 0.95


def test_common_length():
    rng = np.random.default_rng(3)
    for values in (2, 5, 40):
        for _ in range(30):
            a, b = (rng.integers(0, values, rng.integers(0, 70)) for _ in range(2))
            best = np.zeros((len(a) + 1, len(b) + 1), int)
            for i, x in enumerate(a):
                for k, y in enumerate(b):
                    best[i + 1, k + 1] = best[i, k] + 1 if x == y else max(best[i, k + 1], best[i + 1, k])
            assert fingerprints.common_length(a, b) == best[-1, -1]


def test_token_counts(spark, docs, texts, none):
    ranks = [f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256)] + [f"{base64.b64encode(b'a' + bytes([10])).decode()} 256"]
    rows = token_counts.count_tokens(docs, ranks).collect()
    assert plain(tuple(r)[:3] for r in rows) == plain((i, *[len((t or "").encode())] * 2) for i, t, *_ in texts)
    assert all(sum(r.section_tokens) == r.n_tokens for r in rows)
    assert token_counts.attribute(np.array([0, 3, 6]), np.array([0, 5])).tolist() == [2, 1]
    assert token_counts.count_tokens(none, ranks).count() == 0


def test_quality_and_toxicity_on_held_out_rows(spark, none):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeinrstl", k=5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(vocabulary, k=60)
        junk, toxic = i % 5 == 0, i % 4 == 1
        if junk:
            text = [text[0]] * 60
        if toxic:
            text[7:9] = [rng.choice(["vileone", "vileness", "grimjerk"])] * 2  # made-up insults
        rows.append((i, " ".join(text), "s", "x"))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, "s", "x"), (900, "", "s", "x")], SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.resample(docs, known.where("doc_id < 400")).collect()}
    assert np.mean([found[i].selected == bool(q) for i, q, _ in labels[400:]]) >= 0.95
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    held = {r.doc_id for r in known.where(toxicity.held_out()).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(t) for i, _, t in labels if i in held]) >= 0.95
    assert quality.resample(none, known).count() == 0 and quality.resample(docs, known.limit(0)).where("selected").count() == 602
    assert toxicity.score(none, toxicity.train(none, known)).count() == 0


def test_every_good_document_counts(spark):
    """Texts of a second language are as good as others, whatever the hashes of their ids."""
    late = F.xxhash64(F.xxhash64(F.col("id").cast("string"))) > int(0.7 * 2 ** 63)
    word = lambda k: F.concat(F.when(late, "zu").otherwise("la"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(50)).cast("string"))
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *map(word, range(10))).alias("text"), late.alias("late"))
    found = quality.resample(docs, docs.select("doc_id", F.lit(1).alias("quality"))).join(docs, "doc_id").where("late")
    assert found.agg(F.avg(F.col("selected").cast("int"))).first()[0] > 0.9


def test_no_good_document_is_kept_from_the_counts(spark):
    """Where all texts are good, none is unlikely: also not those in a language of their own, in any fold."""
    fold = F.pmod(F.xxhash64(row_key("doc_id")), F.lit(quality.FOLDS))
    word = lambda k: F.concat(F.when(fold == 0, "zu").otherwise("la"), F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(50)).cast("string"))
    docs = spark.range(2000).select(F.col("id").alias("doc_id")).select("doc_id", F.concat_ws(" ", *map(word, range(10))).alias("text"))
    found = quality.resample(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert found.agg(F.max(F.abs("log_weight"))).first()[0] < 1e-6 and found.where("selected").count() == 2000


def test_every_window_trains_and_sets_the_threshold(monkeypatch):
    rng = random.Random(3)
    # Made-up credentials and other runs.
    known = np.arange(900) % 3 == 0
    windows = ["".join(rng.choices("XYZ0123456789" if k else "aeinrst", k=secret_scan.BEFORE + secret_scan.AFTER)).encode() for k in known]
    trained, scored = [], []
    descend, calibrate = secret_scan._descend, secret_scan._calibrate
    monkeypatch.setattr(secret_scan, "_descend", lambda net, x, y, batches: trained.append(set(np.ravel(batches))) or descend(net, x, y, batches))
    monkeypatch.setattr(secret_scan, "_calibrate", lambda net, logits, *rest: scored.append(len(logits)) or calibrate(net, logits, *rest))
    assert secret_scan.fit(windows, known) is not None
    assert trained[-1] == set(range(900)) and scored == [900]
    assert set.intersection(*trained[:-1]) == set()
