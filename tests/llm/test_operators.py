"""The corpus operators against brute force, round trips and made-up odd rows."""

import os
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintagebook.llm import (
    byte_bpe, char_tagger, exact_dedup, packing, personal_data, preferences, quality_classifier, quality_rules,
    secret_scan, sharding, simhash,
)

# Made-up texts: odd white space, repeats, an empty and a missing text.
TEXTS = [None, "", " ", "a", "the cat sat on the mat and saw the dog run by the lake", "\x1c x  y\n\n \tz",
         "the cat sat on the mat and saw the dog run by the lake", "é漢字 ½ don't  STOP!!! 12,345.67", "ab" * 500]
COLUMNS = "doc_id long, text string, kept string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "clash", "clash"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_reference_encoder_and_decodes_back(docs, none):
    import tiktoken
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    v = byte_bpe.vocabulary(path)
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=dict(v), special_tokens={})
    rows = docs.collect()
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    assert [(r.doc_id, r.ids, bytes(r.data)) for r in got] == [
        (r.doc_id, known.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in rows]
    assert byte_bpe.encode_texts(none, path).count() == 0


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_rule_statistics_and_order(docs, none):
    for text in [t or "" for t in TEXTS] + ["x y " * 9, "a|b\n\na|b\n \n", " ".join("abcdefgh" * 3)]:
        assert quality_rules.judge(quality_rules.Text(text.encode()), quality_rules.RULES, 20, 30)[:5] == brute_statistics(text)
    ticks = iter(range(0, 100))
    slow_first = quality_rules.order_rules(
        (quality_rules.Rule("never", lambda t: False), quality_rules.Rule("always", lambda t: True)), [b"a b"] * 9, lambda: next(ticks))
    assert [r.name for r in slow_first] == ["always", "never"]
    assert quality_rules.apply_rules(docs).count() == docs.count()
    assert quality_rules.apply_rules(none).count() == 0


def test_packing_is_whole_and_gapless(docs, none):
    path = vocabulary_file("word_bpe_49k.json")
    tokenizer = packing.word_tokenizer(path)
    rows = packing.pack_documents(docs, path, capacity=16).collect()
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        if r.doc_id != 4:  # comes twice
            ids = tokenizer.tokenizer.encode(r.text or "", add_special_tokens=False).ids
            assert lengths[r.doc_id] == len(ids) + 1
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 16
    assert packing.pack_documents(none, path).count() == 0


def test_local_search_empties_a_bin():
    lengths = np.array([6, 6, 4, 4, 5, 5])
    assert len(packing.improve([[0, 4 - 2], [1], [3], [4, 5]], lengths, 10)) == 3


def brute_components(codes, radius):
    root = list(range(len(codes)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(codes)), 2):
        if bin(codes[i] ^ codes[j]).count("1") <= radius:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(codes))]


def test_near_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    codes = {int(c) for c in rng.integers(0, 1 << 63, 40)} | {0}
    for c in list(codes):
        for _ in range(12):
            for bit in rng.integers(0, 64, 3):
                c ^= 1 << int(bit)
            codes.add(c)
    codes = sorted(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    expected = brute_components(codes, 4)
    for size in (4096, 7):  # the second cuts shards into parts
        monkeypatch.setattr(simhash, "TREE_SIZE", size)
        frame = spark.createDataFrame([(c,) for c in signed], "code long")
        roots = {r.node: r.root for r in simhash.components(simhash.near_links(frame)).collect()}
        groups = defaultdict(set)
        for code, group in zip(signed, expected):
            groups[group].add(roots.get(code, code))
        assert all(len(x) == 1 for x in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_near_duplicates_of_odd_rows(docs, none):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[0].fingerprint == "0" * 16 and rows[2].component_id == 0
    assert rows[6].component_id == 4 and rows[4].copies == 2
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("primes", [(2_147_483_647, 2_147_483_629), (2, 3)])  # the second collides
def test_exact_duplicates_even_when_fingerprints_collide(docs, none, primes):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(
        docs, fingerprint=exact_dedup.Fingerprint(primes=primes, chunk_bytes=64)).collect()}
    members = defaultdict(set)
    for i, text in enumerate(TEXTS):
        members[text or ""].add(i)
    for ids in members.values():
        assert {(rows[i].keep_id, rows[i].group_size) for i in ids} == {(max(ids), len(ids))}
    assert rows[4].copies == 2 and rows[None].kept
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_texts_without_ids_meet_only_their_own(spark):
    # Made-up texts: each once without an id, and half of them twice.
    texts = [f"text {i}" for i in range(40)]
    docs = spark.createDataFrame([(None, t) for t in texts + texts[:20]] + list(enumerate(texts)), "doc_id long, text string")
    keys = docs.where("doc_id is null").select("doc_id", F.sha2("text", 256).alias("digest")).distinct()
    assert exact_dedup._with_text(docs, keys, "doc_id", "digest").count() == 60
    for primes in [(2_147_483_647, 2_147_483_629), (2, 3)]:  # the second collides
        rows = exact_dedup.exact_duplicates(docs, fingerprint=exact_dedup.Fingerprint(primes=primes, chunk_bytes=4)).collect()
        assert sorted((r.keep_id, r.group_size, r.copies, r.kept) for r in rows) == sorted(
            x for i in range(40) for x in [(i, 2, 1, True), (i, 2, 2 if i < 20 else 1, False)])
    no_ids = exact_dedup.exact_duplicates(docs.where("doc_id is null"), fingerprint=exact_dedup.Fingerprint(primes=(2, 3)))
    assert {(r.group_size, r.kept) for r in no_ids.collect()} == {(1, True)}


def test_chunk_hashes_add_up():
    whole, parts = exact_dedup.Fingerprint(chunk_bytes=100), exact_dedup.Fingerprint(chunk_bytes=7)
    text = bytes(range(90))
    shares = [parts.of(text[i:i + 7], max(0, len(text) - i - 7)) for i in range(0, len(text), 7)]
    assert whole.of(text) == tuple(sum(s[k] for s in shares) % parts.primes[k] for k in (0, 1))


def test_shards_are_even_and_few_documents_move(spark, docs, none):
    many = spark.range(5000).selectExpr("id as doc_id", "'x' as text")
    at = {n: {r.doc_id: r for r in sharding.shard_documents(many, n).collect()} for n in (7, 8)}
    slots = defaultdict(list)
    for r in at[7].values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(at[7][i].shard != at[8][i].shard for i in at[7]) < 5000 * 0.4
    assert sharding.shard_documents(docs, 3).count() == docs.count()
    assert sharding.shard_documents(none, 3).count() == 0


def test_rows_of_one_ring_cell_are_ranked_in_parts(spark, monkeypatch):
    ranked, parts = sharding.ranks_in_cells, []

    def watched(rows):
        parts.extend(rows.groupBy("cell", "part").count().collect())
        return ranked(rows)
    monkeypatch.setattr(sharding, "ranks_in_cells", watched)
    alike = spark.range(4000).selectExpr("if(id % 4 = 0, id, if(id % 4 = 1, null, 7)) as doc_id", "'same words' as text")
    slots = defaultdict(list)
    for r in sharding.shard_documents(alike, 5).collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 5 and all(sorted(s) == list(range(800)) for s in slots.values())
    assert max(r["count"] for r in parts) < 2 * 2000 / sharding.PARTS + 10


def test_preference_prompt_is_the_common_prefix(spark):
    turns = [(1, "chosen", 0, "user", "Hi"), (1, "rejected", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Good"),
             (1, "rejected", 1, "assistant", "Bad"), (2, "chosen", 0, None, None)]  # made up
    rows = {r.pair_id: r for r in preferences.format_preferences(
        spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert rows[1].prompt == "<|user|>\nHi<|end|>\n" and rows[1].prompt_turns == 1
    assert [rows[1].chosen[a:b] for a, b in rows[1].chosen_mask] == ["Good<|end|>\n"]
    assert rows[1].rejected == "<|assistant|>\nBad<|end|>\n" and rows[2].rejected == ""


def test_scores_of_odd_rows_and_of_no_labels(spark, docs, none):
    labels = spark.createDataFrame([(4, 1), (7, 0), (8, None), (99, 1)], "doc_id long, quality int")
    scores = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    untrained = quality_classifier.train(none, labels)
    assert {r.score for r in quality_classifier.score(docs, untrained).collect()} == {0.5}
    assert quality_classifier.score(none, untrained).count() == 0


def test_personal_data_of_odd_rows(spark, docs, none):
    tagger = personal_data.train(none)
    texts = ["😀 mail jo.smith@mail.example.org now", None, "x" * 200_000 + " 10.20.30.40"]  # made up
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(frame, tagger).collect()}
    assert found == {0: [("email", 7, 32)], 1: [], 2: [("ip", 200_001, 200_012)]}
    assert personal_data.find_personal_data(docs, tagger).count() == docs.count()
    assert personal_data.find_personal_data(none, tagger).count() == 0


def test_classifier_tells_held_out_rows_apart():
    features, rng = quality_classifier.Features(), np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefg"), 5))
    texts = [" ".join(word() + "***" * (i % 3 == 0) for _ in range(30)) for i in range(400)]
    rows, good = [features.of(t.encode()) for t in texts], np.array([i % 3 != 0 for i in range(400)])
    model = quality_classifier.fit(rows[:300], good[:300])
    assert np.mean([(model.score(r) >= 0.3) == g for r, g in zip(rows[300:], good[300:])]) > 0.95
    assert 0 <= model.score(features.of(b"")) <= 1
    assert quality_classifier.fit([], np.array([], bool)).score(features.of(b"x")) == 0.5


def test_secrets_at_their_places(spark, data_root, docs, none):
    # Made-up credentials.
    texts = ["é password=hunter22 x", "token: token: abcdef", "AKIA" + "Q7" * 9, "k " + "0f" * 14, "key Zx9Kq2LmW8vRt4YbN7cP",
             "call 4111111111111111 someVeryLongIdentifierName"]
    samples = secret_scan.labelled_samples(spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")))
    ratios = secret_scan.train(samples)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in secret_scan.scan(frame, ratios).collect()}
    assert got == {0: [("assign", "password=hunter22")], 1: [], 2: [("access", texts[2])], 3: [("hex", "0f" * 14)],
                   4: [("random", "Zx9Kq2LmW8vRt4YbN7cP")], 5: []}
    assert secret_scan.scan(docs, ratios).count() == docs.count()
    assert secret_scan.scan(none, secret_scan.train(secret_scan.labelled_samples(none))).count() == 0


@pytest.mark.parametrize("table", ["sf0.001", None])
def test_ordinary_tokens_with_digits_are_no_secrets(spark, data_root, none, table):
    # Made-up names, numbers and keys.
    clean = ["IMG_20190512_143022", "2021-03-04T12-30-00Z", "INV-2023-000123-A", "see example.com/uploads/2019/05/IMG_1234.jpg",
             "550e8400-e29b-41d4-a716-446655440000", "files/6F9619FF-8B86-D011-B42D-00C04FC964FF", "release-v2-11-3-rc1",
             "backup_2020_12_31_full", "ORD-2024-0098123", "MAX_BUFFER_SIZE_1024", "VID-20200101-WA0012"]
    keys = ["Zx9Kq2LmW8vRt4YbN7cP", "550e8400-e29b-41d4-a716-446655440000/Zx9Kq2LmW8vRt4YbN7cP"]
    docs = spark.read.parquet(os.path.join(data_root, table, "documents.parquet")) if table else none
    ratios = secret_scan.train(secret_scan.labelled_samples(docs))
    frame = spark.createDataFrame([(t,) for t in clean + keys], "text string")
    assert [r.text for r in frame.where(secret_scan.has_secret(frame["text"], ratios)).collect()] == keys


def test_random_letters_are_secrets_and_names_are_not(spark, data_root):
    # Made-up keys and names.
    keys = ["key qZxKvTmWbRjYhNcPfLdG", "kQzWvXbTnJrMpHyLcDgF"]
    names = ["someVeryLongIdentifierName", "MAX_BUFFER_SIZE_LIMIT", "java/util/concurrent/atomic", "xoxoxoxoxoxoxoxoxo",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "XXXXXXXXXXXXXXXXXXXX", "internationalization", "XMLHttpRequestEventTarget"]
    ratios = secret_scan.train(secret_scan.labelled_samples(
        spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))))
    frame = spark.createDataFrame([(t,) for t in keys + names], "text string")
    assert [r.text for r in frame.where(secret_scan.has_secret(frame["text"], ratios)).collect()] == keys


def test_personal_data_patterns_equal_plain_regular_expressions():
    # Made-up personal data.
    text = "a.b@c-d.org, @x, a@b@c.de 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, +1 (244) 555-4688 +12"
    found = sorted((k, text[a:b]) for a, b, k in personal_data.base_spans(text))
    emails = [m[0] for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert found == sorted([(0, e) for e in emails] + [(1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+1 (244) 555-4688")])


def test_tagger_learns_and_windows_are_reconciled():
    passages = ["some plain words without any number in them at all, again and again. " * 4]
    tagger = char_tagger.fit(personal_data.labelled_windows(passages, 700), 4, hidden=16, passes=8)
    tests = personal_data.labelled_windows(passages, 150, seed=11)
    found = personal_data.tag_texts([t for t, _ in tests], tagger)
    hits = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, tests))
    assert hits > 0.8 * sum(len(b) for _, b in tests)
    # Most of what the patterns miss is added, and little else.
    missed = added = right = 0
    for (text, labelled), tagged in zip(tests, found):
        base = personal_data.base_spans(text)
        wanted = {s for s in labelled if not any(a < s[1] and s[0] < b for a, b, _ in base)}
        new = set(personal_data.all_spans(text, base, tagged)) - set(base)
        missed, added, right = missed + len(wanted), added + len(new), right + len(new & wanted)
    assert missed > 40 and right > 0.6 * missed and right > 0.8 * added
    cut = [(50, 64, 1, False, True), (60, 90, 1, True, False), (10, 20, 0, False, False), (15, 18, 2, False, False)]
    assert char_tagger.reconcile(cut) == [(10, 20, 0), (50, 90, 1)]


def test_alike_rows_spread_over_packing_groups(spark, monkeypatch):
    """Rows without an id and with the same text must not meet in one task."""
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    docs = spark.range(2000).selectExpr("cast(null as long) as doc_id", "'same words' as text").repartition(4)
    rows = packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"), capacity=30).collect()
    groups = defaultdict(int)
    for r in rows:
        groups[r.sequence_id // 2 % 20] += 1
    assert len(rows) == 2000 and len(groups) == 20 and max(groups.values()) < 200
