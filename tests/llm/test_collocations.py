"""Phrase mining against counting every phrase by hand, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from vintagebook.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_collocations(rows, least, top):
    found, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in found.items() if len(key[1]) > 1 and a >= least}
    ranked = defaultdict(list)
    for (lang, words), a in phrases.items():
        text = f" {' '.join(words)} "
        if any(o == lang and len(w) > len(words) and text in f" {' '.join(w)} " and b >= a for (o, w), b in phrases.items()):
            continue
        cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        ranked[lang].append((-score, -a, text[1:-1].encode(), l, r))
    return [(lang, place, text.decode(), -a, l, r, n[lang], -score) for lang in sorted(ranked)
            for place, (score, a, text, l, r) in enumerate(sorted(ranked[lang])[:top], 1)]


def made_up_rows():
    random.seed(3)
    words = [*"abcdefg", "É", "é", "x\x00y", "\x1c"]
    rows = [(random.choice(["en", "fr", None]), "".join(
        random.choice(words) + random.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " The Same Five Words Again "])
        for _ in range(40))) for _ in range(60)]
    return rows + [("en", None), ("en", ""), (None, " \t.\n"), *[("es", "only here and nowhere else")] * 12]


def test_phrases_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "text as phrase", "lang as n").repartition(5)
    expected = brute_collocations(rows, 10, 50)
    for shards, bits in ((2, 22), (1, 2)):  # nearly all phrases share a place in a table of four
        got = collocations.collocations(docs, 50, 10, shards, bits=bits)
        assert sorted(map(tuple, got.collect())) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_stretches(spark, monkeypatch):
    rows = made_up_rows()[:20] + [("en", "a b c d " * 50 + " " * 60 + "e f g")]
    monkeypatch.setattr(collocations, "SPLIT_BYTES", 16)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 20)
    # Task functions run here, so that they see the small limits.
    import pyarrow as pa

    class Told:
        value = None
    batch = pa.RecordBatch.from_pydict({"lang": [r[0] or "und" for r in rows], "text": [r[1] for r in rows]})
    Told.value = collocations.zlib.compress(bytes(5 * 4))  # tables in which every phrase is found
    counts = Counter()
    for part in collocations._count_texts(Told, 2, 5)([batch]):
        for row in part.to_pylist():
            counts[row["lang"], row["phrase"]] += row["n"]
    expected = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            expected.update((lang or "und", " ".join(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    assert counts == expected
