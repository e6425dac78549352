"""Places of secrets in made-up texts, long and short."""

import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from vintagebook.llm import secret_scan

KEY = string.ascii_letters + string.digits


def made_up_key(length):
    return "".join(random.choice(KEY) for _ in range(length))


@pytest.fixture(scope="module")
def ratios(spark):
    texts = spark.range(400).selectExpr("id as doc_id", "'the quick brown fox jumps over lazy dogs while reading ordinary words' as text")
    return secret_scan.train(secret_scan.labelled_samples(texts))


def spans_of(spark, text, ratios):
    row = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).first()
    return [tuple(s) for s in row.base], [tuple(s) for s in row.spans]


def test_places_equal_those_of_a_plain_search(spark, ratios):
    random.seed(4)
    text = " ".join(random.choice([f"password={made_up_key(9)}", f"é AKIA{made_up_key(20).upper()}", made_up_key(30), "ß word", "%032x" % random.getrandbits(128)])
                    for _ in range(900))
    expected = sorted((m.start(), m.end(), kind, rank) for rank, (kind, pattern, group, least) in enumerate(secret_scan.PATTERNS)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
    base, spans = spans_of(spark, text, ratios)
    assert sorted(base) == expected and len(expected) > 300
    added = [s for s in spans if s not in base]
    assert added and all(re.fullmatch(secret_scan.TOKEN, text[a:b]) for a, b, *_ in added)
    assert not any(a < end and start < b for a, b, *_ in added for start, end, *_ in base)
    assert spans == sorted(spans, key=lambda s: (s[0], s[3]))


def test_time_grows_with_the_text_not_its_square(spark, ratios):
    random.seed(6)
    words = [made_up_key(16) for _ in range(80_000)]

    def seconds(n):
        start = time.perf_counter()
        _, spans = spans_of(spark, " ".join(words[:n]), ratios)
        assert len(spans) > 0.9 * n
        return time.perf_counter() - start
    seconds(10_000)
    assert seconds(80_000) < 24 * seconds(10_000)  # eight times the text; a square law would need 64


def test_running_merges_keep_every_value(spark):
    n = 3 * secret_scan.STRETCH + 5
    row = spark.range(1).select(
        secret_scan._running(F.sequence(F.lit(1), F.lit(n)), lambda a, b: a + b).alias("sums"),
        secret_scan._running(F.array().cast("array<int>"), F.greatest).alias("none")).first()
    assert row.sums == [i * (i + 1) // 2 for i in range(1, n + 1)] and row.none == []
