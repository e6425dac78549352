"""Finding secrets by patterns and by how random a string looks.

Patterns find assigned passwords, access keys and long hexadecimal strings. In
addition, every long token is scored by two character Markov models, one of
random strings and one of ordinary identifiers; a log-likelihood ratio well in
favour of the first marks it as a secret. Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagebook.llm.common import id_and_text, sample_by_id

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
#: A token that the models judge, and the characters that they know.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
LEAST_LENGTH = 16
LEAST_RATIO = 1.0  # a character, on average
#: Letters alone are mostly names, some in languages that the models don't know.
#: They need so many times the ratio, and so many different characters.
LETTERS_FACTOR, LETTERS_LEAST_KINDS = 2.5, 8
#: Random by design but no secret, so it is left out when a token is judged.
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
FIRST_CHAR, N_CHARS = 43, 80  # '+' to 'z'
#: Words that names of files, records and paths are made of.
NAME_WORDS = """image photo scan screenshot video invoice order receipt report summary backup archive release version
build update upload download file document content asset static public user account customer session request response
server client worker cluster node region bucket table index query result config default service module package library
source target object string buffer length number system network message event batch queue check master"""
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Alphabets and keyboard rows.
SERIES = f"{LETTERS}-{LETTERS.upper()}-0123456789-qwertyuiop-asdfghjkl-zxcvbnm"
SPANS = "array<struct<start:int,end:int,kind:string,rank:int>>"
STRETCH = 256  # values that a running total takes together


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value: it and all before it, merged.

    A list that grows is copied each time, so values are merged in stretches
    first, then the ends of the stretches; the time stays near linear.
    """
    def grow(part: Column) -> Column:
        return F.aggregate(F.slice(part, 2, F.size(part)), F.slice(part, 1, 1),
                           lambda done, x: F.concat(done, F.array(merge(F.try_element_at(done, F.lit(-1)), x))))

    def join(parts: Column, ends: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(
            _once(F.get(ends, i - 1), lambda end: F.transform(part, lambda x: merge(end, x))))))
    return _once(values, lambda v: _once(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(STRETCH)), lambda at: grow(F.slice(v, at, STRETCH))),
        lambda parts: _once(grow(F.transform(parts, lambda part: F.try_element_at(part, F.lit(-1)))), lambda ends: join(parts, ends))))


def _matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int,
             judge: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost matches that don't overlap, as ``SPANS``, in code points; only
    those whose text ``judge`` accepts, if given.

    The text between matches and the matches themselves alternate, so their
    lengths add up to each match's place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found

    def placed(hits: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        parts = F.arrays_zip(hits.alias("hit"), counted.alias("part"), _running(lengths, lambda a, b: a + b).alias("end"))
        kept = F.filter(parts, lambda x: (F.length(x["part"]) >= least) & (judge(x["hit"]) if judge else F.lit(True)))
        return F.transform(kept, lambda x: F.struct(
            (x["end"] - F.length(x["hit"])).alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank")))
    return F.when(text.rlike(pattern), _once(found, placed).cast(SPANS)).otherwise(F.array().cast(SPANS))


def _pairs(token: Column) -> Column:
    """For each character but the first: its place in a table of pairs."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CHAR)
    return _once(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c)),
                                             lambda a, b: a * N_CHARS + b))


def train(samples: DataFrame) -> str:
    """Log-likelihood ratios of character pairs, from labelled samples.

    ``samples`` has ``token`` (string) and ``is_random`` (boolean). Returns one
    number for every pair of characters, comma-separated: how much likelier the
    second follows the first in random strings than in identifiers. Only pair
    counts leave Spark, at most two for every pair. Unseen pairs count as seen
    half a time, so samples of one kind, or none, still give a usable table.
    """
    usable = samples.where(F.col("token").rlike("^[+-z]{2,}$") & F.col("is_random").isNotNull())
    tokens = usable.groupBy("is_random", "token").agg(F.count(F.lit(1)).alias("n"))  # each is taken apart once
    counts = (tokens.select("is_random", "n", F.explode(_pairs(F.col("token"))).alias("pair"))
              .groupBy("is_random", "pair").agg(F.sum("n").alias("n")).collect())
    seen = {True: [0.5] * N_CHARS ** 2, False: [0.5] * N_CHARS ** 2}
    for row in counts:
        seen[row["is_random"]][row["pair"]] += row["n"]
    shares = {}
    for kind, table in seen.items():
        rows = [table[i:i + N_CHARS] for i in range(0, len(table), N_CHARS)]
        shares[kind] = [n / sum(row) for row in rows for n in row]
    return ",".join(f"{math.log(a / b):.2f}" for a, b in zip(shares[True], shares[False]))


def random_spans(text: Column, ratios: str, least_ratio: float) -> Column:
    """Tokens whose average log-likelihood ratio a character is high enough.
    Numbers alone don't count, as they are of cards, phones or orders; letters
    alone have a stricter limit. UUIDs don't count either, only what a token
    holds besides."""
    table = F.split(F.lit(ratios), ",").cast("array<float>")

    def is_random(token: Column) -> Column:
        total = F.aggregate(_pairs(token), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
        varied = F.size(F.array_distinct(F.split(token, ""))) >= LETTERS_LEAST_KINDS
        return ((F.length(token) >= LEAST_LENGTH) & token.rlike("[A-Za-z]") & _once(total, lambda t: (
            t >= least_ratio * F.length(token)) & (token.rlike("[0-9]") | (
                varied & (t >= LETTERS_FACTOR * least_ratio * F.length(token))))))
    return _matches(text, TOKEN, 0, LEAST_LENGTH, RANDOM, len(PATTERNS),
                    lambda hit: _once(F.regexp_replace(hit, UUID, ""), is_random))


def scan(docs: DataFrame, ratios: str, least_ratio: float = LEAST_RATIO, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, spans`` for every row: secrets found by pattern, and all.

    Both are arrays of ``start, end, kind, rank`` in order of start, then kind;
    ends are exclusive, in code points. ``ratios`` comes from ``train``. A token
    that overlaps a pattern's match isn't reported again.

    A null or empty text has no spans. Repeated rows give a row each; an empty
    table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    text = F.col("text")
    base = F.array_sort(F.concat(*(_matches(text, pattern, group, least, kind, rank)
                                   for rank, (kind, pattern, group, least) in enumerate(PATTERNS))), _by_place)
    found = texts.select("doc_id", base.alias("base"), random_spans(text, ratios, least_ratio).alias("random"))
    both = F.when((F.size("base") == 0) | (F.size("random") == 0), F.concat("base", "random")).otherwise(
        _without_overlaps(F.array_sort(F.concat("base", "random"), _by_place)))
    return found.select("doc_id", "base", both.alias("spans"))


def _without_overlaps(spans: Column) -> Column:
    """Leave out the models' spans that overlap a pattern's. ``spans`` are in order.

    It is enough to know how far the patterns' spans before reach, and where the
    next one starts.
    """
    def of_patterns(all_spans: Column, place: str, otherwise: int) -> Column:
        return F.transform(all_spans, lambda s: F.when(s["rank"] < len(PATTERNS), s[place]).otherwise(otherwise))
    return _once(spans, lambda s: F.transform(F.filter(F.arrays_zip(
        s.alias("span"), _running(of_patterns(s, "end", 0), F.greatest).alias("reach"),
        F.reverse(_running(F.reverse(of_patterns(s, "start", 2 ** 31 - 1)), F.least)).alias("next")),
        lambda x: (x["span"]["rank"] < len(PATTERNS)) | ((x["reach"] <= x["span"]["start"]) & (x["next"] >= x["span"]["end"]))),
        lambda x: x["span"]))


def has_secret(text: Column, ratios: str, least_ratio: float = LEAST_RATIO) -> Column:
    """Whether ``scan`` would find anything in a text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.greatest(*(F.size(_matches(text, pattern, group, least, kind, rank))
                        for rank, (kind, pattern, group, least) in enumerate(PATTERNS)),
                      F.size(random_spans(text, ratios, least_ratio))) > 0


def _by_place(a: Column, b: Column) -> Column:
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"])


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _ordinary(word: Column, place: Column) -> Column:
    """A word made into an identifier, file name, path, date, version or order
    number, by turns. Its digits come from a hash, so a word has few forms."""
    number = F.xxhash64(word, F.pmod(place, F.lit(16)))
    lower, upper = F.lower(word), F.upper(word)
    digits = F.lpad(F.pmod(number, F.lit(1_000_000)).cast("string"), 6, "0")
    letter = F.substr(F.lit(LETTERS + LETTERS.upper()), (F.pmod(number, F.lit(52)) + 1).cast("int"), F.lit(1))

    def time(pattern: str) -> Column:
        return F.date_format(F.timestamp_seconds(F.pmod(number, F.lit(2_000_000_000))), pattern)
    forms = [
        F.concat(word, F.lit("_id"), lower), F.concat(word, F.lit("-"), lower), F.concat(word, F.lit("/"), lower),
        F.concat(word, F.lit("Of"), lower), F.concat(lower, F.initcap(word)), F.concat(upper, F.lit("_"), upper),
        F.concat(upper, time("_yyyyMMdd_HHmmss")),
        time("yyyy-MM-dd'T'HH-mm-ss'Z'"),
        F.concat(lower, time("/yyyy/MM/"), word, F.lit("_"), F.substr(digits, F.lit(1), F.lit(4))),
        F.concat(upper, time("-yyyy-"), digits, F.lit("-"), F.upper(letter)),
        F.concat(lower, time("'-v'M-d-H/"), lower, time("m")),
        F.concat(word, time("s_"), lower, time("-yyyy-MM-dd")),
        F.concat(F.repeat(letter, F.lit(8)), F.lit("-" + SERIES)),
    ]
    turn = F.pmod(place, F.lit(len(forms)))
    chosen = F.when(turn == 0, forms[0])  # unlike an array, makes only the form that is used
    for i, form in enumerate(forms[1:], 1):
        chosen = chosen.when(turn == i, form)
    return chosen


def labelled_samples(docs: DataFrame, rows: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples to train on when there are none: ``token, is_random``.

    The words of about ``rows`` texts and some that are common in names, made
    into identifiers, dates, paths and the like, stand for ordinary tokens;
    digests of the ids, in the usual alphabets of keys and tokens, for random
    ones.
    """
    chosen = sample_by_id(id_and_text(docs, id_col, text_col), rows)
    digest = [F.sha2(F.concat_ws("/", F.lit(i), F.col("doc_id").cast("string")), 256) for i in range(3)]
    based = F.base64(F.unhex(digest[1]))
    random = chosen.select(F.explode(F.array(
        digest[0], F.regexp_replace(based, "=", ""), F.upper(F.regexp_replace(based, "[=+/]", "")),
        F.regexp_replace(F.base64(F.unhex(digest[2])), "[=+/]", ""))).alias("token"), F.lit(True).alias("is_random"))
    words = chosen.select(F.posexplode(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))).alias("place", "word"))
    names = NAME_WORDS.split()
    common = docs.sparkSession.range(64 * len(names)).select(
        F.col("id").alias("place"), F.get(F.lit(names), F.pmod(F.floor(F.col("id") / 64), F.lit(len(names)))).alias("word"))
    ordinary = words.unionByName(common).select(_ordinary(F.col("word"), F.col("place")).alias("token"),
                                                F.lit(False).alias("is_random"))
    return random.unionByName(ordinary)
