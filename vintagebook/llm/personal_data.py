"""Finding personal data: mail and IP addresses, card and phone numbers.

Patterns find the usual forms. A character tagger, trained on labelled spans,
adds others (a phone number without country code, an address with spaces). Its
windows overlap; each is decoded, and their spans are reconciled over the text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook.llm.char_tagger import PAD, Span, Tagger, char_ids, fit, reconcile, tagged_spans
from vintagebook.llm.common import id_and_text, python_ready, sample_by_id, slices

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
WINDOW, STRIDE = 128, 64
WINDOWS_AT_ONCE = 512
TRAINING_TEXTS = 400
TRAINING_WINDOWS = 1600

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")


def luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    return 13 <= len(d := _digits(text)) <= 19 and luhn(d)


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each ``@`` outwards, so a long run of letters is read once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def base_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost matches of each kind that pass its check."""
    found = [(a, b, EMAIL) for a, b in _emails(text)]
    for kind, pattern, check in ((IP, _IP, is_ip), (CARD, _CARD, is_card), (PHONE, _PHONE, is_phone)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if check(m[0])]
    return found


def plausible(text: str, kind: int) -> bool:
    """Whether a span that the tagger adds can be what it says."""
    if kind == EMAIL:
        return text.count("@") == 1 and "." in text.partition("@")[2]
    if kind == IP:
        return text.count(".") == 3 and is_ip(re.sub(r"\s", "", text)) if re.fullmatch(r"[0-9.\s]+", text) else False
    if kind == CARD:
        return is_card(text)
    return 9 <= len(_digits(text)) <= 15


def windows_of(text: str) -> list[int]:
    """Starts of the windows to decode: those with a digit or an ``@``, which
    every kind of span has."""
    found: set[int] = set()
    n, at = len(text), 0
    while (m := _TELLING.search(text, at)) is not None:
        last = m.start() // STRIDE
        found |= {s * STRIDE for s in range(max(0, last - WINDOW // STRIDE + 1), last + 1)}
        at = (last + 1) * STRIDE
    return sorted(s for s in found if s == 0 or s + WINDOW - STRIDE < n)  # the last adds something to the one before


def tag_texts(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's reconciled spans of each text."""
    places = [(row, start) for row, text in enumerate(texts) for start in windows_of(text)]
    pieces: list[list] = [[] for _ in texts]
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        some = places[at:at + WINDOWS_AT_ONCE]
        ids = np.full((WINDOW, len(some)), PAD, np.int64)
        for column, (row, start) in enumerate(some):
            part = char_ids(texts[row][start:start + WINDOW])
            ids[:len(part), column] = part
        tags = tagger.decode(ids)
        for column in np.flatnonzero(tags.any(axis=0)):
            row, start = some[column]
            stop = min(WINDOW, len(texts[row]) - start)
            pieces[row] += [(start + a, start + b, kind, a == 0 and start > 0, b == stop and start + b < len(texts[row]))
                            for a, b, kind in tagged_spans(tags[:stop, column])]
    return [reconcile(p) if p else [] for p in pieces]


def all_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """The base spans, and the plausible tagged ones that overlap none of them."""
    added = []
    for start, end, kind in tagged:
        part = text[start:end]
        start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
        if plausible(text[start:end], kind) and not any(a < end and start < b for a, b, _ in base):
            added.append((start, end, kind))
    return sorted(base + added, key=lambda s: (s[2], s[0], s[1]))


def labelled_windows(texts: list[str], n: int = TRAINING_WINDOWS, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Training windows: passages of ``texts`` with made-up personal data, whose
    place is known, and with numbers that are none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    name = lambda k=6: "".join(rng.choice("abcdefghijklmnoprstuvwy") for _ in range(rng.randint(2, k + 3)))

    def email() -> str:
        user = name() + rng.choice(["", ".", "_", "-"]) + rng.choice([name(), digits(2), ""])
        at, dot = rng.choice([("@", "."), ("@", "."), (" @ ", "."), ("@", " . "), (" @ ", " . ")])
        return user.strip("._-") + at + name() + rng.choice(["", digits(1)]) + dot + rng.choice(["com", "org", "net", "de", "example.com"])

    def ip() -> str:
        return rng.choice([".", ".", " . "]).join(str(rng.randint(1, 255)) for _ in range(4))

    def card() -> str:
        body = rng.choice("3456") + digits(14)
        body += next(d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", " ", "-", "."]).join(body[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice([f"+{rng.randint(1, 99)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}",
                           f"00{rng.randint(20, 99)} {a} {b}{c}", f"+{rng.randint(1, 99)} {a} {b} {c}", f"({a}) {b} {c}"])

    def other() -> str:
        return rng.choice([f"{rng.randint(1900, 2099)}-{digits(2)}-{digits(2)}", f"{digits(1)}.{digits(1)}", digits(rng.randint(1, 8)),
                           f"{digits(2)}:{digits(2)}", f"{digits(3)}.{digits(2)}", f"v{digits(1)}.{digits(2)}.{digits(1)}", f"@{name()}",
                           "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(8, 40))), f"{digits(2)}/{digits(2)}/{digits(4)}"])

    made, plain = (email, ip, card, phone), [t for t in texts if t.strip()] or ["the and of to in is was for that with "]
    examples = []
    for _ in range(n):
        source = rng.choice(plain)
        at = rng.randrange(max(1, len(source) - WINDOW))
        text, spans = source[at:at + rng.randint(0, 60)], []
        for _ in range(rng.randint(1, 2)):
            if text and not text[-1].isspace():
                text += rng.choice([" ", " ", "\n", ": "])
            kind = rng.randrange(len(made) + 2)
            item = made[kind]() if kind < len(made) else other()
            if kind < len(made):
                spans.append((len(text), len(text) + len(item), kind))
            at = rng.randrange(max(1, len(source) - WINDOW))
            text += item + rng.choice([" ", " ", ". ", ", ", "\n"]) + source[at:at + rng.randint(0, 40)]
        text = text[:WINDOW]
        known = base_spans(text)  # the passages may have some of their own
        spans = [(a, b, k) for a, b, k in spans if b <= WINDOW]
        spans += [s for s in known if not any(a < s[1] and s[0] < b for a, b, _ in spans)]
        examples.append((text, spans))
    return examples


def train(docs: DataFrame, max_texts: int = TRAINING_TEXTS, text_col: str = "text", id_col: str = "doc_id") -> Tagger:
    """Train on passages of about ``max_texts`` documents with labelled personal
    data set in. One task."""
    texts = python_ready(id_and_text(docs, id_col, text_col))
    blank = texts.sparkSession.range(1).select(F.lit(None).cast(texts.schema["doc_id"].dataType).alias("doc_id"), F.lit("").alias("text"))
    chosen = (sample_by_id(texts, max_texts).unionByName(blank)  # so that a task runs for an empty table too
              .repartition(1).sortWithinPartitions("doc_id", F.xxhash64("text")).select("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = [t for batch in batches for t in batch.column("text").to_pylist()]
        tagger = fit(labelled_windows(passages), len(KINDS))
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(range(len(tagger.weights)), pa.int32()), "hidden": pa.array([tagger.hidden] * len(tagger.weights), pa.int32()),
            "columns": pa.array([w.shape[-1] if w.ndim > 1 else 0 for w in tagger.weights], pa.int32()),
            "weights": pa.array([w.astype(np.float32).tobytes() for w in tagger.weights], pa.binary())})

    rows = sorted(chosen.mapInArrow(run, "place int, hidden int, columns int, weights binary").collect())
    arrays = [np.frombuffer(r["weights"], np.float32) for r in rows]
    return Tagger(len(KINDS), rows[0]["hidden"], [a.reshape(-1, r["columns"]) if r["columns"] else a for a, r in zip(arrays, rows)])


SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, spans`` for every row: what the patterns find, and all.

    Both are arrays of ``start, end, kind`` by kind (as in ``KINDS``), then
    start; ends are exclusive, in code points. Spans that the tagger adds never
    overlap the patterns' own.

    A null or empty text has no spans. Repeated rows give a row each; an empty
    table gives an empty result.
    """
    texts = python_ready(id_and_text(docs, id_col, text_col))

    def as_rows(spans: list[Span]) -> list[dict]:
        return [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in slices(batches, 1024):
            rows = batch.column("text").to_pylist()
            told = [i for i, t in enumerate(rows) if _TELLING.search(t)]
            base, spans = [[] for _ in rows], [[] for _ in rows]
            for i, tagged in zip(told, tag_texts([rows[i] for i in told], tagger)):
                base[i] = base_spans(rows[i])
                spans[i] = all_spans(rows[i], base[i], tagged)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([as_rows(s) for s in x], kind) for x in (base, spans))],
                names=["doc_id", "base", "spans"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, base {SPANS}, spans {SPANS}")
