"""Confidence ranges of vintage rates, by drawing the loans anew many times.

In each draw every loan counts a random number of times, Poisson-distributed with
mean 1. That number comes from a hash of the loan's number and the draw, so all
draws are made in one pass over the rows, in any order and on any machine, and a
loan counts the same wherever its rows lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.session import ship_package

DRAWS = 2000
DRAWS_TOGETHER = 500
ROWS_TOGETHER = 32  # their draws stay in the processor's cache, and numpy multiplies so few in one thread
CELLS_HELD = 400  # sums that a task holds before it hands them on
MEASURES = ("balance", "balance_30_150", "balance_8_90")


def _first_numbers() -> list[np.uint16]:
    """The first 16-bit number that stands for a count of 1, of 2, and so on."""
    shares = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    counts = np.searchsorted(shares, (np.arange(1 << 16) + 0.5) / (1 << 16))
    return [np.uint16(np.searchsorted(counts, k)) for k in range(1, counts[-1] + 1)]


def loan_weights(hashes: np.ndarray, draws: int) -> np.ndarray:
    """How often each loan counts in each draw. A 64-bit hash serves four draws."""
    turns = np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = hashes.view(np.uint64)[:, None] + turns
    shifted = np.empty_like(x)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x ^= np.right_shift(x, np.uint64(shift), out=shifted)
        if factor > 1:
            x *= np.uint64(factor)
    numbers = x.view(np.uint16)
    # Comparing with each bound is quicker than looking every number up.
    counts = (numbers >= _FIRST_NUMBERS[0]).view(np.uint8)
    reached = np.empty(numbers.shape, np.bool_)
    for first in _FIRST_NUMBERS[1:]:
        counts += np.greater_equal(numbers, first, out=reached).view(np.uint8)
    return counts[:, :draws].astype(np.float64)


_FIRST_NUMBERS = _first_numbers()


def _drawn_sums(draws: int):
    """Sums of each cell in every draw, cut into parts of few draws."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            cells, hashes = batch.column("cell").to_numpy(), batch.column("hash").to_numpy()
            cents = np.stack([batch.column(m).to_numpy() for m in MEASURES]).astype(np.float64)  # exact below 2^53
            order = np.argsort(cells, kind="stable")
            for start in range(0, len(order), ROWS_TOGETHER):
                rows = order[start:start + ROWS_TOGETHER]
                weights, own = loan_weights(hashes[rows], draws), cells[rows]
                edges = np.flatnonzero(np.diff(own, prepend=own[0] - 1, append=own[-1] + 1))
                for a, b in zip(edges[:-1], edges[1:]):
                    drawn = cents[:, rows[a:b]] @ weights[a:b]
                    cell = int(own[a])
                    sums[cell] = sums[cell] + drawn if cell in sums else drawn
            if len(sums) > CELLS_HELD:
                yield _parts(sums)
                sums = {}
        if sums:
            yield _parts(sums)
    return run


def _parts(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    rows = [(cell, part, np.ascontiguousarray(drawn[:, at:at + DRAWS_TOGETHER]).tobytes()) for cell, drawn in sums.items()
            for part, at in enumerate(range(0, drawn.shape[1], DRAWS_TOGETHER))]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))],
                                      names=["cell", "part", "sums"])


def _rates(table: pa.Table) -> pa.Table:
    """Add up the tasks' sums of one cell and part; its rates in both bands."""
    total = np.sum([np.frombuffer(x.as_buffer()) for x in table["sums"]], axis=0).reshape(len(MEASURES), -1)
    total = total[:, total[0] != 0]
    rates = [(d / total[0] * 100).tolist() for d in total[1:]]
    return pa.table({"cell": pa.array([table["cell"][0].as_py()] * 2, pa.int64()), "band": list(config.BANDS),
                     "rates": pa.array(rates, pa.list_(pa.float64()))})


def rate_intervals(enriched: DataFrame, draws: int = DRAWS, middle: float = 0.95, max_age: int = config.MAX_AGE) -> DataFrame:
    """``cohort, band, age, lower, upper``: the range that holds the ``middle``
    share of each vintage rate's draws. Draws without exposure are left out.

    All rows count, repeated ones each time. A task sends on one set of sums for
    each cell that it met, so a cell with a third of all rows costs no more than
    others.
    """
    rows = enriched.where(F.col("cohort").isNotNull() & F.col("age").between(0, max_age)).select(
        (F.unix_date("cohort").cast("long") * 1000 + F.col("age")).alias("cell"), F.xxhash64("numero_credito").alias("hash"),
        *((F.col(m) * 100).cast("long").alias(m) for m in MEASURES))
    ship_package(enriched.sparkSession)
    parts = rows.mapInArrow(_drawn_sums(draws), "cell long, part int, sums binary")
    drawn = parts.groupBy("cell", "part").applyInArrow(_rates, "cell long, band string, rates array<double>")
    # A cell has as many rates as there are draws.
    sorted_rates = drawn.groupBy("cell", "band").agg(F.sort_array(F.flatten(F.collect_list("rates"))).alias("rates"))
    size, tail = F.size("rates"), (1 - middle) / 2
    return sorted_rates.where(size > 0).select(
        F.date_from_unix_date(F.floor(F.col("cell") / 1000).cast("int")).alias("cohort"), "band", F.pmod("cell", F.lit(1000)).cast("int").alias("age"),
        F.get("rates", F.floor(tail * (size - 1)).cast("int")).alias("lower"),
        F.get("rates", F.ceil((1 - tail) * (size - 1)).cast("int")).alias("upper"))
