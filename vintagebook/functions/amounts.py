"""Turning balance text into money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions.text import ends_within, starts_within, strip

# An optionally signed decimal number with optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(text: Column) -> Column:
    """The amount rounded to cents (halves away from zero), or null.

    Only plain numbers are read: thousands separators, words, `NaN` and
    values beyond 16 integer digits give null.

    The cast itself turns down all but plain numbers in ASCII text without white
    space around it; only other text is matched with the pattern first.
    """
    ascii_number = (starts_within(text, "+", "9") & ends_within(text, "0", "9")
                    & (F.octet_length(text) == F.char_length(text)))
    return (F.when(ascii_number, text.try_cast(config.AMOUNT_TYPE))
            .when(strip(text).rlike(NUMBER_PATTERN), strip(text).try_cast(config.AMOUNT_TYPE)))


def coerce_amount(text: Column) -> Column:
    """The amount in cents; unreadable or missing amounts are 0, negatives stay."""
    return F.coalesce(parse_amount(text), F.lit(0).cast(config.AMOUNT_TYPE))
