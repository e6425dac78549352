"""Rendering report numbers as display text, and reading them back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(value: Column) -> Column:
    """Whole number with thousands commas, rounding halves to even
    (1234.5 shows `1,234`)."""
    return F.format_number(value, 0)


def format_percent(value: Column) -> Column:
    """Two decimals with thousands commas and a `%` sign (`12.34%`)."""
    return F.concat(F.format_number(value, 2), F.lit("%"))


def parse_percent(text: Column) -> Column:
    """Read rendered text back as a number; null when unreadable.

    Text ending in `%` loses every `%` and `,` first; other text is read
    whole, so `1,234` stays unreadable.
    """
    cleaned = F.when(text.endswith("%"), F.translate(text, "%,", "")).otherwise(text)
    value = cleaned.try_cast("double")
    return F.when(~F.isnan(value), value)
