"""Reading the mixed date forms of the closing files, and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagebook import config
from vintagebook.functions.text import ends_within, once, strip

BLANK_DATES = ("", "nan", "NaN")
SERIAL_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# Dates in the accepted layouts, optionally followed by a clock time.
TIME_SUFFIX = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + TIME_SUFFIX
SLASH_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}" + TIME_SUFFIX


def is_blank_date(text: Column) -> Column:
    """Null, empty, `nan` or `NaN` after stripping."""
    s = strip(text)
    return s.isNull() | s.isin(*BLANK_DATES)


def parse_mixed_date(text: Column) -> Column:
    """Parse an Excel serial or a text date; anything unreadable gives null.

    A plain unsigned number above 1000 and at most 132320 is a serial day
    count from 1899-12-30 (its fraction, a time of day, is dropped). Other
    text must be ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``dd/MM/yyyy``, tried in
    that order, optionally followed by ``HH:mm:ss``; the first real calendar
    date wins.

    Of two or more dates in a row, strip the texts in a ``select`` of their own and
    pass them to ``parse_stripped_date``, which is several times quicker.
    """
    return F.when(_is_iso_day(text), text.try_cast("date")).otherwise(once(strip(text), parse_stripped_date))


def _is_iso_day(text: Column) -> Column:
    """Whether text is most likely ``yyyy-MM-dd`` and nothing else, as most is:
    told by its length, its dashes and its last digit. A cast settles the rest."""
    return ((F.char_length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
            & ends_within(text, "0", "9"))


def parse_stripped_date(s: Column) -> Column:
    """``parse_mixed_date`` of a plain column without white space around its text.

    A dash or slash in its place tells which pattern is worth a search, as searches
    take most of the time; a text has one layout at most.
    """
    def slashed(*starts_and_lengths: tuple[int, int]) -> Column:
        return F.concat_ws("-", *(F.substring(s, *x) for x in starts_and_lengths)).try_cast("date")

    serial = s.try_cast("double")
    from_serial = F.when(
        (serial > config.EXCEL_SERIAL_MIN_EXCLUSIVE) & (serial <= config.EXCEL_SERIAL_MAX),
        F.date_add(F.lit(config.EXCEL_EPOCH).cast("date"), F.floor(serial).cast("int")))
    year, first, second = (7, 4), (1, 2), (4, 2)
    return (F.when(_is_iso_day(s) | ((F.substring(s, 5, 1) == "-") & s.rlike(ISO_PATTERN)), F.substring(s, 1, 10).try_cast("date"))
            .when((F.substring(s, 3, 1) == "/") & s.rlike(SLASH_PATTERN),
                  F.coalesce(slashed(year, first, second), slashed(year, second, first)))
            .when(s.rlike(SERIAL_PATTERN), from_serial))


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def calendar_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``, ignoring days.

    2024-01-31 to 2024-02-01 is one month; null if either date is null.
    """
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
