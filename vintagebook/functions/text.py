"""Text cleaning of the dimension columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagebook import config

# The characters Python's str.strip() treats as white space: ASCII controls
# and space, the information separators, NEL, no-break space and the Unicode
# space separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    Text that starts and ends with visible ASCII characters, as most does, is
    told by these two, which is far quicker than a search for white space.
    """
    visible = starts_within(col, "!", "~") & ends_within(col, "!", "~")
    return F.when(visible, col).otherwise(F.btrim(col, F.lit(WHITESPACE)))


def once(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)``, with ``value`` computed once however often it is used.

    A plain expression would repeat it at each use. Long ones then grow into
    methods that are too large for the JVM to compile.
    """
    return F.get(F.transform(F.array(value), make), F.lit(0))


def starts_within(col: Column, first: str, last: str) -> Column:
    """Whether the first character lies between two ASCII characters."""
    return F.substring(col, 1, 1).between(first, last)


def ends_within(col: Column, first: str, last: str) -> Column:
    """Whether the last character lies between two ASCII characters."""
    return F.substring(col, -1, 1).between(first, last)


def normalize_unit(col: Column, missing: str = config.MISSING_UNIT) -> Column:
    """Business unit: stripped, upper-cased; a missing unit gets a label."""
    return F.coalesce(F.upper(strip(col)), F.lit(missing))


def normalize_text(col: Column, missing: str = config.MISSING_TEXT) -> Column:
    """Branch or origin: stripped with case kept; missing gets a label."""
    return F.coalesce(strip(col), F.lit(missing))


def classify_channel(origin: Column,
                     digital: tuple[str, ...] = config.DIGITAL_ORIGINS) -> Column:
    """`Digital` for the digital origination sources (exact match), else `Físico`."""
    return (F.when(origin.isin(*digital), F.lit(config.CHANNEL_DIGITAL))
            .otherwise(F.lit(config.CHANNEL_PHYSICAL)))


def in_band(bucket: Column, band: str) -> Column:
    """Whether the untrimmed bucket is one of the band's buckets; null is false."""
    return F.coalesce(bucket.isin(*config.BAND_BUCKETS[band]), F.lit(False))


def band_of_unit(unit: Column, unit_bands: dict[str, str]) -> Column:
    """The delinquency band each configured unit is reported on; null for
    other units."""
    expr = None
    for name, band in unit_bands.items():
        cond = unit == name
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr
