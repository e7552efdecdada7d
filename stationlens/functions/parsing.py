"""Lenient text-to-value parsing.

Raw exports carry numbers as text with padding, thousands separators, 'n/a',
'NaN' and empty strings. The rule used throughout: after trimming white space,
a plain decimal number (optional sign, optional fraction, optional exponent)
becomes a double; anything else becomes NULL. The check is a regular
expression, so it is safe under ANSI mode and never raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with an optional fraction (or a bare
# fraction), optional exponent. 'NaN', 'Infinity', '1,204' and '1d' do not match.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Hourly export timestamps: YYYY-MM-DDTHH:MM:SS.fff with no zone.
EXPORT_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends before parsing: blanks, tabs, line breaks.
WHITESPACE = " \t\n\r\f\v"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; NULL for NULL input."""
    return strip_whitespace(c).rlike(PLAIN_NUMBER)


def lenient_double(c: Column | str) -> Column:
    """Trimmed plain decimal text to double, anything else to NULL."""
    text = strip_whitespace(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.cast("double"))


def plain_integer(c: Column | str) -> Column:
    """Untrimmed optionally signed integer text to bigint, anything else to NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def export_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SS.fff' into a zone-less timestamp.

    Text of another shape, or naming a day or time that does not exist, gives
    NULL. The text names no zone, so the result does not depend on the session's.
    """
    text = _col(c)
    return F.when(text.rlike(EXPORT_TIMESTAMP), text.try_cast("timestamp_ntz"))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of Python and session zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def in_half_open(c: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= c < end for a zone-less timestamp column."""
    col = _col(c)
    return (col >= ntz_literal(start)) & (col < ntz_literal(end))
