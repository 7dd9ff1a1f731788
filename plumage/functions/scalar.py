"""Scalar column functions.

Each function takes and returns Columns built from ``pyspark.sql.functions``,
so they run inside the JVM with code generation and never call Python per row.
Null input gives null output (SQL rules) unless stated otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumage.schema import FOLLOWER_CLASSES

# Letters and digits of any script; a token is a maximal run of them.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# A JSON number as written in the message body.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def follower_class(followers: str | Column) -> Column:
    """Bucket a follower count into one of four disjoint classes.

    Under 100 (or missing, or negative) is ``< 100``; under 10,000 is
    ``< 10K``; under 100,000 is ``< 100K``; everything else ``>= 100K``.
    """
    n = F.coalesce(_col(followers).cast("long"), F.lit(0))
    small, medium, large, huge = FOLLOWER_CLASSES
    return (
        F.when(n < 100, F.lit(small))
        .when(n < 10000, F.lit(medium))
        .when(n < 100000, F.lit(large))
        .otherwise(F.lit(huge))
    )


def with_default(c: str | Column, default) -> Column:
    """The value, or ``default`` where it is null.  Empty strings and NaN stay."""
    return F.coalesce(_col(c), F.lit(default))


def number_or_null(c: str | Column) -> Column:
    """A JSON number kept as text, as a double; anything else gives null."""
    text = _col(c)
    return F.when(text.rlike(_JSON_NUMBER), text.cast("double"))


def divide_as_double(a: str | Column, b: str | Column) -> Column:
    """IEEE 754 division of two numbers as doubles.

    ``x/0`` is +/-Infinity by the signs of both operands, ``0/0`` is NaN, and
    nothing raises even when ANSI mode is on.  Multiplying by ``b ** -1`` keeps
    the sign of a negative zero divisor.
    """
    x = _col(a).cast("double")
    y = _col(b).cast("double")
    return F.when(y == 0, x * F.pow(y, F.lit(-1.0))).otherwise(F.try_divide(x, y))


def to_upper(c: str | Column) -> Column:
    """Full Unicode upper case, independent of locale (``ß`` becomes ``SS``)."""
    return F.upper(_col(c))


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole string matches the Java regular expression ``pattern``.

    ``rlike`` searches for a match anywhere, and ``$`` would also accept a
    trailing line break, so the pattern is anchored with ``\\A`` and ``\\z``.
    """
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def split_literal(c: str | Column, separator: str) -> Column:
    """Array of the pieces of a string split at every literal ``separator``.

    Empty pieces are kept and nothing is trimmed: k separators give k + 1
    pieces.  ``F.split`` takes a regular expression, so the separator is
    escaped first.
    """
    if not separator:
        raise ValueError("separator must be a non-empty string")
    return F.split(_col(c), re.escape(separator), -1)


def tokens(c: str | Column) -> Column:
    """Array of the search tokens of a text: maximal runs of letters and digits
    of the lower-cased text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def utc_day(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def created_time(created_at: str | Column = "created_at") -> Column:
    """The instant of a tweet's ``created_at`` text (``Mon Mar 02 00:01:59 +0000 2026``).

    The weekday is dropped before parsing; text that does not parse gives null.
    """
    return F.try_to_timestamp(F.substr(_col(created_at), F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy"))
