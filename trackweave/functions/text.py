"""Whitespace stripping and track-URI validation as JVM column expressions.

Both run inside whole-stage codegen: stripping is Spark's character-set trim
(no regular expression) and validation is a prefix test plus a colon count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts, which is exactly what
# ``str.strip()`` removes: tab, line feed, U+000B, U+000C, carriage return,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Identifiers of tracks start with this text; case matters.
TRACK_URI_PREFIX = "spotify:track:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (like ``str.strip``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing Unicode whitespace only (like ``str.rstrip``)."""
    return F.rtrim(_col(c), F.lit(WHITESPACE))


def colon_count(c: Column | str) -> Column:
    c = _col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(":"), F.lit("")))


def is_valid_track_uri(c: Column | str, prefix: str = TRACK_URI_PREFIX, parts: int = 3) -> Column:
    """True when the text starts with ``prefix`` and splits into exactly
    ``parts`` pieces on ``:``. An empty id and inner spaces pass, as they do
    for the list files' own validation; null input gives null."""
    c = _col(c)
    return c.startswith(prefix) & (colon_count(c) == parts - 1)


def is_valid_when_stripped(c: Column | str, prefix: str = TRACK_URI_PREFIX,
                           parts: int = 3) -> Column:
    """``is_valid_track_uri(strip_ws(c))`` without stripping inside the test.

    Stripping never removes a ``:``, so the colon count of the raw text
    decides; and only leading whitespace can stand before the prefix, so the
    (rare) left trim runs only when the raw text does not already start with
    it. This keeps the per-line filter to one cheap pass; the prefix must not
    begin or end with whitespace.
    """
    c = _col(c)
    return (colon_count(c) == parts - 1) & (
        c.startswith(prefix) | F.ltrim(c, F.lit(WHITESPACE)).startswith(prefix))
