"""Text columns: UTF-8 decoding, literal splitting, trailing white-space removal."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as white space: the set that
# str.rstrip() and str.strip() remove when called without arguments.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _char_class(chars: str) -> str:
    """A Java regex character class that matches exactly ``chars``."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


WHITESPACE_CLASS = _char_class(UNICODE_WHITESPACE)
# A run is tried from its first character only and never given back, which keeps
# the time linear for texts with long runs inside.
_TRAILING = f"(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}++$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def encode_utf8(c: str | Column) -> Column:
    """Text to UTF-8 bytes."""
    return F.encode(col_of(c), "UTF-8")


def rstrip_whitespace(c: str | Column) -> Column:
    """Remove every trailing character that Unicode counts as white space.

    ``rtrim`` only removes the space character, so tabs, carriage returns and
    no-break spaces would survive it.
    """
    return F.regexp_replace(col_of(c), _TRAILING, "")


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        col_of(c), "^" + WHITESPACE_CLASS + "+|" + _TRAILING, ""
    )


def split_literal(c: str | Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty pieces.

    Spark's ``split`` takes a regular expression, so the separator is quoted.
    A null input gives a null array, which explodes to no rows.
    """
    return F.split(col_of(c), re.escape(sep), -1)


def field(arr: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when out of range."""
    return F.get(arr, index)
