"""Column expressions for record payloads and keys.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; nothing goes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 that a default CSV writer trims from the ends of a field.
_EDGE_BLANK = r"^[\x00-\x20]|[\x00-\x20]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text, replacing each invalid UTF-8 sequence with U+FFFD.

    Follows the Unicode standard's recommended practice (maximal subparts), so
    ``61 FF 62`` becomes ``a\\ufffdb``. Null stays null, empty bytes become empty
    text, and valid input is left byte-for-byte unchanged.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input).

    Overlong forms, surrogates, stray continuation bytes, cut sequences and the
    bytes FE and FF are invalid; empty input is valid.
    """
    return F.is_valid_utf8(_col(c).cast("string"))


def has_line_break(c: Column | str) -> Column:
    """True when the text or bytes contain a carriage return or a line feed.

    Works on raw bytes too: 0x0A and 0x0D never occur inside a multi-byte
    UTF-8 sequence, so a byte-level search cannot give a false match.
    """
    s = _col(c).cast("string")
    return s.contains("\n") | s.contains("\r")


def has_blank_edge(c: Column | str) -> Column:
    """True when the first or last character is at or below U+0020."""
    return _col(c).rlike(_EDGE_BLANK)


def byte_length(c: Column | str) -> Column:
    """Length in bytes of a binary or string column."""
    col = _col(c)
    return F.octet_length(col)
