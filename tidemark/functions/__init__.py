"""Column-level helpers: UTF-8 decoding and payload checks."""

from tidemark.functions.text import (
    byte_length,
    decode_utf8,
    has_blank_edge,
    has_line_break,
    is_valid_utf8,
)

__all__ = ["byte_length", "decode_utf8", "has_blank_edge", "has_line_break", "is_valid_utf8"]
