"""Byte-level text repair, trimming and width truncation.

Invalid UTF-8 is handled on the raw bytes viewed as ISO-8859-1, where every
byte is one character, so native regular expressions can tell well-formed
UTF-8 sequences from stray bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed UTF-8 sequences (RFC 3629), written over bytes seen as ISO-8859-1 characters.
_UTF8_SEQUENCE = (
    "[\\x00-\\x7F]"
    "|[\\xC2-\\xDF][\\x80-\\xBF]"
    "|\\xE0[\\xA0-\\xBF][\\x80-\\xBF]"
    "|[\\xE1-\\xEC\\xEE\\xEF][\\x80-\\xBF]{2}"
    "|\\xED[\\x80-\\x9F][\\x80-\\xBF]"
    "|\\xF0[\\x90-\\xBF][\\x80-\\xBF]{2}"
    "|[\\xF1-\\xF3][\\x80-\\xBF]{3}"
    "|\\xF4[\\x80-\\x8F][\\x80-\\xBF]{2}"
)
# A run of well-formed sequences followed by one byte that starts none. ``\\G``
# chains each match to the end of the previous one, so a match never starts
# inside a character and the tail after the last stray byte is left alone.
_RUN_THEN_BAD_BYTE = "\\G((?:" + _UTF8_SEQUENCE + ")*+)[\\x80-\\xFF]"

# Lead byte of a multi-byte character cut off at the end of a byte prefix.
_CUT_CHARACTER_AT_END = "(?:[\\xC0-\\xDF]|[\\xE0-\\xEF][\\x80-\\xBF]?|[\\xF0-\\xF7][\\x80-\\xBF]{0,2})\\z"

# Trailing blanks: space, tab, line feed, carriage return, vertical tab, form feed.
_TRAILING_BLANKS = "[ \\t\\n\\r\\x0B\\f]+\\z"


def _bytes_as_latin1(binary: Column) -> Column:
    return F.decode(binary, "ISO-8859-1")


def _latin1_as_utf8(text: Column) -> Column:
    return F.decode(F.encode(text, "ISO-8859-1"), "UTF-8")


def repair_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each byte outside a well-formed sequence by ``?``.

    Valid input is decoded unchanged and the byte length is preserved.
    """
    fixed = F.regexp_replace(_bytes_as_latin1(binary), F.lit(_RUN_THEN_BAD_BYTE), F.lit("$1?"))
    return F.when(F.is_valid_utf8(binary), binary.cast("string")).otherwise(_latin1_as_utf8(fixed))


def trim_trailing_blanks(text: Column) -> Column:
    """Remove the longest suffix of ASCII white space; leading and inner blanks stay."""
    return F.regexp_replace(text, F.lit(_TRAILING_BLANKS), F.lit(""))


def truncate_utf8(text: Column, width: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 length fits ``width`` bytes."""
    prefix = _bytes_as_latin1(F.substring(F.encode(text, "UTF-8"), 1, width))
    whole = F.regexp_replace(prefix, F.lit(_CUT_CHARACTER_AT_END), F.lit(""))
    return F.when(F.octet_length(text) <= F.lit(width), text).otherwise(_latin1_as_utf8(whole))
