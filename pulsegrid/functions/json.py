"""Strict JSON checks and key lookups as native column expressions.

Spark's JSON parsers read the first value of a text and ignore what follows
(``{"a":1} x`` parses). Whether a text is exactly one value is therefore decided
by parsing it inside an object that ends with a known field: the field is read
only if the value ends where the text does. A quote-aware pattern settles the
usual flat objects first, because it is cheaper than a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
WS = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_ATOM = r'[^{}\[\]"]++|' + _STRING


def _container(depth: int) -> str:
    inner = _ATOM if depth == 0 else _ATOM + "|" + _container(depth - 1)
    return r"[\{\[](?:" + inner + r")*+[\}\]]"


# Objects nested up to here are settled by the pattern alone; deeper ones are parsed once more.
FLAT_DEPTH = 2
FLAT_OBJECT = r"\{(?:" + _ATOM + "|" + _container(FLAT_DEPTH - 1) + r")*+\}"
# One of several objects written back to back. In valid JSON a closing brace is never followed by an
# opening one outside strings, except between two such objects.
JOINED_OBJECT = r'\{(?:[^"}]++|' + _STRING + r"|\}(?!" + WS + r"(?:\{|\z)))*+\}"

# Parser options that make from_json follow the JSON grammar strictly.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "allowUnquotedControlChars": "false", "allowNumericLeadingZeros": "false"}


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def object_entries(text: Column | str) -> Column:
    """``map_entries`` of a JSON object in text order, duplicate keys kept.

    A string value is decoded, and any other value becomes its JSON text, numbers
    as they are spelt; JSON null becomes NULL. NULL when the text is not an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    entries = F.map_entries(F.from_json(_keep_numbers(text), "map<string,string>", STRICT))
    return F.transform(entries, lambda e: F.struct(e["key"].alias("key"), _restore_numbers(e["value"]).alias("value")))


# Noncharacters: they mark strings and numbers while a text is parsed. Where a text holds one itself, the
# third one and a digit stand for it meanwhile.
_STRING_MARK, _NUMBER_MARK, _HELD_MARK = _MARKS = "\ufdd0", "\ufdd1", "\ufdd2"
_CODED_MARK = r"\\u[fF][dD][dD]([0-2])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


def _hold_marks(text: Column) -> Column:
    """Put the text's own noncharacters, written literally or as escapes, out of the way."""
    held = text
    for n, mark in reversed(list(enumerate(_MARKS))):
        held = F.replace(held, _lit(mark), _lit(f"{_HELD_MARK}{n}"))
    held = F.regexp_replace(held, _lit(r"((?<!\\)(?:\\\\)*+)" + _CODED_MARK), _lit(f"$1{_HELD_MARK}$2"))
    has_any = text.contains(_STRING_MARK) | text.contains(_NUMBER_MARK) | text.contains(_HELD_MARK)
    return F.when(has_any | text.contains("\\u") & F.regexp_like(text, _lit(_CODED_MARK)), held).otherwise(text)


def _keep_numbers(text: Column) -> Column:
    """Turn numbers into marked strings, so that the parser keeps their spelling."""
    text = _hold_marks(text)
    marked = F.regexp_replace(text, _lit(r'\G((?:[^"0-9\-]++|' + _STRING + r")*+)(" + _NUMBER + r")(?=[ \t\n\r,}\]]|\z)"),
                              _lit('$1"' + _NUMBER_MARK + '$2"'))
    return F.when(F.regexp_like(text, _lit(r"[0-9][ \t\n\r]*+[,}\]]")), marked).otherwise(text)


def _restore_numbers(value: Column) -> Column:
    """Drop the marks of numbers, and put back the noncharacters that the text held itself."""
    plain = F.regexp_replace(value, _lit(f'"{_NUMBER_MARK}([^"]*+)"'), _lit("$1"))
    value = F.when(value.contains(_NUMBER_MARK), F.replace(plain, _lit(_NUMBER_MARK), _lit(""))).otherwise(value)
    own = value
    for n, mark in enumerate(_MARKS):
        own = F.replace(own, _lit(f"{_HELD_MARK}{n}"), _lit(mark))
    return F.when(value.contains(_HELD_MARK), own).otherwise(value)


def typed_entries(text: Column | str) -> Column:
    """Entries of a JSON object in text order as (key, kind, value), duplicate keys kept.

    ``kind`` is ``string``, ``number``, ``boolean``, ``null``, ``object`` or
    ``array``; ``value`` is as in :func:`object_entries`. NULL when the text is not an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    marked = F.regexp_replace(_keep_numbers(text), _lit(r'"((?:[^"\\]++|\\.)*+)"'), _lit(f'"{_STRING_MARK}$1"'))

    def typed(entry: Column) -> Column:
        value = entry["value"]
        kind = (F.when(value.isNull(), "null").when(value.startswith(_STRING_MARK + _NUMBER_MARK), "number")
                .when(value.startswith(_STRING_MARK), "string").when(value.startswith("{"), "object")
                .when(value.startswith("["), "array").otherwise("boolean"))
        inner = _restore_numbers(F.replace(value, _lit(_STRING_MARK), _lit("")))
        return F.struct(F.substring(entry["key"], 2, 2**31 - 1).alias("key"), kind.alias("kind"), inner.alias("value"))
    return F.transform(F.map_entries(F.from_json(marked, "map<string,string>", STRICT)), typed)


def is_single_value(text: Column | str) -> Column:
    """True when the text is exactly one JSON value of any type, white space around allowed."""
    text = F.col(text) if isinstance(text, str) else text
    end = F.xxhash64(text).cast("string")
    around = F.concat(_lit('{"v":'), text, _lit(',"end":"'), end, _lit('"}'))
    parsed = F.from_json(around, "map<string,string>", STRICT)
    whole = (F.map_keys(parsed) == F.array(_lit("v"), _lit("end"))) & (F.element_at(F.map_values(parsed), -1) == end)
    return F.coalesce(whole, F.lit(False))


def is_single_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object, white space around allowed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_like(text, _lit("^" + WS + r"\{")), F.lit(False)) & is_single_value(text)


def extract_objects(text: Column | str) -> Column:
    """The JSON objects written back to back in a text, in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, _lit("(" + JOINED_OBJECT + ")"), F.lit(1))


def residue_after_objects(text: Column | str) -> Column:
    """What is left of a text once every back-to-back object is removed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, _lit(JOINED_OBJECT), F.lit(""))


def is_json_blank(text: Column) -> Column:
    """True for text made only of JSON white space (or empty)."""
    return F.regexp_like(text, _lit("^" + WS + r"\z"))


def lower_keys(entries: Column) -> Column:
    """The same entries with lower-cased keys, for several case-blind lookups."""
    return F.transform(entries, lambda e: e.withField("key", F.lower(e["key"])))


def last_value(entries: Column, key: str, case_blind: bool = False) -> Column:
    """Value of the last entry whose key equals ``key`` (NULL when absent)."""
    if case_blind:
        wanted = key.lower()
        matches = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(wanted))
    else:
        matches = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def last_entry(entries: Column, key: str) -> Column:
    """The last entry of :func:`typed_entries` whose key equals ``key`` (NULL when absent)."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == F.lit(key)), F.lit(-1))


CORRUPT = "_corrupt"


def parse_fields(text: Column | str, fields) -> Column:
    """One strict parse of a JSON object into named text fields (exact key names).

    A string value is decoded, other values become their JSON text, and a
    repeated key takes its last value. The extra ``_corrupt`` field holds the
    text when it is not valid JSON.
    """
    text = F.col(text) if isinstance(text, str) else text
    schema = ", ".join([f"`{f}` string" for f in fields] + [f"{CORRUPT} string"])
    options = dict(STRICT, columnNameOfCorruptRecord=CORRUPT, mode="PERMISSIVE")
    return F.from_json(_keep_numbers(text), schema, options)


def parsed_field(field: Column | str) -> Column:
    """One field of :func:`parse_fields`, numbers as they were spelt."""
    return _restore_numbers(F.col(field) if isinstance(field, str) else field)


def object_shape(text: Column | str) -> Column:
    """True when a text that parses as an object is nothing but that object."""
    text = F.col(text) if isinstance(text, str) else text
    flat = F.regexp_like(text, _lit("^" + WS + FLAT_OBJECT + WS + r"\z"))
    return F.when(text.isNull(), F.lit(False)).when(flat, F.lit(True)).otherwise(is_single_object(text))


# Characters JSON may write with a short escape (\" \\ \/ \b \f \n \r \t).
_SHORT_ESCAPES = set('"\\/\b\f\n\r\t')


def may_decode_to_contain(text: Column | str, markers) -> Column:
    """Exact pre-filter on raw JSON text for "a decoded value contains one of ``markers``".

    Apart from the short escapes, a character can only be written literally or
    as a ``\\u`` escape, so a text without ``\\u`` decodes to a marker only if it
    holds the marker literally. Markers with short-escapable characters are not
    pre-filtered.
    """
    text = F.col(text) if isinstance(text, str) else text
    if any(ch in _SHORT_ESCAPES for marker in markers for ch in marker):
        return F.lit(True)
    cond = text.contains("\\u")
    for marker in markers:
        cond = cond | text.contains(marker)
    return F.coalesce(cond, F.lit(False))
