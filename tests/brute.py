"""Plain-Python versions of the operators, row by row, used only as test references."""

from __future__ import annotations

import json
import re

EVENT_FIELDS = ("eventId", "action", "userId", "objectId", "bizId", "errorMsg", "createdAt")


def _reject_constant(name):
    raise ValueError(name)


def loads_strict(text):
    """Exactly one JSON value (Python's parser rejects trailing text); None when invalid."""
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=_reject_constant), True
    except (ValueError, RecursionError):
        return None, False


def loads_pairs(text):
    """One JSON object as its (key, value) pairs in text order, duplicates kept."""
    try:
        value = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=lambda p: ("__pairs__", p))
    except (ValueError, RecursionError):
        return None
    if isinstance(value, tuple) and value[0] == "__pairs__":
        return value[1]
    return None


def _plain(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "__pairs__":
        return {k: _plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def json_text(v):
    """Text of a value as the decoders give it: strings as they are, others compact JSON."""
    v = _plain(v)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode_event(payload):
    if payload is None or not payload.strip(" \t\n\r").startswith("{"):
        return None
    pairs = loads_pairs(payload)
    if pairs is None:
        return None
    out = {}
    for f in EVENT_FIELDS:
        vals = [v for k, v in pairs if k == f]
        out[f] = json_text(vals[-1]) if vals else None
    return out


def decode_alert(payload):
    """(decodable, fields) as the alert handler decodes a record."""
    if payload is None or not payload.strip(" \t\n\r").startswith("{"):
        return False, None
    pairs = loads_pairs(payload)
    if pairs is None:
        return False, None
    out = {}
    for f in EVENT_FIELDS:
        matches = [v for k, v in pairs if k.lower() == f.lower()]
        if any(v is not None and not isinstance(v, str) for v in matches):
            return False, None
        strings = [v for v in matches if isinstance(v, str)]
        out[f] = strings[-1] if strings else ""
    return True, out


def utf8_repair(data: bytes) -> str:
    """Decode, replacing every byte outside a well-formed UTF-8 sequence by '?'."""
    out = bytearray()
    i, n = 0, len(data)
    while i < n:
        b = data[i]
        length = 0
        if b < 0x80:
            length = 1
        elif 0xC2 <= b <= 0xDF:
            length = 2
        elif 0xE0 <= b <= 0xEF:
            length = 3
        elif 0xF0 <= b <= 0xF4:
            length = 4
        chunk = data[i:i + length] if length else b""
        ok = False
        if length and len(chunk) == length:
            try:
                chunk.decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
        if ok:
            out += chunk
            i += length
        else:
            out += b"?"
            i += 1
    return out.decode("utf-8")


def split_objects(text: str):
    """Objects written back to back; None when the text does not split cleanly."""
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    ws = " \t\n\r"
    i, n, objs = 0, len(text), []
    while True:
        while i < n and text[i] in ws:
            i += 1
        if i >= n:
            break
        if text[i] != "{":
            return None
        try:
            _, end = decoder.raw_decode(text, i)
        except (ValueError, RecursionError):
            return None
        objs.append(text[i:end])
        i = end
    return objs


def trim_trailing(s):
    return None if s is None else re.sub(r"[ \t\n\r\x0b\x0c]+\Z", "", s)


def truncate_bytes(s, width):
    if s is None:
        return None
    return s.encode("utf-8")[:width].decode("utf-8", "ignore")
