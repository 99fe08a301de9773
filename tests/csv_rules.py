"""A plain-Python statement of the two readers' rules, written as a character
scanner (unlike the library's regular-expression split), used to check the
Spark results line by line."""

from __future__ import annotations

import re

NAMES = ["anzsic06", "Area", "year", "geo_count", "ec_count"]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def record_text(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def split(line: str) -> list[str]:
    """Fields of a line, split at commas outside double quotes, quotes kept."""
    fields, cur, inside = [], [], False
    for ch in record_text(line):
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _quoted(f: str) -> bool:
    return len(f) >= 2 and f[0] == '"' and f[-1] == '"'


def _int(text: str | None, pattern: str) -> int | None:
    if text is None or not re.fullmatch(pattern, text):
        return None
    v = int(text.strip(" "))
    return v if INT_MIN <= v <= INT_MAX else None


def lenient(line: str) -> list:
    f = split(line)
    out = []
    for i in range(5):
        raw = f[i] if i < len(f) else None
        if raw is None:
            out.append(None)
            continue
        v = raw[1:-1] if _quoted(raw) and '""' not in raw[1:-1] else raw
        v = v if v != "" else None
        out.append(v if i < 2 else _int(v, r"[+-]?[0-9]+"))
    return out


def strict_text(raw: str) -> str | None:
    if _quoted(raw):
        return raw[1:-1].replace('""', '"')
    return raw if raw != "" else None


def strict(line: str, limit: int | None = 100):
    """(values, refusal) by the strict rules."""
    f = split(line)
    if len(f) != 5:
        return None, "field_count"
    texts = [strict_text(x) for x in f]
    values = texts[:2] + [_int(t, r" *[+-]?[0-9]+ *") for t in texts[2:]]
    if any(t is not None and v is None for t, v in zip(texts[2:], values[2:])):
        return values, "bad_integer"
    if limit is not None and any(t is not None and len(t.rstrip(" ")) > limit for t in texts[:2]):
        return values, "value_too_long"
    return values, None
