"""Format-preserving pseudonyms for personal data in texts.

A value is replaced by another of the same format: a card number by a card number
with a right check digit, a date by a date. The replacement is a keyed permutation
of all values of the format (a Feistel network), so equal values get equal
pseudonyms in all documents, different values different ones, and whoever has the
key can go back.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10


def permute(digits: list[int], sizes: list[int], key: bytes, kind: str, back: bool = False) -> list[int]:
    """A keyed permutation of all lists whose k-th number is below ``sizes[k]``.

    The list is cut in two halves, each read as one number. In turn, each half is
    shifted by a keyed hash of the other. ``back`` undoes it.
    """
    middle = (len(sizes) + 1) // 2
    spans = [math.prod(sizes[:middle]), math.prod(sizes[middle:])]
    halves = [0, 0]
    for k, (digit, size) in enumerate(zip(digits, sizes, strict=True)):
        halves[k >= middle] = halves[k >= middle] * size + digit
    tweak = f"{kind}:{sizes}".encode()
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        side = step % 2
        said = b"%d|%d|" % (step, halves[1 - side]) + tweak
        shift = int.from_bytes(hashlib.blake2b(said, key=key).digest(), "big")
        halves[side] = (halves[side] + (-shift if back else shift)) % spans[side]
    found = []
    for k in reversed(range(len(sizes))):
        halves[k >= middle], digit = divmod(halves[k >= middle], sizes[k])
        found.append(digit)
    return found[::-1]


def _characters(text: str, key: bytes, kind: str, back: bool = False, letters: int = 26) -> str:
    """Permutes letters and digits, each within its own alphabet, and keeps all else."""
    found, places = list(text), []
    for k, c in enumerate(text):
        if c.isascii() and c.isalnum():
            places.append((k, 48, 10) if c.isdigit() else (k, 97 if c.islower() else 65, letters))
    moved = permute([ord(text[k]) - low for k, low, _ in places], [size for *_, size in places], key, kind, back)
    for (k, low, _), digit in zip(places, moved, strict=True):
        found[k] = chr(low + digit)
    return "".join(found)


def _check_digit(digits: str) -> str:
    """The digit that makes a card number valid (Luhn)."""
    doubled = [int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    moved = _characters(digits[:-1], key, "card", back)
    moved = iter(moved + _check_digit(moved))
    return re.sub(r"\d", lambda _: next(moved), text)


# Calling codes have one, two or three digits; the first digits tell how many.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|")


def _phone(text: str, key: bytes, back: bool) -> str:
    country = _COUNTRY.match(text)[0]
    return country + _characters(text[len(country) :], key, "phone" + country, back)


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(part) > 255 or str(int(part)) != part for part in parts):
        return None
    return ".".join(map(str, permute([*map(int, parts)], [256] * 4, key, "address", back)))


def _long_address(text: str, key: bytes, back: bool) -> str | None:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return _characters(text, key, "long address", back, 6)


# How long the account numbers (IBAN) of each country are.
_ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24,
    "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21,
    "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32,
    "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31,
    "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}
_ACCOUNTS = "|".join(f"{country}[0-9]{{2}}(?:[ ]?[0-9A-Z]){{{size - 4}}}" for country, size in _ACCOUNT_LENGTHS.items())


def _account(text: str, key: bytes, back: bool) -> str | None:
    """Keeps the country, and gives the account the check digits that make it valid."""

    def check(account: str) -> str:
        number = "".join(str(int(c, 36)) for c in account.replace(" ", "") + text[:2])
        return f"{98 - int(number + '00') % 97:02}"

    if check(text[4:]) != text[2:4]:
        return None
    moved = _characters(text[4:], key, "account" + text[:2], back)
    return text[:2] + check(moved) + moved


def _secret(text: str, key: bytes, back: bool) -> str:
    """Hexadecimal secrets stay hexadecimal, and others don't become so, or they couldn't be restored."""
    if _HEXADECIMAL.fullmatch(text):
        return _characters(text, key, "secret", back, 6)
    text = _characters(text, key, "secret", back)
    while _HEXADECIMAL.fullmatch(text):
        text = _characters(text, key, "secret", back)
    return text


_HEXADECIMAL = re.compile("[0-9a-f]+")
_FIRST_DAY, _DAYS, _SIDE = datetime.date(1900, 1, 1).toordinal(), 73049, 271  # to the end of 2099


def _date(text: str, key: bytes, back: bool) -> str | None:
    mark = re.search(r"\D", text)[0]
    layout = f"%Y{mark}%m{mark}%d" if text[4] == mark else f"%d{mark}%m{mark}%Y"
    try:
        at = datetime.datetime.strptime(text, layout).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    while True:  # the permutation covers _SIDE**2 numbers; those that are no day are passed over
        high, low = permute([*divmod(at, _SIDE)], [_SIDE, _SIDE], key, "date", back)
        at = high * _SIDE + low
        if at < _DAYS:
            return datetime.date.fromordinal(_FIRST_DAY + at).strftime(layout)


def _email(text: str, key: bytes, back: bool) -> str:
    name, host = text.split("@")
    return f"{_characters(name, key, 'email@' + host, back)}@{host}"


_PERMUTED = {
    "email": _email,
    "secret": _secret,
    "access": _secret,
    "address": _address,
    "long_address": _long_address,
    "account": _account,
    "card": _card,
    "phone": _phone,
    "date": _date,
}
_KINDS = {"access": "secret", "long_address": "address"}

# Values by format. Secrets are access keys with a known beginning, and what follows a mark
# such as "password:" or "Bearer" if it has eight characters or more, a digit among them, or
# is hexadecimal. Plain words after such a mark are taken for prose.
_FORMATS = re.compile(
    r"""(?P<email>(?<![A-Za-z0-9.+%_-])[A-Za-z0-9][A-Za-z0-9.+%_-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |(?P<access>(?<=\bAKIA)[0-9A-Z]{16}\b|(?<=\bgh[opsu]_)[0-9A-Za-z]{36}\b)
    |(?:(?i:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret)[ _-]?key)["']?[ ]{0,2}[:=][ ]{0,2}["']?|\b[Bb]earer[ ])
     (?P<secret>(?=[^\s"'&,;<>]*[0-9]|[a-f]{8,}\b)[0-9A-Za-z_~+/.=!@\#$%^*-]{7,}[0-9A-Za-z])
    |(?P<address>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9]))
    |(?P<long_address>(?<![\w:.])(?=[A-Fa-f:]*[0-9])[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]{3,33}[0-9A-Fa-f](?![\w:]))
    |(?P<account>\b(?:"""
    + _ACCOUNTS
    + r""")(?!\w))
    |(?P<card>(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?P<gap>[ -])[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{4})(?!\w))
    |(?P<phone>(?:(?<!\w)\+[0-9]{1,3}[ .-]?|(?<![\w.+-]))(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)
      |(?<![\w+])\+[1-9](?:[ .-]?[()]?[ ]?[0-9]){8,14}(?!\w))
    |(?P<date>(?<![\w.-])(?:[0-9]{4}(?P<a>[-/.])[0-9]{2}(?P=a)[0-9]{2}|[0-9]{2}(?P<b>[-/.])[0-9]{2}(?P=b)[0-9]{4})(?!(?!T[0-9]{2}:)\w))""",
    re.VERBOSE,
)
_HINT = re.compile("[0-9@=:]")


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and each one's kind and span in it; ``back`` restores the values.

    Numbers that look like a value but aren't valid (a wrong check digit, a 31st of
    April) stay as they are.
    """
    if not _HINT.search(text):
        return text, []
    parts, spans, end, length = [], [], 0, 0
    for found in _FORMATS.finditer(text):
        kind = next(name for name in _PERMUTED if found[name])
        moved = _PERMUTED[kind](found[kind], key, back)
        if moved is None:
            continue
        parts += [text[end : found.start(kind)], moved]
        length += found.start(kind) - end + len(moved)
        spans.append((_KINDS.get(kind, kind), length - len(moved), length))
        end = found.end()
    return "".join([*parts, text[end:]]), spans


def pseudonymise_documents(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``: kind, start and end of each pseudonym.

    ``key`` has up to 64 bytes and is needed to restore the values (``back``). Null
    texts stay null; rows without personal data keep their text and get an empty list.
    A column that is already called ``replaced`` is dropped.
    """
    rows = docs.drop("replaced")
    span = "array<struct<kind:string,start:int,stop:int>>"
    schema = rows.withColumn("replaced", F.array().cast(span)).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = [(None, []) if text is None else pseudonymise(text, key, back) for text in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in f[1]] for f in found], kind)]
            columns[at] = pa.array([f[0] for f in found], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "replaced"])

    return rows.mapInArrow(of_batches, schema)
