"""Personal data replaced by pseudonyms of the same format.

Each value is read as a number within its format (all valid card numbers, all days of two
centuries, ...) and moved to another one by a keyed Feistel permutation. Equal values get equal
pseudonyms in every document, different values different ones, and the key reverses them.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import ipaddress
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

#: Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT",
    26: "IS TR", 27: "FR GR IT MC SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC",
}
IBAN = "|".join(rf"(?:{'|'.join(c.split())})\d\d(?:\ ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
#: A country code and the separator after it.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})[ .-]?", re.ASCII)

PATTERN = re.compile(
    r"""(?P<email>(?<![\w.+-])[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w))
    |(?P<iso>(?<![\w-])\d{4}-\d\d-\d\d(?![\w-]))
    |(?P<dmy>(?<![\w./])\d\d?(?P<sep>[./])\d\d?(?P=sep)\d{4}(?![\w/]))
    |(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
    |(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)\ ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\w)
        |(?<![\w+])\+[1-9](?:[ .-]?\(?\d\)?){7,14}(?!\w))
    |(?P<iban>(?<!\w)(?=[A-Z]{2}\d\d)(?:""" + IBAN + r""")(?!\w))
    |(?P<card>(?<![\w-])(?<!\d\.)(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))""",
    re.VERBOSE | re.ASCII,
)


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of 0 to ``size`` - 1: a balanced Feistel network, walked until in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(part: int, turn: int) -> int:
        message = f"{tweak}:{size}:{turn}:{part}".encode()
        return int.from_bytes(hmac.digest(key, message, "sha256"), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            left, right = (right ^ mix(left, turn), left) if back else (right, left ^ mix(right, turn))
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _digits(text: str, key: bytes, kind: str, back: bool) -> str:
    """The digits of ``text`` permuted among all of that length, everything else in place."""
    found = re.sub(r"\D", "", text)
    new = iter(str(permute(int(found), 10 ** len(found), key, kind, back)).zfill(len(found)))
    return re.sub(r"\d", lambda _: next(new), text)


@lru_cache(maxsize=1 << 16)
def _name(text: str, key: bytes, back: bool) -> str:
    """Letters become letters of the same case and digits digits, permuted together."""
    sets = {"d": "0123456789", "l": "abcdefghijklmnopqrstuvwxyz", "u": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    kinds = ["d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else c for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind in sets:
            value, size = value * len(sets[kind]) + sets[kind].index(c), size * len(sets[kind])
    value, out = permute(value, size, key, "email:" + "".join(kinds), back), []
    for kind in reversed(kinds):
        if kind in sets:
            value, at = divmod(value, len(sets[kind]))
            out.append(sets[kind][at])
        else:
            out.append(kind)
    return "".join(reversed(out))


def _day(year: int, month: int, day: int, key: bytes, back: bool) -> datetime.date | None:
    try:
        number = datetime.date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    return datetime.date.fromordinal(FIRST_DAY + permute(number, DAYS, key, "date", back)) if 0 <= number < DAYS else None


@lru_cache(maxsize=1 << 16)
def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The value that stands for ``value`` within its format, or None if it is not a valid one."""
    if kind == "email":
        name, _, host = value.partition("@")
        own, _, top = host.rpartition(".")
        return f"{_name(name, key, back)}@{_name(own, key, back)}.{top}"
    if kind == "ip":
        if any(int(part) > 255 or part != str(int(part)) for part in value.split(".")):
            return None
        return str(ipaddress.IPv4Address(permute(int(ipaddress.IPv4Address(value)), 1 << 32, key, "ip", back)))
    if kind == "iso":
        moved = _day(*map(int, value.split("-")), key, back)
        return moved and moved.isoformat()
    if kind == "dmy":
        day, month, year = map(int, re.split(r"\D", value))
        moved, sep = _day(year, month, day, key, back), re.search(r"\D", value)[0]
        if month > 12 >= day:
            # Month first. Only days after the 12th show that, so the pseudonym has one too.
            moved = _day(year, day, month, key, back)
            while moved and moved.day <= 12:
                moved = _day(moved.year, moved.month, moved.day, key, back)
            return moved and f"{moved.month:02d}{sep}{moved.day:02d}{sep}{moved.year}"
        return moved and f"{moved.day:02d}{sep}{moved.month:02d}{sep}{moved.year}"
    if kind == "ssn":
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area >= 900 or not group or not serial:
            return None
        areas = [a for a in range(1, 900) if a != 666]
        number = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
        rest, serial = divmod(permute(number, len(areas) * 99 * 9999, key, "ssn", back), 9999)
        return f"{areas[rest // 99]:03d}-{rest % 99 + 1:02d}-{serial + 1:04d}"
    if kind == "phone":
        country = COUNTRY.match(value)
        head = country[0] if country else ""
        # A number without a country code is grouped like a North American one, and linked with it.
        code = re.sub(r"\D", "", head) or "1"
        return head + _digits(value[len(head) :], key, f"phone:{code}", back)
    if kind == "iban":
        plain = value.replace(" ", "")
        if iban_digits(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = _name(plain[4:], key, back)
        new = iter(plain[:2] + iban_digits(plain[:2], account) + account)
        return re.sub(r"[^ ]", lambda _: next(new), value)
    body = re.sub(r"\D", "", value)
    if luhn_digit(body[:-1]) != body[-1]:
        return None
    moved = str(permute(int(body[:-1]), 10 ** (len(body) - 1), key, "card", back)).zfill(len(body) - 1)
    new = iter(moved + luhn_digit(moved))
    return re.sub(r"\d", lambda _: next(new), value)


def pseudonymize(text: str, key: bytes, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with personal data replaced, and (kind, start, end) of each value in the input."""
    spans: list[tuple[str, int, int]] = []

    def replace(m: re.Match) -> str:
        new = pseudonym(m.lastgroup, m[0], key, back)
        if new is None:
            return m[0]
        spans.append((m.lastgroup, m.start(), m.end()))
        return new

    return PATTERN.sub(replace, text), spans


def pseudonymized(text: Column, key: str) -> Column:
    """A struct of ``text`` with personal data replaced and ``spans``, an array of (kind, start, end).

    Emails, IPv4 addresses, dates, social security, phone, account (IBAN) and payment card numbers are replaced if
    they are valid. Of an email's host only the top-level domain stays, as a host can name a person.
    Dates outside 1900 to 2099 and numbers that fail their check stay as they are.
    Spans are code points of the input text. Null stays null, with no spans.
    """
    secret = hashlib.sha256(key.encode()).digest()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>")
    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, []) if t.as_py() is None else pseudonymize(t.as_py(), secret) for t in texts]
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in found] for _, found in done]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array(spans, pa.list_(span))], ["text", "spans"]
        )

    return replace(text)
