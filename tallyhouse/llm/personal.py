"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format among themselves:
a valid card number becomes another valid card number, a date another date.
Equal values get equal pseudonyms in every document, so records stay linked,
and whoever holds the key can reverse them.
"""

from __future__ import annotations

import re
from calendar import month_name
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
SHORT_MONTHS = [name[:3] for name in month_name]
_MONTH = "(?:" + "|".join([*month_name[1:], *SHORT_MONTHS[1:], "Sept"]) + ")"
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73049  # up to the end of 2099


def feistel(value: int, size: int, key: bytes, kind: str) -> int:
    """Permute the numbers below ``size``: walk the cycle of a wider permutation until back inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            digest = blake2b(f"{kind} {size} {number} {right}".encode(), key=key, digest_size=16).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _alphabet(character: str) -> str:
    for letters in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if character in letters:
            return letters
    return ""


def permute_characters(text: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Permute digits among digits and letters among letters; other characters stay.

    Texts that ``valid`` accepts are permuted among themselves.
    """
    places = [(i, letters) for i, c in enumerate(text) if (letters := _alphabet(c))]
    size = 1
    value = 0
    for i, letters in places:
        size *= len(letters)
        value = value * len(letters) + letters.index(text[i])
    while True:
        value = rest = feistel(value, size, key, kind)
        out = list(text)
        for i, letters in reversed(places):
            rest, digit = divmod(rest, len(letters))
            out[i] = letters[digit]
        if valid(made := "".join(out)):
            return made


def is_card(text: str) -> bool:
    """Luhn check of the digits."""
    digits = [int(c) for c in text if c.isdigit()]
    return sum(digits[-1::-2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2]) % 10


def is_iban(text: str) -> bool:
    """Check digits of an account number."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_social_security(text: str) -> bool:
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


def _card(text: str, key: bytes) -> str | None:
    return permute_characters(text, key, "card", is_card) if is_card(text) else None


def _iban(text: str, key: bytes) -> str | None:
    if not is_iban(text):
        return None
    return text[:2] + permute_characters(text[2:], key, "iban", lambda rest: is_iban(text[:2] + rest))


def _social_security(text: str, key: bytes) -> str | None:
    return permute_characters(text, key, "social security", is_social_security) if is_social_security(text) else None


#: Country codes of one and two digits; all others have three.
SHORT_COUNTRY_CODES = (
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98"
).split()


def _phone(text: str, key: bytes) -> str:
    """Permute the digits after the country code, however they are grouped."""
    at = 0
    if text[0] == "+":
        digits = "".join(c for c in text if c.isdigit())
        left = next((n for n in (1, 2) if digits[:n] in SHORT_COUNTRY_CODES), 3)
        while left:
            at += 1
            left -= text[at].isdigit()
        at += 1
    return text[:at] + permute_characters(text[at:], key, "phone")


def _address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    made = feistel(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, made.to_bytes(4, "big")))


def _other_date(year: int, month: int, day: int, key: bytes) -> date | None:
    """Permute the dates, those after the 12th of a month and all others among themselves.

    So a pseudonym can be read in the same order of day and month as the date
    it stands for, and one date has one pseudonym in every notation.
    """
    try:
        place = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    while True:
        place = feistel(place, DAYS, key, "date")
        made = date.fromordinal(FIRST_DAY + place)
        if (made.day > 12) == (day > 12):
            return made


def _date(text: str, key: bytes) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    year_first = len(parts[0]) == 4
    year, month, day = map(int, parts if year_first else reversed(parts))
    swapped = mark == "/" and not year_first and month > 12  # month before day
    if swapped:
        month, day = day, month
    if not (made := _other_date(year, month, day, key)):
        return None
    month, day = (made.day, made.month) if swapped else (made.month, made.day)
    fields = (f"{made.year}", f"{month:02}", f"{day:02}")
    return mark.join(fields if year_first else reversed(fields))


def _written_date(text: str, key: bytes) -> str | None:
    """A date with the month's English name, full or short, before or after the day."""
    name, day, year = re.search(r"[A-Za-z]{3,}", text)[0], re.search(r"\d{1,2}", text)[0], text[-4:]
    month = next(i for i in range(1, 13) if month_name[i].lower().startswith(name[:3].lower()))
    if not (made := _other_date(int(year), month, int(day), key)):
        return None
    names = month_name if name.lower() == month_name[month].lower() and len(name) > 3 else SHORT_MONTHS
    new = names[made.month].upper() if name.isupper() else names[made.month]
    ending = {1: "st", 2: "nd", 3: "rd"}.get(made.day % 10 if made.day not in (11, 12, 13) else 0, "th")
    fields = {name: new, day: f"{made.day}", year: f"{made.year}"}
    out = re.sub(rf"{name}|(?<!\d)\d{{1,2}}(?!\d)|\d{{4}}$", lambda m: fields[m[0]], text)
    return re.sub(r"(?<=\d)(?:st|nd|rd|th)\b", ending, out)


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return permute_characters(name, key, f"email {domain.lower()}") + "@" + domain


#: Characters of an account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of their country's length, in groups of four or without spaces; then those of any other length."""
    fixed = [
        rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in IBAN_LENGTHS.items()
    ]
    return "|".join([*fixed, r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"])


#: Formats in order of precedence: pattern and pseudonym; a pseudonym of None means that the value is not valid.
FORMATS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "iban": (_iban_pattern(), _iban),
    "card": (r"\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}", _card),
    "phone": (r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}", _phone),
    "social_security": (r"\d{3}-\d{2}-\d{4}", _social_security),
    "address": (r"\d{1,3}(?:\.\d{1,3}){3}", _address),
    "date": (r"\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4}", _date),
    "written_date": (rf"(?i:\d{{1,2}}(?:st|nd|rd|th)?(?: of)? {_MONTH}\.?,? \d{{4}}|{_MONTH}\.? \d{{1,2}}(?:st|nd|rd|th)?,? \d{{4}})", _written_date),
}


_END = {"date": r"(?:(?=[Tt]\d\d)|(?![\w-]|\.\d))"}  # a time may follow a date
_FORMATS = [
    (kind, re.compile(rf"(?<![\w.+-])(?:{pattern})" + _END.get(kind, r"(?![\w-]|\.\d)")), pseudonym) for kind, (pattern, pseudonym) in FORMATS.items()
]
_HINT = re.compile(r"\d[\d .()/-]{5}|@|[a-z.,] \d{4}", re.IGNORECASE)


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and the kind, start and end of each in the new text."""
    if not _HINT.search(text):
        return text, []
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern, pseudonym in _FORMATS:
        for match in pattern.finditer(text):
            if all(match.end() <= a or match.start() >= b for a, b, _, _ in found) and (made := pseudonym(match[0], key)):
                found.append((match.start(), match.end(), kind, made))
    out, spans, last, length = [], [], 0, 0
    for start, end, kind, made in sorted(found):
        out += [text[last:start], made]
        length += start - last + len(made)
        spans.append((kind, length - len(made), length))
        last = end
    return "".join([*out, text[last:]]), spans


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of the ``text`` with pseudonyms and their ``spans`` (``kind``, ``start``, ``end`` in that text).

    Numbers that fail their check digits and impossible dates stay as they are.
    A null text stays null, with no spans.
    """

    @F.pandas_udf("text string, spans array<struct<kind string, start int, end int>>")
    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = [(None, []) if t is None else pseudonymise(t, key) for t in batch]
            spans = [[{"kind": a, "start": b, "end": c} for a, b, c in row[1]] for row in rows]
            yield pd.DataFrame({"text": pd.Series([r[0] for r in rows], dtype=object), "spans": pd.Series(spans, dtype=object)})

    return replace(text)
