"""Format-preserving pseudonyms for personal data and secrets in texts.

Phone numbers, payment cards, social security numbers, bank accounts, IP
addresses, e-mail addresses, dates and access keys are found by pattern and
validated (check digits, ranges, calendar).  Their digits and letters are then
permuted by a keyed Feistel network within their own format: a card stays a
valid card and a date a date.  The permutation depends on the key and the value
alone, so a value has the same pseudonym in every document, no table of values
is kept, and different values never share one.

Dates have a year of four digits, from 1900 to 2099, and are written year first,
day first, month first or with the month's name in English, French, Spanish or
German.  A day has the same pseudonym in all these forms.  Digits that can be
read both ways, such as 03/04/1985, are read day first, and their pseudonym can
be read both ways too.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = ("0123456789", "abcdef", "ABCDEF")
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: Month names in English, French, Spanish and German, in full and short.
MONTHS = [names.split() for names in (
    "January February March April May June July August September October November December",
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec",
    "Jan Feb Mar Apr May Jun Jul Aug Sept Oct Nov Dec",
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "janv févr mars avr mai juin juil août sept oct nov déc",
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    "ene feb mar abr may jun jul ago sep oct nov dic",
    "Jan Feb Mär Apr Mai Jun Jul Aug Sep Okt Nov Dez",
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
)]
_DATE_FIELD = re.compile(r"((?:19|20)\d\d|\d\d?|[^\W\d_]{3,})")


def permute(value: int, left_size: int, right_size: int, key: bytes, use: str) -> int:
    """A keyed bijection of 0 .. left_size * right_size - 1, by an unbalanced Feistel network."""
    left, right = divmod(value, right_size)
    for i in range(ROUNDS):
        half, size = (right, left_size) if i % 2 == 0 else (left, right_size)
        drawn = int.from_bytes(blake2b(f"{use}:{i}:{left_size}:{right_size}:{half}".encode(), key=key, digest_size=32).digest(), "big")
        if i % 2 == 0:
            left = (left + drawn) % size
        else:
            right = (right + drawn) % size
    return left * right_size + right


def permute_text(text: str, key: bytes, use: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Permute the characters of ``alphabets`` in a text, each within its alphabet; others stay.

    A result that equals the text is permuted again, so only a text whose format
    has a single member keeps its value.
    """
    places = [(i, next(a for a in alphabets if c in a)) for i, c in enumerate(text) if any(c in a for a in alphabets)]
    middle = len(places) // 2
    sizes = [1, 1]
    value = 0
    for n, (i, alphabet) in enumerate(places):
        sizes[n >= middle] *= len(alphabet)
        value = value * len(alphabet) + alphabet.index(text[i])
    out = list(text)
    new = permute(value, *sizes, key, use)
    if new == value:
        new = permute(new, *sizes, key, use + "'")
    for i, alphabet in reversed(places):
        new, at = divmod(new, len(alphabet))
        out[i] = alphabet[at]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a payment card number."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return str(-sum(x // 10 + x % 10 for x in doubled) % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + permute_text(digits[1:-1], key, "card" + digits[0])  # the issuer's kind stays
    new = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(new), found)


def _address(found: str, key: bytes) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    number = int.from_bytes(bytes(parts), "big")
    return ".".join(map(str, permute(number, 1 << 16, 1 << 16, key, "ip").to_bytes(4, "big")))


def _bank(found: str, key: bytes) -> str | None:
    packed = found.replace(" ", "")
    as_number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if as_number(packed[4:] + packed[:4]) % 97 != 1:
        return None
    body = permute_text(packed[4:], key, "iban" + packed[:2])
    new = iter(f"{packed[:2]}{98 - as_number(body + packed[:2] + '00') % 97:02d}{body}")
    return "".join(c if c == " " else next(new) for c in found)


def _social(found: str, key: bytes) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
        return None
    return permute_text(found, key, "ssn")


def _month_names(name: str, from_last: bool) -> list[str] | None:
    """The month names that ``name`` is one of; a name in the same case goes first."""
    lists = MONTHS[::-1] if from_last else MONTHS
    return next((names for case in (str, str.lower) for names in lists if case(name) in map(case, names)), None)


def _date(found: str, key: bytes) -> str | None:
    parts = _DATE_FIELD.split(found)
    fields = parts[1::2]
    if len(fields) != 3:
        return None
    names = None
    if fields[0].isdigit() and len(fields[0]) == 4:
        year, month, day = 0, 1, 2
    elif not fields[0].isdigit() or fields[1].isdigit() and int(fields[1]) > 12:
        month, day, year = 0, 1, 2
    else:
        day, month, year = 0, 1, 2
    if not fields[month].isdigit():
        names = _month_names(fields[month], parts[2 * day + 2].startswith("."))
        if names is None:
            return None
    number = [n.lower() for n in names].index(fields[month].lower()) + 1 if names else int(fields[month])
    try:
        old = datetime.date(int(fields[year]), number, int(fields[day]))
    except ValueError:
        return None
    at = old.toordinal() - _FIRST_DAY
    while True:  # walk the cycle back into the range of days, and to a day that can be a month's number if the old one can
        at = permute(at, 1 << 9, 1 << 8, key, "date")
        if at <= _LAST_DAY - _FIRST_DAY and ((new := datetime.date.fromordinal(_FIRST_DAY + at)).day > 12) == (old.day > 12):
            break
    short = fields[day][0] != "0" if names else min(len(fields[day]), len(fields[month])) == 1
    width = 1 if short else 2
    parts[2 * year + 1] = str(new.year)
    parts[2 * day + 1] = f"{new.day:0{width}d}"
    if names:
        name = names[new.month - 1]
        parts[2 * month + 1] = name.upper() if fields[month].isupper() else name.lower() if fields[month].islower() else name.capitalize()
        ending = {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10 if new.day // 10 != 1 else 0, "th")
        parts[2 * day + 2] = re.sub("^(?:st|nd|rd|th)", ending, parts[2 * day + 2])
        if new.day != 1:
            parts[2 * day + 2] = re.sub("^er", "", parts[2 * day + 2])
    else:
        parts[2 * month + 1] = f"{new.month:0{width}d}"
    return "".join(parts)


def _mail(found: str, key: bytes) -> str | None:
    name, _, host = found.partition("@")
    return f"{permute_text(name, key, 'mail' + host.lower())}@{host}"


def _phone(found: str, key: bytes) -> str | None:
    start = re.match(r"\+\d{1,3}(?=[ .(-])|\+|", found)[0]  # the country code stays
    return start + permute_text(found[len(start):], key, "phone" + start)


def _secret(found: str, key: bytes) -> str | None:
    start = re.match(r"AKIA|ASIA|.*[=:]\s*[\"']?|", found)[0]
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", found[len(start):])
    return start + permute_text(found[len(start):], key, "secret", _HEX if hexadecimal else _ALPHABETS)


#: Length of a bank account number (IBAN), and the countries that use it.
_BANK_LENGTHS = {
    15: "NO", 16: "BE", 18: "AX DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_BANK_NUMBER = "|".join(rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}" for length, countries in _BANK_LENGTHS.items())

#: Dates by their first field: the year, digits only before a time, the day, the day before a month's name, and that name.
_DATES = "|".join((
    r"(?:19|20)\d\d(?:-\d\d?-\d\d?|/\d\d?/\d\d?|\.\d\d\.\d\d)",
    r"(?:19|20)\d{6}(?=T\d{4})",
    r"\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)(?:19|20)\d\d",
    r"\d\d?(?:st|nd|rd|th|er)?(?:\. ?|[-/]| (?:of |de )?)[^\W\d_]{3,10}(?:[-/]|\.?,? (?:de )?)(?:19|20)\d\d",
    r"[^\W\d_]{3,10}\.? \d\d?(?:st|nd|rd|th)?,? (?:19|20)\d\d",
))

#: What is looked for, in order of precedence: kind, pattern, and the pseudonym (None if the value is not valid).
KINDS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("secret", r"(?:AKIA|ASIA)[0-9A-Z]{16}|(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*[\"']?)(?=[A-Za-z_/+-]*\d)[0-9A-Za-z_/+-]{8,}", _secret),
    ("email", r"(?<![\w.+%-])[A-Za-z0-9_.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    ("iban", rf"\b(?=[A-Z]{{2}}\d\d)(?:{_BANK_NUMBER})\b", _bank),
    ("date", rf"(?<![\w.-])(?:{_DATES})(?!(?!T\d\d)[\w-])", _date),
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", _address),
    ("ssn", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    ("card", r"(?<!\d)[3-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})(?!\d)", _card),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])", _phone),
)
_KINDS = [(kind, re.compile(pattern), pseudonym) for kind, pattern, pseudonym in KINDS]
_ANY = re.compile("|".join(pattern for _, pattern, _ in KINDS))
_DIGIT_OR_AT = re.compile(r"[0-9@]|[=:]\s*[\"']?[0-9A-Za-z_/+-]{8}")


def _values(text: str, key: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and pseudonym of every valid value.

    What looks like a value but is not valid may begin with or hold another one,
    so all kinds are tried where it starts, and the search goes on right behind
    that place.
    """
    at = 0
    while found := _ANY.search(text, at):
        at = found.start() + 1
        for kind, pattern, pseudonym in _KINDS:
            value = pattern.match(text, found.start())
            new = pseudonym(value[0], key) if value else None
            if new is not None:
                yield kind, value.start(), value.end(), new
                at = value.end()
                break


def pseudonymize_text(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """The text with pseudonyms, and for every one its kind, start and end in the new text."""
    spans: list[dict] = []
    if not text or not _DIGIT_OR_AT.search(text):
        return text, spans
    parts, at, size = [], 0, 0
    for kind, start, end, new in _values(text, key):
        parts += [text[at:start], new]
        size += start - at + len(new)
        spans.append({"kind": kind, "start": size - len(new), "end": size})
        at = end
    return "".join([*parts, text[at:]]), spans


def pseudonymize(text: Column, key: str) -> Column:
    """Replace personal data in whole texts: a struct of ``text`` and ``spans`` (kind, start, end).

    Null stays null, and a text without such data stays as it is.  ``key``
    decides the pseudonyms; keep it secret, and use it again to keep values
    linked between runs.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            done = [pseudonymize_text(t.as_py(), secret) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()), pa.array([s for _, s in done], spans_type)], ["text", "spans"])

    return replace(text)
