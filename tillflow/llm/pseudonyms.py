"""Pseudonyms for personal data that keep its format and its links.

Numbers, dates and addresses of persons are found by pattern, validated, and
replaced by another valid value of the same format.  The replacement is a keyed
permutation (a Feistel network) of all values of the format: equal values get
equal pseudonyms in every document, different values different ones, and who
holds the key can turn them back.  A value that is not valid, such as a card
number with a wrong check digit or the 31st of February, is not personal data
and stays.

Formats: payment cards (check digit), IBANs (check digits), phone numbers,
social security numbers, IPv4 addresses, dates from 1900 to 2099 in ISO,
day-first or month-first order, the name part of mail addresses, and passwords,
tokens and access keys.

Other numbers or words may stand next to a card number or an IBAN, such as a
security code or a bank's name.  A card is then told by the groups it is printed
in, and an IBAN by its country's length.

Defined cases: a date that fits both orders is read day-first; if a pseudonym
would be read in another way next to the numbers around it, the line's values
are permuted again, so that the text can be turned back; a null text stays null
and an empty one empty; texts are read whole; rows may repeat; other columns
pass through.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import itertools
import re
import secrets
import string
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: The session setting that holds the secret key.
KEY_SETTING = "tillflow.pseudonyms.key"
#: Used in local mode if that setting is absent, so that trials can be repeated; it protects nothing.
TRIAL_KEY = "no secret"

RESULT = "text string, replaced int"

#: Every format has one of these characters, and none goes over a line's end.
_SIGNALS = re.compile("[0-9@=]|AKIA|ASIA")

#: A card number in the groups it is printed in; other numbers may follow.
_PRINTED_CARD = re.compile(r"(?<![\w-])(?=([2-6](?:[0-9]{3}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
                           r"|[0-9]{3}([ -])[0-9]{6}\3[0-9]{4,5}|[0-9]{12,18}))(?!\w))", re.ASCII)
_GROUP = re.compile("[0-9A-Z]+")
#: Letters and digits of an IBAN, by country.
_IBAN_LENGTHS = {country: int(length) for length, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE "
    "31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}

_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2099, 12, 31).toordinal() - _FIRST_DAY + 1


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The value's place in a keyed permutation of ``range(size)``; ``back`` inverts it.

    A balanced Feistel network permutes the next larger even number of bits; it
    is applied again until the result falls inside the range.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = half // 8 + 1
    rounds = [hashlib.blake2b(f"{kind} {size} {i}".encode(), key=key, digest_size=min(64, width + 4))
              for i in range(ROUNDS)]

    def mix(i: int, part: int) -> int:
        state = rounds[i].copy()
        state.update(part.to_bytes(width, "big"))
        return int.from_bytes(state.digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        if back:
            for i in reversed(range(ROUNDS)):
                left, right = right ^ mix(i, left), left
        else:
            for i in range(ROUNDS):
                left, right = right, left ^ mix(i, right)
        value = left << half | right
        if value < size:
            return value


class Pseudonyms:
    """Replaces personal data in texts, or restores it (``back``)."""

    def __init__(self, key: str, back: bool = False) -> None:
        self._key = hashlib.sha256(key.encode("utf-8")).digest()
        self._back = back
        self._kinds: list[tuple[str, Callable[[str], str | None]]] = [
            (r"(?P<mail>(?<![\w.+%-])[\w.+%-]+(?=@[\w-]+(?:\.[\w-]+)+))", self._signs("mail")),
            (r"(?P<access>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)", lambda v: v[:4] + self._signs("access")(v[4:])),
            (r"(?P<secret>(?i:(?<=password=)|(?<=token=)|(?<=token = \")|(?<=password = \")|(?<=token=\"))[^\s\"]{8,})",
             self._signs("secret")),
            (r"(?P<iban>\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b)", self._iban),
            (r"(?P<ip>(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?\w))", self._address),
            (r"(?P<date>(?<![\w/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})(?![\w/-]))",
             self._date),
            (r"(?P<social>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))", self._social),
            (r"(?P<phone>(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?!\w)"
             r"|(?<!\w)\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)"
             r"|(?<![\w.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![\w-]))", self._phone),
            (r"(?P<card>(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-]))", self._card),
        ]
        self._pattern = re.compile("|".join(p for p, _ in self._kinds), re.ASCII)
        self._by_name = {re.match(r"\(\?P<(\w+)>", p)[1]: f for p, f in self._kinds}
        self._cached = functools.lru_cache(maxsize=100_000)(lambda kind, value: self._by_name[kind](value))

    def _permute(self, value: int, size: int, kind: str) -> int:
        return permute(value, size, self._key, kind, self._back)

    def _digits(self, digits: str, kind: str) -> str:
        return str(self._permute(int(digits), 10 ** len(digits), kind)).zfill(len(digits)) if digits else ""

    def _signs(self, kind: str) -> Callable[[str], str]:
        """Digits stay digits, and small and capital letters stay such; other characters stay."""

        def replaced(value: str) -> str:
            hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]{8,}", value)
            sets = [next((s for s in (("0123456789abcdef",) if hexadecimal else
                                      (string.digits, string.ascii_lowercase, string.ascii_uppercase)) if c in s), c)
                    for c in value]
            number, size = 0, 1
            for c, s in zip(value, sets):
                number, size = number * len(s) + s.index(c), size * len(s)
            number = self._permute(number, size, kind) if size > 1 else 0
            result = []
            for s in reversed(sets):
                number, place = divmod(number, len(s))
                result.append(s[place])
            return "".join(reversed(result))

        return replaced

    @staticmethod
    def _shaped(value: str, signs: str) -> str:
        """The value with its letters and digits replaced in order."""
        rest = iter(signs)
        return "".join(next(rest) if c.isalnum() else c for c in value)

    @staticmethod
    def _check_digit(digits: str) -> int:
        doubled = [int(d) * (1 + (i % 2 == 0)) for i, d in enumerate(reversed(digits))]
        return -sum(d // 10 + d % 10 for d in doubled) % 10

    def _card(self, value: str) -> str | None:
        digits = re.sub("[^0-9]", "", value)
        if self._check_digit(digits[:-1]) != int(digits[-1]) or not digits.strip("0"):
            return None
        new = digits[0] + self._digits(digits[1:-1], "card " + digits[0])
        return self._shaped(value, new + str(self._check_digit(new)))

    @staticmethod
    def _iban_rest(country: str, account: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

    def _iban(self, value: str) -> str | None:
        signs = value.replace(" ", "")
        if not 15 <= len(signs) <= 34 or self._iban_rest(signs[:2], signs[4:], signs[2:4]) != 1:
            return None
        account = self._signs("iban " + signs[:2])(signs[4:])
        return self._shaped(value, f"{signs[:2]}{98 - self._iban_rest(signs[:2], account, '00'):02d}{account}")

    def _address(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in value.split(".")):
            return None
        number = self._permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip")
        return ".".join(map(str, number.to_bytes(4, "big")))

    def _date(self, value: str) -> str | None:
        """Days up to the 12th and later ones stay such: that tells the order of day and month."""
        forms = ["%Y-%m-%d"] if value[4] == "-" else [f"%{a}{value[2]}%{b}{value[5]}%Y" for a, b in ("dm", "md")]
        for form in forms:
            try:
                old = dt.datetime.strptime(value, form).date()
            except ValueError:
                continue
            day = old.toordinal() - _FIRST_DAY
            if not 0 <= day < _DAYS:
                return None
            while True:
                day = self._permute(day, _DAYS, "date")
                new = dt.date.fromordinal(day + _FIRST_DAY)
                if (new.day > 12) == (old.day > 12):
                    return new.strftime(form)
        return None

    def _social(self, value: str) -> str | None:
        """Area, group and serial number; some areas and all zeros are never given out."""
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        areas = area - 1 - (area > 666)
        number = self._permute((areas * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "social")
        rest, serial = divmod(number, 9999)
        area, group = divmod(rest, 99)
        return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"

    def _phone(self, value: str) -> str | None:
        """The country's code stays; the other digits change."""
        country = re.match(r"\+[0-9]{1,3}(?=[^0-9])|\+[0-9]|", value)[0]
        rest = value[len(country):]
        digits = re.sub("[^0-9]", "", rest)
        if not 7 <= len(digits) <= 14:
            return None
        return country + self._shaped(rest, self._digits(digits, "phone " + country))

    def _valid(self, kind: str, value: str) -> bool:
        return self._cached(kind, value) is not None

    def _ends(self, kind: str, line: str, start: int, end: int, whole: bool) -> Iterator[int]:
        """Where a value that starts there may end, the likeliest first; ``whole``: also at the match's own end."""
        if kind == "iban":
            signs = [i for i in range(start, end) if line[i] != " "]
            length = _IBAN_LENGTHS.get(line[start:start + 2], len(signs))
            if length < len(signs) and not line[signs[length - 1] + 1].isalnum():
                yield signs[length - 1] + 1
        if kind == "card":
            printed = itertools.takewhile(lambda m: m.start() < end, _PRINTED_CARD.finditer(line, start))
            first = next((m for m in printed if self._valid(kind, m[1])), None)
            if first:
                if first.start() == start:
                    yield first.end(1)
                return
        if whole:
            yield end

    def _read(self, line: str) -> tuple[list[str], list[tuple[str, str]]]:
        """The texts between a line's personal data, and the data as kind and value."""
        texts, found, done, at, tried = [], [], 0, 0, 0
        while match := self._pattern.search(line, at):
            kind, (start, end) = match.lastgroup, match.span()
            ends = self._ends(kind, line, start, end, kind != "card" or start >= tried)
            stop = next((e for e in ends if self._valid(kind, line[start:e])), None)
            if stop is not None:
                texts.append(line[done:start])
                found.append((kind, line[start:stop]))
                done = at = stop
            elif kind in ("card", "iban"):
                # Other data may begin at a later group.
                at = _GROUP.match(line, start).end()
                tried = max(tried, end) if kind == "card" else tried
            else:
                at = end
        return [*texts, line[done:]], found

    def _replace_line(self, line: str) -> tuple[str, int]:
        texts, found = self._read(line)
        new = found
        while found:
            new = [(kind, self._cached(kind, value)) for kind, value in new]
            line = "".join(text + value for text, (_, value) in zip(texts, new)) + texts[-1]
            if self._read(line) == (texts, new):
                break
        return line, len(found)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and their number."""
        if not _SIGNALS.search(text):
            return text, 0
        lines = [self._replace_line(line) if _SIGNALS.search(line) else (line, 0) for line in text.split("\n")]
        return "\n".join(line for line, _ in lines), sum(count for _, count in lines)


@functools.lru_cache(maxsize=4)
def _pseudonyms(key: str, back: bool) -> Pseudonyms:
    return Pseudonyms(key, back)


def session_key(spark: SparkSession) -> str:
    """The secret key of the session's settings.

    On a cluster, a session without one gets a random key, kept in its settings: all its jobs
    give equal pseudonyms, and who reads the key from there can turn them back.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key and spark.sparkContext.master.startswith("local"):
        return TRIAL_KEY
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymised(text: Column, key: str, back: bool = False) -> Column:
    """Struct of the text with pseudonyms (``text``) and their number (``replaced``)."""

    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        replace = _pseudonyms(key, back).replace
        return pd.DataFrame([(None, 0) if t is None else replace(t) for t in texts],
                            columns=["text", "replaced"], index=texts.index)

    return of(text)
