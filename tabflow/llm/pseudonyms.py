"""Pseudonyms for personal numbers, dates, addresses and tokens that keep their format.

A value is checked (a card number's check digit, a calendar date, an address's
octets), numbered within all values of its format, and moved to another number
by a keyed Feistel network.  That is a permutation, so equal values get equal
pseudonyms in every document, different ones stay different, and the holder of
the key can turn them back.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import free_name

ROUNDS = 8
#: Letters that are moved as one number; longer names are moved part by part.
BLOCK = 64
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)

#: Stretches that may hold a number; only they are searched closely.
_NUMERIC = re.compile(r"[+(\d][\d ().+/-]{6,}")
_KINDS = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<address>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<date>\d{4}(?P<_a>[-/.])\d{1,2}(?P=_a)\d{1,2}|\d{1,2}(?P<_b>[-/.])\d{1,2}(?P=_b)\d{4})"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})"
    r"|(?P<social>\d{3}-\d{2}-\d{4})"
    r"|(?P<card>\d{4}(?P<_gap>[ -])\d{4}(?P=_gap)\d{4}(?P=_gap)\d{4}|\d{13,19})"
    r")(?!\w|\.\d)")
_TOKEN = re.compile(r"(?<![0-9A-Za-z])(?P<token>[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])")
_EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]++)@(?=[\w-]+\.[\w.-]*\w)")


class Feistel:
    """A keyed permutation of the numbers below any size."""

    def __init__(self, key: bytes, *, back: bool = False) -> None:
        self.key, self.rounds = key, range(ROUNDS)[::-1] if back else range(ROUNDS)
        self.back = back

    def __call__(self, value: int, size: int, kind: str) -> int:
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask, n_bytes = (1 << half) - 1, (half + 7) // 8

        def mixed(part: int, k: int) -> int:
            state = f"{kind}:{size}:{k}:{part}".encode()
            return int.from_bytes(blake2b(state, key=self.key, digest_size=min(64, n_bytes)).digest(), "big") & mask

        while True:  # numbers from `size` on are moved on until one is below it
            left, right = value >> half, value & mask
            for k in self.rounds:
                left, right = (right ^ mixed(left, k), left) if self.back else (right, left ^ mixed(right, k))
            value = left << half | right
            if value < size:
                return value


def _refill(pattern: str, digits: str) -> str:
    """`pattern` with its digits replaced in order, so separators stay."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


def _check_digit(payload: str) -> int:
    """The last digit that makes a card number valid."""
    doubled = (int(c) * (2 if k % 2 == 0 else 1) for k, c in enumerate(reversed(payload)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _card(value: str, move: Feistel) -> str | None:
    digits = re.sub(r"\D", "", value)
    if _check_digit(digits[:-1]) != int(digits[-1]):
        return None
    payload = f"{move(int(digits[:-1]), 10 ** (len(digits) - 1), f'card{len(digits)}'):0{len(digits) - 1}d}"
    return _refill(value, f"{payload}{_check_digit(payload)}")


def _address(value: str, move: Feistel) -> str | None:
    octets = [int(x) for x in value.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(octets), "big"), 1 << 32, "address").to_bytes(4, "big")))


def _date(value: str, move: Feistel) -> str | None:
    """Dates read as year first, or as day or month first, whichever the numbers allow; month first if both."""
    parts = re.split(r"\D", value)
    order = "ymd" if len(parts[0]) == 4 else "dmy" if int(parts[0]) > 12 else "mdy"
    at = dict(zip(order, map(int, parts)))
    try:
        old = dt.date(at["y"], at["m"], at["d"])
    except ValueError:
        return None
    new, first = old, FIRST_DAY.toordinal()
    if not FIRST_DAY <= old <= LAST_DAY:
        return None
    while True:  # a day up to 12 becomes another such day, so the order of the parts reads the same
        new = dt.date.fromordinal(first + move(new.toordinal() - first, LAST_DAY.toordinal() - first + 1, "date"))
        if (new.day > 12) == (old.day > 12):
            break
    numbers = {"y": new.year, "m": new.month, "d": new.day}
    return re.search(r"\D", value)[0].join(f"{numbers[c]:0{len(part)}d}" for c, part in zip(order, parts))


def _digits(value: str, move: Feistel, kind: str) -> str:
    """All digits but a country code behind a plus sign."""
    code = re.match(r"\+(\d{1,3})(?!\d)", value)
    digits = re.sub(r"\D", "", value)
    kept, free = (code[1], digits[len(code[1]):]) if code else ("", digits)
    return _refill(value, f"{kept}{move(int(free), 10 ** len(free), f'{kind}{kept}/{len(free)}'):0{len(free)}d}")


def _letters(value: str, move: Feistel, kind: str) -> str:
    """ASCII letters within their case, and digits; other characters stay.

    Each block of a long value is moved in a way that depends on all letters before it.
    """
    out, before = [], b""
    for at in range(0, len(value), BLOCK):
        old = value[at:at + BLOCK]
        new = _moved_letters(old, move, kind + before.hex())
        before = blake2b(before + (new if move.back else old).encode("utf-8", "surrogatepass"), digest_size=16).digest()
        out.append(new)
    return "".join(out)


def _moved_letters(value: str, move: Feistel, kind: str) -> str:
    bases = [("a", 26) if "a" <= c <= "z" else ("A", 26) if "A" <= c <= "Z" else ("0", 10) if "0" <= c <= "9" else (c, 1)
             for c in value]
    number, size = 0, 1
    for c, (low, n) in zip(value, bases):
        number, size = number * n + ord(c) - ord(low), size * n
    number, out = move(number, size, kind), []
    for low, n in reversed(bases):
        number, place = divmod(number, n)
        out.append(chr(ord(low) + place))
    return "".join(reversed(out))


def _token(value: str, move: Feistel) -> str:
    new = f"{move(int(value, 16), 16 ** len(value), f'token{len(value)}'):0{len(value)}x}"
    return new.upper() if value.isupper() else new


#: By kind of value: its pseudonym, or None if the value isn't valid and stays.
CHANGES: dict[str, Callable[[str, Feistel], str | None]] = {
    "address": _address, "date": _date, "card": _card,
    "phone": lambda value, move: _digits(value, move, "phone"),
    "social": lambda value, move: _digits(value, move, "social"),
    "token": _token,
    "email": lambda value, move: _letters(value, move, "email"),
}


def replace_values(text: str, move: Feistel) -> tuple[str, int]:
    """`text` with pseudonyms for all valid values, and their number."""
    count = 0

    def change(match: re.Match) -> str:
        nonlocal count
        kind = next(k for k, found in match.groupdict().items() if k in CHANGES and found is not None)
        new = CHANGES[kind](match[kind], move)
        count += new is not None
        return match[0] if new is None else new + match[0][len(match[kind]):]

    text = _TOKEN.sub(change, text)
    text = _NUMERIC.sub(lambda stretch: _KINDS.sub(change, stretch[0]), text)
    return (_EMAIL.sub(change, text) if "@" in text else text), count


def pseudonymize(docs: DataFrame, key: bytes, *, text: str = "text", n_values: str | None = None, back: bool = False) -> DataFrame:
    """`docs` with pseudonyms in `text`; all rows and other columns stay.

    `n_values` names a new column for the number of values replaced.  `back`
    turns pseudonyms made with the same key into the values again.  NULL stays
    NULL, and numbers that aren't valid values stay as they are.
    """
    def replaced(texts: pd.Series) -> pd.DataFrame:
        move = Feistel(key, back=back)
        rows = [(None, 0) if value is None else replace_values(value, move) for value in texts]
        return pd.DataFrame(rows, columns=["text", "n"])

    out, = free_name(docs, "replaced")
    done = docs.withColumn(out, F.pandas_udf(replaced, "text string, n int")(text)).withColumn(text, F.col(out)["text"])
    return done.withColumn(n_values, F.col(out)["n"]).drop(out) if n_values else done.drop(out)
