"""Column expressions that turn raw catalogue text into typed values.

Every function maps Column -> Column and stays a built-in Spark expression, so
it runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow import presets

# A finite decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  `NaN`, `inf`, `1d` and `1,234` do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+$"
# A time of day: hours and minutes, then optional seconds with a fraction and an optional zone.
TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?: ?(?:Z|UTC|[+-]\d{2}:?\d{2}))?"
# A calendar date written year first, with an optional time after `T` or a space.
DATE_PATTERN = rf"^(\d{{4}})(?:-(\d{{1,2}})(?:-(\d{{1,2}}))?)?(?:[T ]{TIME_PATTERN})?$"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def finite(c) -> Column:
    """NULL for NaN and infinities; NaN compares above every double in Spark."""
    c = _col(c)
    return F.when(F.abs(c) <= F.lit(_MAX_DOUBLE), c)


def to_number(c) -> Column:
    """Trimmed text of a finite decimal as a double; anything else is NULL."""
    s = strip(_col(c).cast("string"))
    return finite(F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double")))


def to_boolean(c) -> Column:
    """True only for `true` in any letter case; padded text, junk and NULL are false."""
    return F.coalesce(F.lower(_col(c).cast("string")) == F.lit("true"), F.lit(False))


def parse_money(c) -> Column:
    """Amounts with `$` and thousands separators: `$1,234.5` -> 1234.5.

    `None`, `nan` and `NaN` are missing.  Every `$` and `,` is removed and the
    ends are trimmed; inner spaces stay, so `1 234` is NULL.
    """
    c = _col(c).cast("string")
    return F.when(~c.isin(*presets.MONEY_NULL_TEXT), to_number(F.regexp_replace(c, r"[$,]", "")))


def parse_date(c) -> Column:
    """A date read as `yyyy[-m[-d]]` (missing parts 1), optionally followed by a
    time after `T` or a space.  Impossible days and other formats are NULL."""
    s = strip(_col(c).cast("string"))
    ok = s.rlike(DATE_PATTERN)
    y = F.regexp_extract(s, DATE_PATTERN, 1)
    m = F.regexp_extract(s, DATE_PATTERN, 2)
    d = F.regexp_extract(s, DATE_PATTERN, 3)
    text = F.concat_ws(
        "-", y,
        F.when(m == "", F.lit("1")).otherwise(m),
        F.when(d == "", F.lit("1")).otherwise(d),
    )
    return F.when(ok, text.try_cast("date"))


def date_parts(c, prefix: str = "release_") -> list[Column]:
    """Year, month, quarter and weekday (Monday 0 to Sunday 6) of a parsed date."""
    d = parse_date(c)
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.quarter(d).alias(f"{prefix}quarter"),
        F.weekday(d).alias(f"{prefix}dayofweek"),
    ]


def year_prefix(c) -> Column:
    """The integer before the first `-` (the whole text if none), without
    validating the date; sign and surrounding white space allowed."""
    head = strip(F.substring_index(_col(c).cast("string"), "-", 1))
    return F.when(head.rlike(INTEGER_PATTERN), head.try_cast("int"))


# One element of a list's text with the comma behind it.  A comma inside a quoted element doesn't end it.
LIST_ELEMENT = r"""(\s*(?:'[^']*'|"[^"]*")\s*|[^,]*),"""
# Elements kept as integers: plain or quoted integers, and the two booleans.
INTEGER_ELEMENT = r"""^([+-]?\d+|'[+-]?\d+'|"[+-]?\d+"|True|False)$"""


def parse_int_list(c) -> Column:
    """Parse list text such as `[28, 12]` into `array<bigint>`.

    The trimmed text must be a bracketed, comma-separated list without blank
    elements (a trailing comma is allowed), else the result is empty.
    Integers, quoted integers and `True`/`False` (as 1/0) are kept in order;
    all other elements are skipped.
    """
    s = strip(_col(c).cast("string"))
    inner = F.regexp_replace(F.regexp_extract(s, r"(?s)^\[(.*)\]$", 1), r",\s*$", "")
    elements = F.transform(F.regexp_extract_all(F.concat(inner, F.lit(",")), F.lit(LIST_ELEMENT), F.lit(1)), strip)
    values = F.transform(
        F.filter(elements, lambda e: e.rlike(INTEGER_ELEMENT)),
        lambda e: F.when(e == "True", F.lit(1).cast("bigint"))
        .when(e == "False", F.lit(0).cast("bigint"))
        .otherwise(F.regexp_replace(e, "['\"]", "").try_cast("bigint")),
    )
    values = F.filter(values, lambda v: v.isNotNull())
    return F.when(~F.array_contains(elements, ""), values).otherwise(F.array().cast("array<bigint>"))


def normalize_category(c) -> Column:
    """Strip all outer white space and lower-case; `nan`, `none` and empty are NULL."""
    s = F.lower(strip(_col(c).cast("string")))
    return F.when(~s.isin(*presets.CATEGORY_PLACEHOLDERS), s)


def default_category(c, default: str = "unknown", empty_too: bool = False) -> Column:
    """Fill a missing category; optionally treat the empty string as missing."""
    c = _col(c)
    if empty_too:
        c = F.nullif(c, F.lit(""))
    return F.coalesce(c, F.lit(default))


def profit(revenue, budget) -> Column:
    """Revenue minus budget; NULL if either is NULL."""
    return _col(revenue) - _col(budget)


def roi(revenue, budget) -> Column:
    """Profit over budget when the budget is above 0, else NULL."""
    b = _col(budget)
    return F.when(b > 0, (_col(revenue) - b) / b)


def clamp_positive(c, cap: float) -> Column:
    """NULL when NULL or <= 0 (zero included), the cap when above it, else itself."""
    c = _col(c)
    return F.when(c > 0, F.least(c, F.lit(float(cap))))


def log1p(c) -> Column:
    """ln(1 + x); NULL stays NULL."""
    return F.log1p(_col(c))


def is_null_token(c, tokens=presets.NULL_TOKENS) -> Column:
    """True when a value is NULL or its text is exactly one of the null tokens."""
    s = _col(c).cast("string")
    return s.isNull() | s.isin(*tokens)


def null_tokens_to_null(c, tokens=presets.NULL_TOKENS) -> Column:
    """The value, or NULL when it is a null token."""
    c = _col(c)
    return F.when(~is_null_token(c, tokens), c)
