"""DuckDB SQL fragments that restate the parsing rules, used to write the
reference SQL that tests compare the Spark jobs against.

Each function returns SQL text for one expression over a column expression.
"""

from __future__ import annotations

from tabflow import presets

DECIMAL_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
TIME_RE = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?( ?(Z|UTC|[+-]\d{2}:?\d{2}))?"
DATE_RE = rf"^(\d{{4}})(?:-(\d{{1,2}})(?:-(\d{{1,2}}))?)?([T ]{TIME_RE})?$"


def strip(x: str) -> str:
    return rf"regexp_replace(CAST({x} AS VARCHAR), '^\s+|\s+$', '', 'g')"


def number(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def boolean(x: str) -> str:
    return f"coalesce(lower(CAST({x} AS VARCHAR)) = 'true', false)"


def money(x: str) -> str:
    inner = number(f"replace(replace(CAST({x} AS VARCHAR), '$', ''), ',', '')")
    return f"(CASE WHEN CAST({x} AS VARCHAR) NOT IN ('None', 'nan', 'NaN') THEN {inner} END)"


def date(x: str) -> str:
    s = strip(x)
    y = f"regexp_extract({s}, '{DATE_RE}', 1)"
    m = f"regexp_extract({s}, '{DATE_RE}', 2)"
    d = f"regexp_extract({s}, '{DATE_RE}', 3)"
    text = (f"{y} || '-' || lpad(CASE WHEN {m} = '' THEN '1' ELSE {m} END, 2, '0') || '-' || "
            f"lpad(CASE WHEN {d} = '' THEN '1' ELSE {d} END, 2, '0')")
    return f"(CASE WHEN regexp_matches({s}, '{DATE_RE}') THEN TRY_CAST({text} AS DATE) END)"


def year_prefix(x: str) -> str:
    head = strip(f"split_part(CAST({x} AS VARCHAR), '-', 1)")
    return rf"(CASE WHEN regexp_full_match({head}, '[+-]?\d+') THEN TRY_CAST({head} AS INTEGER) END)"


_ELEMENT = r"""(\s*(?:'[^']*'|"[^"]*")\s*|[^,]*),"""
_INTEGER = r"""([+-]?\d+|'[+-]?\d+'|"[+-]?\d+"|True|False)"""


def int_list(x: str) -> str:
    s = strip(x)
    inner = rf"regexp_replace(regexp_extract({s}, '(?s)^\[(.*)\]$', 1), ',\s*$', '')"
    element, integer = _ELEMENT.replace("'", "''"), _INTEGER.replace("'", "''")
    elems = f"list_transform(regexp_extract_all({inner} || ',', '{element}', 1), lambda e: {strip('e')})"
    kept = f"list_filter({elems}, lambda e: regexp_full_match(e, '{integer}'))"
    values = (f"list_filter(list_transform({kept}, lambda e: CASE e WHEN 'True' THEN 1::BIGINT WHEN 'False' "
              f"THEN 0::BIGINT ELSE TRY_CAST(regexp_replace(e, '[''\"]', '', 'g') AS BIGINT) END), lambda v: v IS NOT NULL)")
    return f"(CASE WHEN NOT list_contains({elems}, '') THEN {values} ELSE []::BIGINT[] END)"


def category(x: str) -> str:
    s = f"lower({strip(x)})"
    return f"(CASE WHEN {s} NOT IN ('nan', 'none', '') THEN {s} END)"


def null_token(x: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in presets.NULL_TOKENS)
    return f"({x} IS NULL OR CAST({x} AS VARCHAR) IN ({tokens}))"


def _json_value(v: str, name: str) -> str:
    """JSON text of the last `name` key of an object message, else NULL."""
    j = f"(CASE WHEN json_valid({v}) AND json_type({v}) = 'OBJECT' THEN {v} END)"
    keys = f"json_keys({j})"
    idx = f"(len({keys}) - list_position(list_reverse({keys}), '{name}') + 1)"
    return f"(json_extract({j}, '$.*')[{idx}])"


def json_id(v: str) -> str:
    """The string id of a JSON object message, else NULL."""
    return json_field(v, "id", "string")


def json_field(v: str, name: str, type_name: str) -> str:
    x = _json_value(v, name)
    kind = f"json_type({x})"
    if type_name == "string":
        return f"(CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string({x}, '$') END)"
    if type_name == "int":
        return f"(CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({x} AS INTEGER) END)"
    return f"(CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({x} AS DOUBLE) END)"


def clamp(x: str, cap: float) -> str:
    return f"(CASE WHEN {x} > 0 THEN least({x}, {float(cap)!r}) END)"
