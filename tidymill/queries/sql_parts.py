"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from tidymill.functions import MISSING_WORDS

_ASCII_SPACE = r"[ \t\n\v\f\r]*"
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def null_if_missing(expr: str) -> str:
    null_markers = ", ".join(f"'{marker}'" for marker in MISSING_WORDS)
    return f"CASE WHEN {expr} NOT IN ({null_markers}) THEN {expr} END"


def null_if_non_finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def null_if_nan(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def number(expr: str) -> str:
    pattern = rf"^{_ASCII_SPACE}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_ASCII_SPACE}$"
    return null_if_non_finite(
        f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"
    )


def parse_integer(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{_ASCII_SPACE}([+-]?[0-9]+){_ASCII_SPACE}$', 1) AS BIGINT)"


def truncate_to_integer(expr: str) -> str:
    return f"TRY_CAST(trunc({expr}) AS BIGINT)"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_UNICODE_SPACE}|{_UNICODE_SPACE}$', '', 'g')"


def parse_timestamp(expr: str, fmt: str = "%Y-%m-%d") -> str:
    """Build SQL that parses a timestamp strictly, accepting only strings that round-trip through `fmt`."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    return f"CASE WHEN year({parsed}) BETWEEN 1678 AND 2261 AND strftime({parsed}, '{fmt}') = {expr} THEN {parsed} END"


def numeric_stats(expr: str) -> str:
    expr = f"CAST({expr} AS DOUBLE)"
    return f"""
        count({expr}) AS non_null, avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min_value,
        quantile_cont({expr}, 0.25) AS q25, quantile_cont({expr}, 0.5) AS q50, quantile_cont({expr}, 0.75) AS q75,
        max({expr}) AS max_value"""


def text_stats(table: str, column: str) -> str:
    mode_clauses = f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    return f"""
        count({column}) AS non_null, count(DISTINCT {column}) AS n_unique,
        (SELECT {column} {mode_clauses}) AS top_value, (SELECT count(*) {mode_clauses}) AS top_freq"""


def trailing_mean(expr: str, window_size: int, window_spec: str) -> str:
    over_clause = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) {over_clause} = {window_size} THEN avg({expr}) {over_clause} END"


def union_all_by_name(statements: list[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)
