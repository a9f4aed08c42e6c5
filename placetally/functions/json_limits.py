"""Sanitize the rare JSON values that Spark rejects or parses inexactly, so the rest of the document stays readable.

A single oversized number, oversized key or deeply nested value makes the parser reject the whole document. Numbers
with an exponent are parsed as doubles and can lose precision.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, octet_length, when

_MIN_PARSER_LIMIT = 1000
_MAX_DEPTH = 100
_MAX_KEY_LENGTH = 50_000

# A token is a string (with its colon if it is a key), a bracket, a run of numeric characters, or any other text.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.?)*+"?(?:[ \t\r\n]*+:)?|[\[\]{}]|[-+.\deE]++|[^"\[\]{}\-+.\deE]++'
_NUMBER = r"\A(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([-+]?\d++))?\z"
# Replaces an invalid count that could be mistaken for a valid one at double precision.
_INVALID_COUNT_SENTINEL = "1e99"


def may_be_inexact(col_name: str) -> Column:
    """Check whether a JSON string seems to have a numeric field with an exponent or too many digits for a decimal."""
    return col(col_name).rlike(r":\s*+-?\d(?:[\d.]{30}|[\d.]*+[eE])")


def enforce_parser_limits(col_name: str) -> Column:
    """Rewrite a JSON string column with whole numbers as plain integers and placeholders for values over a limit.

    Values nested more than 100 levels deep become empty arrays regardless of content, and keys over 50,000 characters
    become their SHA-256 hash. Otherwise, malformed JSON stays malformed. Returns null if a string cannot need a rewrite.
    """
    tokens_sql = f"transform(regexp_extract_all({col_name}, r'{_TOKEN}', 0), token -> {_rewrite_token_sql()})"
    rewritten = expr(_let("tokens", tokens_sql, _truncate_nesting_sql()))
    return when(
        (octet_length(col_name) > _MIN_PARSER_LIMIT) | may_be_inexact(col_name),
        rewritten,
    )


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _rewrite_token_sql() -> str:
    sign, int_part, fraction, exponent = (
        f"regexp_extract(token, r'{_NUMBER}', {group})" for group in range(1, 5)
    )
    digits = f"trim(LEADING '0' FROM {int_part} || {fraction})"
    power = f"coalesce(try_cast({exponent} AS double), 0)"
    int_digit_count = f"length({digits}) - length({fraction}) + {power}"
    return f"""
        CASE WHEN length(token) <= 30 AND NOT contains(token, 'e') AND NOT contains(token, 'E') THEN token
             WHEN length(token) > {_MAX_KEY_LENGTH} AND startswith(token, '"') AND endswith(token, ':')
                 THEN '"' || sha2(token, 256) || '":'
             WHEN token NOT RLIKE r'{_NUMBER}' THEN token
             WHEN {digits} = '' THEN '0'
             WHEN {int_digit_count} >= length(trim(TRAILING '0' FROM {digits})) AND {int_digit_count} <= 19
                 THEN {sign} || rpad({digits}, int({int_digit_count}), '0')
             WHEN length(token) <= 15 AND abs({power}) < 99 THEN token
             ELSE '{_INVALID_COUNT_SENTINEL}' END
    """


def _truncate_nesting_sql() -> str:
    """Build SQL that concatenates the tokens, replacing each span nested beyond the depth limit with ``[]``."""
    depth = "(walk.depth + CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END)"
    crosses_limit = f"{depth} + walk.depth = {2 * _MAX_DEPTH + 1}"
    boundaries = f"""
        aggregate(tokens, struct(0 AS place, 0 AS depth, CAST(array(0) AS array<int>) AS cuts), (walk, token) -> struct(
            walk.place + 1 AS place, {depth} AS depth,
            if({crosses_limit}, array_append(walk.cuts, walk.place + 1), walk.cuts) AS cuts
        )).cuts
    """
    segment = "array_join(slice(tokens, cuts[n] + 1, cuts[n + 1] - cuts[n] - 1), '')"
    joined = (
        f"array_join(transform(sequence(0, size(cuts) - 2, 2), n -> {segment}), '[]')"
    )
    return _let("cuts", f"array_append({boundaries}, size(tokens) + 1)", joined)
