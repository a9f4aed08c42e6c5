"""Expressions for the count API's wire format: request bodies, responses and error messages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    try_variant_get,
    when,
)

# JSON paths to the count in a response.
_DIRECT_COUNT = "$.count"
_INSIGHT_COUNT = "$.insights[0].count"

# Patterns for a JSON-encoded count: an integer, either bare or quoted with optional whitespace and underscores,
# or a floating-point literal that may be a whole number.
_SPACE = r"(?: |\\[tnfr]|\\u000[bB])*+"
_INTEGER = rf'\A"?{_SPACE}([+-]?\d++(?:_\d++)*+){_SPACE}"?\z'
_FLOAT = r"\A-?\d+\.(?:0+|\d+E\d+)\z"

# Patterns for a URL query string and its access key parameter.
_QUERY_STRING = r"\?\S+"
_ACCESS_KEY = r"([?&]key=)([A-Za-z0-9_-]+)"


def request_body(place_id: Column, place_type: Column, min_rating: Column) -> Column:
    """Build the JSON body of a count request. A null or zero ``min_rating`` omits the rating filter."""
    region = struct(concat(lit("places/"), place_id).alias("place"))
    filters = struct(
        struct(region.alias("region")).alias("locationFilter"),
        struct(array(place_type).alias("includedTypes")).alias("typeFilter"),
        when(min_rating != 0, struct(min_rating.alias("minRating"))).alias(
            "ratingFilter"
        ),
    )
    body = struct(
        array(lit("INSIGHT_COUNT")).alias("insights"), filters.alias("filter")
    )
    return to_json(body, {"ignoreNullFields": "true"})


def response_shape(response: Column) -> Column:
    """Classify a parsed response by the location of its count: ``direct``, ``insights`` or ``none``."""
    return (
        when(try_variant_get(response, _DIRECT_COUNT, "variant").isNotNull(), "direct")
        .when(
            try_variant_get(response, _INSIGHT_COUNT, "variant").isNotNull(), "insights"
        )
        .otherwise("none")
    )


def extract_count(response: Column) -> Column:
    """Extract the count from a parsed response, or return null.

    A top-level ``count`` takes precedence even if null or invalid. The first insight is used only if it is absent.
    """
    candidates = (
        try_variant_get(response, path, "variant")
        for path in (_DIRECT_COUNT, _INSIGHT_COUNT)
    )
    return coerce_count(coalesce(*candidates))


def coerce_count(value: Column) -> Column:
    """Cast an integral JSON number or an integer string to a long, returning null for anything else."""
    json_text = to_json(value)
    integer_text = replace(regexp_extract(json_text, _INTEGER, 1), lit("_"))
    decimal_value = when(json_text.rlike(_FLOAT), json_text).try_cast("decimal(38,18)")
    return coalesce(
        integer_text.try_cast("long"),
        when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
    )


def strip_query_strings(text: Column) -> Column:
    """Remove the query string, including any access key, from every URL in ``text``."""
    return regexp_replace(text, _QUERY_STRING, "")


def access_keys(text: Column) -> Column:
    """Extract all access keys from ``text``, including duplicates."""
    return regexp_extract_all(text, lit(_ACCESS_KEY), 2)


def mask_access_keys(text: Column) -> Column:
    """Replace every access key with ``***``, leaving the rest of the text unchanged."""
    return regexp_replace(text, _ACCESS_KEY, "$1***")


def failure_cause(error: Column) -> Column:
    """Classify an error by its leading status code, else as ``timeout`` or ``other``. Return null for no error."""
    return (
        when(error.rlike(r"\A\d{3}"), substring(error, 1, 3))
        .when(error.rlike("(?i)timed out"), "timeout")
        .when(error.isNotNull(), "other")
    )
