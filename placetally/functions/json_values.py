"""Parse and inspect JSON with an unknown schema using VARIANT columns.

Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as the first
element of an array and accepted only if the next element is an end sentinel. The few inputs that the
parser rejects or would read inexactly are rewritten to fit its limits and parsed again.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from placetally.functions import prevent_inlining
from placetally.functions.json_limits import may_be_inexact, enforce_parser_limits
from placetally.session import allow_duplicate_json_keys

_END_SENTINEL = "placetally:end-of-text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _parse_with_sentinel(
    rows: DataFrame, parse: Callable[[Column], Column], text: Column, sentinel: str
) -> DataFrame:
    """Add a ``_pair`` column holding the parsed array ``[text, sentinel]``."""

    def wrap_and_parse(value: Column) -> Column:
        return parse(concat(lit("["), value, lit(f",{sentinel}]")))

    allow_duplicate_json_keys(rows.sparkSession)
    pair = coalesce(
        when(~may_be_inexact("_pair"), wrap_and_parse(col("_pair"))),
        wrap_and_parse(enforce_parser_limits("_pair")),
    )
    return (
        rows.withColumn("_pair", text)
        .withColumn("_pair", pair)
        .withColumn("_pair", prevent_inlining(col("_pair")))
    )


def with_json(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into a new VARIANT column, which is null unless the input is exactly one JSON value."""
    parsed_df = _parse_with_sentinel(rows, try_parse_json, text, f'"{_END_SENTINEL}"')
    is_complete = try_variant_get("_pair", "$[1]", "string") == _END_SENTINEL
    value = when(is_complete, try_variant_get("_pair", "$[0]", "variant"))
    return parsed_df.withColumn(name, prevent_inlining(value)).drop("_pair")


def with_json_entries(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse a JSON object into a new array column of ``key`` and VARIANT ``value`` structs, null for other input.

    Duplicate keys keep their last value. Each member is parsed separately, so a document can exceed the
    128 MB limit of a single VARIANT.
    """
    parse = partial(
        from_json, schema="array<map<string,variant>>", options=_STRICT_JSON_OPTIONS
    )
    is_complete = map_contains_key(get("_pair", 1), _END_SENTINEL)
    return (
        _parse_with_sentinel(rows, parse, text, f'{{"{_END_SENTINEL}":0}}')
        .withColumn(name, when(is_complete, get("_pair", 0)))
        .drop("_pair")
        .transform(_deduplicate_map_keys, name)
    )


def _deduplicate_map_keys(rows: DataFrame, name: str) -> DataFrame:
    """Convert a parsed map to entries, keeping the last value per key. Only maps with duplicate keys incur a sort."""
    keys = map_keys(name)
    values = map_values(name)
    has_duplicates = size(array_distinct(keys)) < size(keys)
    key_positions = sort_array(
        transform(keys, lambda key, pos: struct(key.alias("key"), pos.alias("place")))
    )
    last_per_key = F.filter(
        "_places",
        lambda entry, index: ~entry.key.eqNullSafe(get("_places", index + 1).key),
    )
    deduplicated = transform(
        last_per_key,
        lambda entry: struct(
            entry.key.alias("key"), get(values, entry.place).alias("value")
        ),
    )
    return (
        rows.withColumn("_places", when(has_duplicates, key_positions))
        .withColumn(name, prevent_inlining(coalesce(deduplicated, map_entries(name))))
        .drop("_places")
    )


def json_members(value: Column) -> Column:
    """Return a JSON object's members as a map, or null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_kind(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    json_types = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    lookup = map_from_arrays(lit(list(json_types)), lit(list(json_types.values())))
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(lookup, spark_type), lit("number"))


def json_shape(value: Column) -> Column:
    """Describe an object's top-level schema, e.g. ``{count:string}``, or return the JSON type of any other value."""
    members = transform(
        map_entries(json_members(value)),
        lambda member: struct(
            member.key.alias("key"), json_kind(member.value).alias("kind")
        ),
    )
    labels = transform(
        sort_array(members), lambda member: concat_ws(":", member.key, member.kind)
    )
    return coalesce(
        concat(lit("{"), array_join(labels, ","), lit("}")), json_kind(value)
    )


def json_quote(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def json_member(key: Column, value_json: Column) -> Column:
    """Format ``"key": value`` for a value that is already serialized as JSON."""
    return concat(json_quote(key), lit(": "), value_json)
