"""Build snapshot file paths and parse metadata from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_substr,
    replace,
    substring_index,
    translate,
    try_to_timestamp,
    when,
)

from placetally.functions.times import format_utc_time, utc_date

# The two layouts: scheduled runs write maps_data/YYYY-MM-DD/maps_data.json,
# manual runs write cafe_restaurant_data_YYYYMMDD_HHMMSS.json.
DATED = "dated"
LEGACY = "legacy"
_DATED_FOLDER = "maps_data"
_DATED_FILE = "maps_data.json"
_LEGACY_STEM = "cafe_restaurant_data_"
_SUFFIX = ".json"
_DEFAULT_SORT_KEY = "00000000_000000"
_DEFAULT_DATE = "1970-01-01"


def snapshot_path(collector: Column, started_at: Column, layout: Column) -> Column:
    """Build a run's snapshot path relative to the landing root. An empty collector adds no directory prefix."""
    date = utc_date(started_at).cast("string")
    legacy_path = concat(
        lit(_LEGACY_STEM),
        replace(date, lit("-")),
        lit("_"),
        format_utc_time(started_at),
        lit(_SUFFIX),
    )
    dated_path = concat(lit(f"{_DATED_FOLDER}/"), date, lit(f"/{_DATED_FILE}"))
    return concat_ws(
        "/",
        nullif(collector, lit("")),
        when(layout == LEGACY, legacy_path).otherwise(dated_path),
    )


def pattern_prefix(pattern: str) -> str:
    """Convert a file name pattern to a prefix. Anything after the first ``*`` is ignored."""
    prefix, wildcard, _ = pattern.partition("*")
    return prefix if wildcard else prefix.replace(_SUFFIX, "")


def is_snapshot_name(path: Column, pattern: str = "") -> Column:
    """Check whether the loader treats a file as a snapshot."""
    matches_layout = path.contains(_LEGACY_STEM) | path.contains(_DATED_FILE)
    return (
        path.startswith(pattern_prefix(pattern))
        & path.endswith(_SUFFIX)
        & matches_layout
    )


def extract_collector(path: Column) -> Column:
    """Extract the collector from the first path segment."""
    return substring_index(path, "/", 1)


def snapshot_sort_key(path: Column) -> Column:
    """Return the sort key used to select the latest snapshot, normally ``YYYYMMDD_HHMMSS``.

    Legacy names are not validated, so ``cafe_restaurant_data_backup.json`` sorts after every date.
    """
    date_part = substring_index(substring_index(path, "_", -2), "_", 1)
    time_part = replace(substring_index(path, "_", -1), lit(_SUFFIX))
    date_dir = regexp_substr(path, lit(r"/\d{4}-\d{2}-\d{2}/"))
    return coalesce(
        when(path.contains(_LEGACY_STEM), concat_ws("_", date_part, time_part)),
        concat(translate(date_dir, "/-", ""), lit("_000000")),
        lit(_DEFAULT_SORT_KEY),
    )


def sort_key_to_timestamp(sort_key: Column) -> Column:
    """Parse a sort key as a UTC timestamp, returning null if it is invalid."""
    parsed = try_to_timestamp(concat(sort_key, lit("Z")), lit("yyyyMMdd_HHmmssX"))
    return when(sort_key.rlike(r"\A(?!0000)\d{8}_\d{6}\z"), parsed)


def extract_snapshot_date(path: Column) -> Column:
    """Extract the date string from a snapshot path. It is the partition key for all data stored about the file."""
    return coalesce(
        utc_date(sort_key_to_timestamp(snapshot_sort_key(path))).cast("string"),
        lit(_DEFAULT_DATE),
    )
