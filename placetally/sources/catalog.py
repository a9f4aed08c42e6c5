"""City catalogs: one JSON object per collector, mapping each city to the service's place id."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    regexp_replace,
)

from placetally import schemas
from placetally.functions.json_values import json_member, json_quote, with_json_entries
from placetally.sources.storage import is_file, qualify_path
from placetally.sources.text_files import list_files, read_files, write_json_objects

_CATALOG_SUFFIX = ".json"


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``<collector>.json`` file, or a directory of them, as rows of city, place id and collector."""
    if is_file(spark, path):
        directory, name = posixpath.split(qualify_path(spark, path))
        files = spark.range(1).select(lit(name).alias("file_name"))
    else:
        directory = path
        files = list_files(spark, path).filter(
            col("file_name").endswith(_CATALOG_SUFFIX)
        )
    collector = regexp_replace("file_name", rf"\{_CATALOG_SUFFIX}\z", "")
    return parse_catalogs(
        read_files(files, directory).withColumn("collector", collector)
    )


def parse_catalogs(catalogs: DataFrame) -> DataFrame:
    """Parse regions from rows of ``collector``, ``file_name`` and ``body``.

    A file that is not a JSON object fails the job, because skipping it would silently disable its collector.
    """
    error_message = concat(lit("not a JSON object of place ids: "), "file_name")
    places = coalesce("places", raise_error(error_message))
    return (
        with_json_entries(catalogs, "places", col("body"))
        .select("collector", inline(places).alias("city", "place"))
        .withColumn("place_id", col("place").cast("string"))
        .select(*schemas.REGIONS.names)
    )


def write_regions(
    regions: DataFrame, output_dir: str, suffix: str = _CATALOG_SUFFIX
) -> None:
    """Write each collector's cities to a catalog file named ``<collector><suffix>``."""
    members = regions.select(
        concat("collector", lit(suffix)).alias("file_name"),
        json_member(col("city"), json_quote(col("place_id"))).alias("member"),
    )
    write_json_objects(members, output_dir)
