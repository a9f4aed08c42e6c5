"""Categories counted for every city: a place type with an optional minimum rating."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, try_element_at
from pyspark.sql.types import ArrayType, MapType, StringType

from placetally import schemas


class Category(NamedTuple):
    """A venue category to count. ``ordinal`` is its position in a city's sequence of API calls."""

    category: str
    place_type: str
    rating_filter: float | None
    ordinal: int


Categories = Sequence[Category]

# The minimum rating for a top-rated venue, and the place types shown on the dashboard.
TOP_RATED = 4.5
PLACE_TYPES = ("cafe", "restaurant")


def standard_categories(threshold: float) -> Categories:
    """Return the standard categories: all cafes and restaurants, and those rated at least ``threshold``."""
    return (
        Category("cafes", "cafe", None, 1),
        Category("excellent_cafes", "cafe", threshold, 2),
        Category("restaurants", "restaurant", None, 3),
        Category("excellent_restaurants", "restaurant", threshold, 4),
    )


DEFAULT_CATEGORIES = standard_categories(TOP_RATED)
MAX_CATEGORIES = 1000


def read_categories(categories_df: DataFrame) -> Categories:
    """Collect the category table to the driver so query plans can embed it as a literal and avoid a join."""
    rows = categories_df.select(*Category._fields).take(MAX_CATEGORIES + 1)
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"the category table may hold at most {MAX_CATEGORIES} rows")
    return tuple(
        sorted((Category(*row) for row in rows), key=lambda c: (c.ordinal, c.category))
    )


def category_array(categories: Categories) -> Column:
    """Return all categories as a constant array of structs."""
    categories_json = json.dumps([category._asdict() for category in categories])
    return from_json(lit(categories_json), ArrayType(schemas.CATEGORIES))


def lookup_category(name: Column, categories: Categories) -> Column:
    """Look up a category struct by exact name, returning null if there is no match."""
    categories_json = json.dumps(
        {category.category: category._asdict() for category in categories}
    )
    return try_element_at(
        from_json(lit(categories_json), MapType(StringType(), schemas.CATEGORIES)), name
    )
