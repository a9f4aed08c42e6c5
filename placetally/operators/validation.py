"""Data quality rules for the history and reporting of their violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from placetally import schemas
from placetally.categories import TOP_RATED, Categories
from placetally.functions.measures import sum_or_zero

# ROW_RULES apply to every row. SUM_RULE compares a load's top-rated count with its total.
ROW_RULES = (
    "null_timestamp",
    "null_city",
    "null_count",
    "negative_count",
    "unknown_city",
    "unknown_category",
    "repeated_key",
)
SUM_RULE = "excellent_above_total"

_LOAD_PLACE_TYPE_KEYS = ("ingestion_timestamp", "city", "place_type")


def evaluate_rules(
    history: DataFrame, regions: DataFrame, categories: Categories
) -> DataFrame:
    """Return one finding per ``rule`` and violating ``row``, with its ``violations`` and ``checks`` counts.

    Rows with a duplicate key, or whose top-rated count exceeds the total, are merged into one with their summed count.
    All passing sum checks are aggregated into a single finding with a null ``row``.
    """
    findings = _evaluate_row_rules(history, regions, categories).union(
        _evaluate_load_rules(history)
    )
    return (
        findings.filter("rule IS NOT NULL")
        .groupBy("rule", "row")
        .agg(F.sum("violations").alias("violations"), count("*").alias("checks"))
    )


def get_violating_rows(findings: DataFrame) -> DataFrame:
    """Return the findings with violations, flattening ``row`` into the history columns."""
    return findings.filter("violations > 0").select("rule", "row.*", "violations")


def summarize_validation(history: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the violation and check counts per rule, including rules with no violations."""

    def sum_for_rule(rule: str, column: str) -> Column:
        return sum_or_zero(when(col("rule") == rule, col(column)))

    rules = [*ROW_RULES, SUM_RULE]
    check_count = when(col("rule") == SUM_RULE, col("sums")).otherwise(
        history.agg(count("*")).scalar()
    )
    return (
        findings.agg(
            sum_for_rule(SUM_RULE, "checks").alias("sums"),
            *(sum_for_rule(r, "violations").alias(r) for r in rules),
        )
        .unpivot("sums", rules, "rule", "violations")
        .select("rule", "violations", check_count.alias("checked"))
    )


def quarantine_reason() -> Column:
    """Return the quarantine reason for a history row, or null if the row is valid."""
    return (
        when(isnull("ingestion_timestamp"), "null_timestamp")
        .when(isnull("city"), "null_city")
        .when(isnull("place_type"), "null_place_type")
        .when(isnull("count"), "null_count")
        .when(col("count") < 0, "negative_count")
    )


def _build_finding(rule: str, row: Column, violations: Column) -> Column:
    return struct(
        lit(rule).alias("rule"),
        row.alias("row"),
        violations.cast("long").alias("violations"),
    )


def _evaluate_row_rules(
    history: DataFrame, regions: DataFrame, categories: Categories
) -> DataFrame:
    is_known_category = lit(False)
    for category in categories:
        matches_type = col("place_type").eqNullSafe(category.place_type)
        is_known_category |= matches_type & col("rating_filter").eqNullSafe(
            category.rating_filter
        )
    violation_conditions = {
        "null_timestamp": isnull("ingestion_timestamp"),
        "null_city": isnull("city"),
        "null_count": isnull("count"),
        "negative_count": col("count") < 0,
        "unknown_city": isnotnull("city") & isnull("catalogued"),
        "unknown_category": ~is_known_category,
    }
    row = struct(*schemas.HISTORY.names)
    findings = [
        when(cond, _build_finding(rule, row, lit(1)))
        for rule, cond in violation_conditions.items()
    ]
    return (
        history.join(
            regions.select("city", lit(True).alias("catalogued")), "city", "left"
        )
        .filter(greatest(*violation_conditions.values()))
        .select(inline(array(*findings)))
    )


def _evaluate_load_rules(history: DataFrame) -> DataFrame:
    """Check duplicate keys and the sum rule in one shuffle by grouping the two standard rating filters together."""
    rating_filter = col("rating_filter")
    is_other_filter = rating_filter != TOP_RATED
    conditions = {
        "total": rating_filter.isNull(),
        "excellent": rating_filter == TOP_RATED,
        "other": is_other_filter,
    }
    aggregated = history.groupBy(
        *_LOAD_PLACE_TYPE_KEYS,
        when(is_other_filter, rating_filter).alias("other_filter"),
    ).agg(
        *(
            F.sum(when(cond, col("count"))).alias(name)
            for name, cond in conditions.items()
        ),
        *(count_if(cond).alias(f"{name}_rows") for name, cond in conditions.items()),
    )

    filters = {
        "total": lit(None).cast("double"),
        "excellent": lit(TOP_RATED),
        "other": col("other_filter"),
    }
    rows = {
        name: struct(
            *_LOAD_PLACE_TYPE_KEYS,
            filters[name].alias("rating_filter"),
            col(name).alias("count"),
        )
        for name in conditions
    }
    duplicate_counts = {name: col(f"{name}_rows") - 1 for name in conditions}
    duplicate_findings = [
        when(
            duplicate_counts[name] > 0,
            _build_finding("repeated_key", rows[name], duplicate_counts[name]),
        )
        for name in conditions
    ]

    exceeds_total = col("excellent") > col("total")
    is_comparable = least(
        *map(isnotnull, (*_LOAD_PLACE_TYPE_KEYS, "total", "excellent"))
    )
    sum_finding = when(
        is_comparable,
        _build_finding(SUM_RULE, when(exceeds_total, rows["excellent"]), exceeds_total),
    )
    return aggregated.select(inline(array(*duplicate_findings, sum_finding)))
