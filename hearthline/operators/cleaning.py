"""Clean uploaded listings to produce a training dataset.

Per-location statistics are aggregated and joined back instead of computed over a window, which
avoids shuffling all listings for a popular location into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from hearthline.functions.listings import (
    OTHER_LOCATION,
    bedrooms,
    is_area_range,
    square_feet,
    price_per_sqft,
)
from hearthline.functions.numbers import population_sd
from hearthline.functions.text import is_missing, strip_padding
from hearthline.operators.columns import with_columns_once
from hearthline.operators.joins import lookup_join
from hearthline.sources.workspace import materialize

# Tolerance, relative to the mean, for treating a value as equal to a bound. In a two-row group both
# values lie exactly on the bounds, and floating-point error must not affect the result.
LIMIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for the cleaning job."""

    min_bedrooms: int = 2
    band_deviations: float = 1.0
    largest_ignored_tier: int = 5
    largest_rare_location: int = 10


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add ``bhk``, ``area``, ``is_range``, ``price_per_sqft`` and ``is_complete``.

    A listing is complete only if it has no missing values, even in columns that no model uses.
    """
    area_text = col("total_sqft")
    area = col("area")
    is_complete = ~reduce(or_, (is_missing(field) for field in raw.schema))
    parsed = {"bhk": bedrooms(col("size")), "area": square_feet(area_text)}
    derived = {
        "is_range": area.isNotNull() & is_area_range(area_text),
        "price_per_sqft": price_per_sqft(col("price"), area),
    }
    return with_columns_once(raw, {**parsed, "is_complete": is_complete}).withColumns(
        derived
    )


def _row_rules(rules: CleaningRules) -> dict[str, Column]:
    """Return the ordered predicates a parsed listing must satisfy, keyed by stage name."""
    return {
        "incomplete": col("is_complete"),
        "bad_size": col("bhk").isNotNull(),
        "bad_area": col("area") > 0,
        "few_bedrooms": col("bhk") >= rules.min_bedrooms,
    }


def filter_usable_listings(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return complete listings with a positive area and at least ``min_bedrooms`` bedrooms.

    Only the required columns are materialized, so later passes do not parse the text again.
    """
    usable = reduce(
        DataFrame.where, _row_rules(rules).values(), with_parsed_fields(raw)
    )
    id_cols = ["listing_id"] if "listing_id" in raw.columns else []
    numeric_cols = ["area", "bath", "price", "bhk", "price_per_sqft"]
    return materialize(usable.select(*id_cols, "location", *numeric_cols))


def category_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each value of ``column`` as ``count_col``."""
    return df.groupBy(column).agg(count("*").alias(count_col))


def group_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, prefix: str
) -> DataFrame:
    """Compute ``<prefix>_rows``, ``<prefix>_mean`` and the population ``<prefix>_sd`` per group."""
    return df.groupBy(*keys).agg(
        count("*").alias(f"{prefix}_rows"),
        avg(value_col).alias(f"{prefix}_mean"),
        population_sd(value_col).alias(f"{prefix}_sd"),
    )


def flag_within_std_band(
    df: DataFrame, group_col: str, value_col: str, deviations: float = 1.0
) -> DataFrame:
    """Add group statistics and ``is_kept``, which is true for ``mean - sd < value <= mean + sd``.

    The lower bound is exclusive, so single-row and constant-value groups keep no rows.
    """
    tolerance = LIMIT_TOLERANCE * F.abs("group_mean")
    half_width = deviations * col("group_sd")
    offset = col(value_col) - col("group_mean")
    in_band = (offset > tolerance - half_width) & (offset <= tolerance + half_width)
    stats = materialize(group_stats(df, [group_col], value_col, "group"))
    with_stats = lookup_join(df, stats, [group_col], row_count="group_rows")
    return with_stats.withColumn("is_kept", coalesce(in_band, lit(False)))


def flag_below_lower_tier(
    df: DataFrame,
    group_col: str,
    tier_col: str,
    value_col: str,
    largest_ignored_tier: int = 5,
) -> DataFrame:
    """Add ``is_outlier``, which is true for values below the mean of ``tier - 1`` in their group.

    ``tier_rows`` and ``tier_mean`` describe that lower tier, including its flagged rows. No rows
    are flagged if it is missing or has at most ``largest_ignored_tier`` rows.
    """
    tier_stats = group_stats(df, [group_col, tier_col], value_col, "own")
    lower_tier_window = (
        Window.partitionBy(group_col)
        .orderBy(col(tier_col).cast("bigint"))
        .rangeBetween(-1, -1)
    )
    lower_tiers = tier_stats.select(
        group_col,
        tier_col,
        "own_rows",
        F.max("own_rows").over(lower_tier_window).alias("tier_rows"),
        F.max("own_mean").over(lower_tier_window).alias("tier_mean"),
    )
    joined = lookup_join(
        df, materialize(lower_tiers), [group_col, tier_col], row_count="own_rows"
    )
    below_mean = col(value_col) < col("tier_mean") - LIMIT_TOLERANCE * F.abs(
        "tier_mean"
    )
    is_outlier = coalesce(
        (col("tier_rows") > largest_ignored_tier) & below_mean, lit(False)
    )
    output_cols = {"tier_rows": zeroifnull("tier_rows"), "is_outlier": is_outlier}
    return joined.drop("own_rows").withColumns(output_cols)


def collapse_rare_categories(
    df: DataFrame, column: str, max_rare_count: int = 10, other: str = OTHER_LOCATION
) -> DataFrame:
    """Trim categories, add their counts as ``<column>_rows`` and map rare values to ``other``."""
    count_col = f"{column}_rows"
    trimmed = df.withColumn(column, strip_padding(col(column)))
    with_counts = lookup_join(
        trimmed,
        category_counts(trimmed, column, count_col),
        [column],
        row_count=count_col,
    )
    collapsed = when(col(count_col) <= max_rare_count, other).otherwise(col(column))
    return with_counts.withColumn(column, collapsed)


def _filter_price_outliers(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    usable = filter_usable_listings(raw, rules)
    flagged = flag_within_std_band(
        usable, "location", "price_per_sqft", rules.band_deviations
    )
    return flagged.where("is_kept").select(*usable.columns)


def _flag_bedroom_price_outliers(
    listings: DataFrame, rules: CleaningRules
) -> DataFrame:
    return flag_below_lower_tier(
        listings, "location", "bhk", "price_per_sqft", rules.largest_ignored_tier
    )


def clean_listings(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Apply all cleaning rules and return rows in the ``training_listings`` schema.

    Outlier detection groups by the raw location string. Locations are trimmed and checked for
    rarity only after outliers have been removed.
    """
    in_band = _filter_price_outliers(raw, rules)
    inliers = _flag_bedroom_price_outliers(in_band, rules).where(~col("is_outlier"))
    collapsed = collapse_rare_categories(
        inliers, "location", rules.largest_rare_location
    )
    cleaned = collapsed.select(*in_band.columns).drop("price_per_sqft")
    return cleaned.withColumnRenamed("area", "total_sqft")


def count_by_stage(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Count the input, dropped and output rows for each stage of ``clean_listings``."""
    row_rules = _row_rules(rules)
    stages = [*row_rules, "price_outlier", "bedroom_outlier"]

    predicates = [lit(True)]
    for rule in row_rules.values():
        predicates.append(predicates[-1] & rule)
    row_rule_counts = with_parsed_fields(raw).agg(
        *(
            count_if(predicate).alias(name)
            for name, predicate in zip(["all", *row_rules], predicates)
        )
    )
    outlier_stage_counts = _flag_bedroom_price_outliers(
        _filter_price_outliers(raw, rules), rules
    ).agg(
        count("*").alias("price_outlier"),
        count_if(~col("is_outlier")).alias("bedroom_outlier"),
    )
    remaining_counts = row_rule_counts.unionByName(
        outlier_stage_counts, allowMissingColumns=True
    ).agg(*(F.max(name).alias(name) for name in ["all", *stages]))
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(previous).alias("rows_in"),
            (col(previous) - col(stage)).alias("rows_dropped"),
            col(stage).alias("rows_out"),
        )
        for stage_no, (previous, stage) in enumerate(
            zip(["all", *stages], stages), start=1
        )
    ]
    return remaining_counts.select(inline(array(*stage_structs)))
