"""DuckDB reference queries for the listing jobs."""

from hearthline.plans.sql_parts import (
    MISSING_TOKENS,
    parse_decimal,
    finite,
    parse_integer,
    strip_whitespace,
)

_PARSED = f"""(
    SELECT listing_id, location, bath, price,
        {parse_integer("split_part(size, ' ', 1)")} AS bhk,
        string_split(total_sqft, '-') AS ends,
        CASE WHEN len(ends) = 2 THEN ({parse_decimal("ends[1]")} + {parse_decimal("ends[2]")}) / 2
             ELSE {parse_decimal("total_sqft")} END AS area,
        area IS NOT NULL AND len(ends) = 2 AS is_range,
        {finite("price * 100000 / nullif(area, 0)")} AS price_per_sqft,
        coalesce(isfinite(bath) AND isfinite(price)
            AND location NOT IN {MISSING_TOKENS} AND size NOT IN {MISSING_TOKENS}
            AND total_sqft NOT IN {MISSING_TOKENS} AND note NOT IN {MISSING_TOKENS},
            false) AS is_complete
    FROM raw_listings)"""

_USABLE = f"(SELECT * FROM {_PARSED} WHERE is_complete AND bhk >= 2 AND area > 0)"

_WITH_PRICE_BAND_FLAG = f"""(
    SELECT *, price_per_sqft > group_mean - group_sd + 1e-9 * abs(group_mean)
        AND price_per_sqft <= group_mean + group_sd + 1e-9 * abs(group_mean) AS is_kept
    FROM (
        SELECT *, count(*) OVER w AS group_rows, avg(price_per_sqft) OVER w AS group_mean,
            stddev_pop(price_per_sqft) OVER w AS group_sd
        FROM {_USABLE} WINDOW w AS (PARTITION BY location)))"""


def _bedroom_outliers_sql(listings: str) -> str:
    return f"""(
        SELECT *, tier_rows > 5 AND price_per_sqft < tier_mean - 1e-9 * abs(tier_mean) AS is_outlier
        FROM (
            SELECT *, count(*) OVER w AS tier_rows, avg(price_per_sqft) OVER w AS tier_mean
            FROM {listings}
            WINDOW w AS (PARTITION BY location ORDER BY bhk::BIGINT
                RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)))"""


_IN_BAND = _bedroom_outliers_sql(
    f"(SELECT * FROM {_WITH_PRICE_BAND_FLAG} WHERE is_kept)"
)

CLEAN_LISTINGS = f"""
SELECT listing_id,
    CASE WHEN count(*) OVER (PARTITION BY trimmed) <= 10 THEN 'other' ELSE trimmed END AS location,
    area AS total_sqft, bath, price, bhk
FROM (SELECT *, {strip_whitespace("location")} AS trimmed FROM {_IN_BAND} WHERE NOT is_outlier)
"""

_PRICE_STATS = """count(*) AS n_listings, avg(price) AS mean_price,
    avg(price * 100000 / nullif(total_sqft, 0)) AS mean_unit_price,
    stddev_pop(price * 100000 / nullif(total_sqft, 0)) AS sd_unit_price"""

CLEAN_LOCATION_PRICES = (
    f"SELECT location, {_PRICE_STATS} FROM ({CLEAN_LISTINGS}) GROUP BY ALL"
)

LOCATION_PRICE_STATS = (
    f"SELECT location, bhk, {_PRICE_STATS} FROM training_listings GROUP BY ALL"
)

LISTING_CSV_ROUND_TRIP = f"""
SELECT listing_id,
    CASE WHEN location NOT IN {MISSING_TOKENS} THEN location END AS location,
    CASE WHEN size NOT IN {MISSING_TOKENS} THEN size END AS size,
    CASE WHEN total_sqft NOT IN {MISSING_TOKENS} THEN total_sqft END AS total_sqft,
    CASE WHEN NOT isnan(bath) THEN bath END AS bath,
    CASE WHEN NOT isnan(price) THEN price END AS price,
    CASE WHEN note NOT IN {MISSING_TOKENS} THEN note END AS note
FROM raw_listings
"""

PARSE_LISTINGS = f"""
SELECT listing_id, bhk, area, is_range, price_per_sqft, is_complete FROM {_PARSED}
"""

FLAG_PRICE_OUTLIERS = f"""
SELECT listing_id, location, price_per_sqft, group_rows, group_mean, group_sd, is_kept
FROM {_WITH_PRICE_BAND_FLAG}
"""

FLAG_BEDROOM_OUTLIERS = f"""
SELECT listing_id, location, bhk, price_per_sqft, tier_rows, tier_mean, is_outlier
FROM {_bedroom_outliers_sql(_USABLE)}
"""

COLLAPSE_RARE_LOCATIONS = f"""
WITH trimmed AS (
    SELECT listing_id,
        CASE WHEN location NOT IN {MISSING_TOKENS} THEN {strip_whitespace("location")} END AS name
    FROM raw_listings
), counted AS (
    SELECT *, nullif(count(name) OVER (PARTITION BY name), 0) AS location_rows FROM trimmed
)
SELECT listing_id, CASE WHEN location_rows <= 10 THEN 'other' ELSE name END AS location,
    location_rows
FROM counted
"""

CLEANING_FUNNEL = f"""
WITH fates AS (
    SELECT CASE WHEN NOT p.is_complete THEN 1 WHEN p.bhk IS NULL THEN 2
                WHEN p.area IS NULL OR p.area <= 0 THEN 3 WHEN p.bhk < 2 THEN 4
                WHEN b.listing_id IS NULL THEN 5 WHEN b.is_outlier THEN 6 ELSE 7 END AS dropped_at
    FROM {_PARSED} p LEFT JOIN {_IN_BAND} b ON b.listing_id = p.listing_id
), stages (stage_no, stage) AS (
    VALUES (1, 'incomplete'), (2, 'bad_size'), (3, 'bad_area'), (4, 'few_bedrooms'),
        (5, 'price_outlier'), (6, 'bedroom_outlier')
)
SELECT stage_no, stage, count(dropped_at) AS rows_in,
    count(*) FILTER (dropped_at = stage_no) AS rows_dropped,
    count(*) FILTER (dropped_at > stage_no) AS rows_out
FROM stages LEFT JOIN fates ON dropped_at >= stage_no
GROUP BY stage_no, stage
"""


def _profile_sql(dataset: str, **column_types: str) -> str:
    def is_present_sql(name: str, data_type: str) -> str:
        return (
            f"{name} NOT IN {MISSING_TOKENS}"
            if data_type == "string"
            else f"isfinite({name})"
        )

    return " UNION ALL ".join(
        f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, {position} AS position,
            '{data_type}' AS data_type, count(*) AS n_rows, {len(column_types)} AS n_columns,
            count(*) - count(*) FILTER ({is_present_sql(name, data_type)}) AS n_missing
        FROM {dataset}"""
        for position, (name, data_type) in enumerate(column_types.items(), start=1)
    )


_RAW_PROFILE = _profile_sql(
    "raw_listings",
    listing_id="bigint",
    location="string",
    size="string",
    total_sqft="string",
    bath="double",
    price="double",
    note="string",
)
_TRAINING_PROFILE = _profile_sql(
    "training_listings",
    listing_id="bigint",
    location="string",
    total_sqft="double",
    bath="double",
    price="double",
    bhk="int",
)

PROFILE_DATASETS = f"{_RAW_PROFILE} UNION ALL {_TRAINING_PROFILE}"
