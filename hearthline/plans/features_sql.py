"""DuckDB reference queries for the feature jobs."""

from hearthline.plans.sql_parts import PREDICTIONS

_LOCATIONS = """(
    SELECT (2 + row_number() OVER (ORDER BY feature))::INTEGER AS position, feature, n_listings
    FROM (SELECT lower(location) AS feature, count(*) AS n_listings
          FROM training_listings GROUP BY ALL)
    WHERE feature <> 'other')"""

_HOMES = f"""(
    SELECT 'training' AS source, listing_id AS row_id, total_sqft, bath, bhk, location
    FROM training_listings
    UNION ALL SELECT 'serving', id, sqft, bath, bhk, location FROM {PREDICTIONS})"""

FEATURE_MANIFEST = f"""
SELECT position, feature, false AS is_location,
    (SELECT count(*) FROM training_listings) AS n_listings
FROM (VALUES (0, 'total_sqft'), (1, 'bath'), (2, 'bhk')) numbers (position, feature)
UNION ALL SELECT position, feature, true, n_listings FROM {_LOCATIONS}
"""

ENCODE_FEATURES = f"""
WITH vectors AS (
    SELECT *, [total_sqft <> 0, bath <> 0, bhk <> 0, position IS NOT NULL] AS is_set
    FROM {_HOMES} LEFT JOIN {_LOCATIONS} ON feature = lower(location)
    WHERE total_sqft IS NOT NULL AND bath IS NOT NULL AND bhk IS NOT NULL
)
SELECT source, row_id, (SELECT 3 + count(*) FROM {_LOCATIONS})::INTEGER AS n_features,
    list_where([0, 1, 2, position], is_set) AS positions,
    list_where([total_sqft, bath, bhk, 1], is_set) AS feature_values
FROM vectors
"""


def _z_score_sql(column: str) -> str:
    return f"""({column} - (SELECT avg({column}) FROM training_listings)) / (
        SELECT CASE WHEN min({column}) < max({column}) THEN stddev_pop({column}) ELSE 1 END
        FROM training_listings)"""


STANDARDIZE_FEATURES = f"""
SELECT source, row_id, {_z_score_sql("total_sqft")} AS z_sqft, {_z_score_sql("bath")} AS z_bath,
    {_z_score_sql("bhk")} AS z_bhk
FROM {_HOMES}
"""
