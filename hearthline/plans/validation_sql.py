"""DuckDB SQL equivalents of the validation jobs."""

from hearthline.plans.sql_parts import (
    FEEDBACK,
    LATEST_BUNDLES,
    estimate,
    location_weight,
    r2,
)

_METRICS = f"""count(*) AS n_rows, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae, {r2("price", "error")} AS r2"""


def _scored_homes_sql(homes: str, bundles: str) -> str:
    """Build a subquery returning the estimate and error for each (home, bundle) pair."""
    return f"""(
        SELECT b.model_role, b.variant, location, price, {estimate("b", "total_sqft")} AS estimate,
            price - estimate AS error, {location_weight("b", "location")} IS NOT NULL AS is_known
        FROM (SELECT *, unnest((SELECT list(variant) FROM {bundles})) AS variant FROM {homes})
        JOIN {bundles} b USING (variant))"""


VALIDATE_MODEL = f"""
SELECT model_role, variant, {_METRICS}, '2024-01-31 00:00:00' AS validated_at
FROM {_scored_homes_sql("training_listings", LATEST_BUNDLES)}
GROUP BY model_role, variant
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH points AS (
    SELECT *, min(estimate) OVER () AS low, max(estimate) OVER () AS high,
        min(price) OVER () AS min_price, max(price) OVER () AS max_price
    FROM {_scored_homes_sql("training_listings", LATEST_BUNDLES)} WHERE model_role = 'BO'
)
SELECT CASE WHEN low = high THEN 1
            ELSE least(50, 1 + floor((estimate - low) / (high - low) * 50))::INTEGER END AS bin,
    count(*) AS n_rows, avg(estimate) AS mean_predicted, avg(price) AS mean_actual,
    min(error) AS min_residual, max(error) AS max_residual, sqrt(avg(error * error)) AS rmse,
    min_price, max_price
FROM points GROUP BY ALL
"""

VALIDATION_BY_LOCATION = f"""
SELECT variant, lower(location) AS location, is_known, {_METRICS}
FROM {_scored_homes_sql("training_listings", "model_bundles")}
GROUP BY 1, 2, 3
"""

_CASES = f"""(
    SELECT sqft AS total_sqft, bath, bhk, location, given AS price FROM {FEEDBACK}
    WHERE feedback_type = 'actual_price' AND given IS NOT NULL
        AND sqft IS NOT NULL AND bath IS NOT NULL AND bhk IS NOT NULL AND location IS NOT NULL)"""

BACKTEST_MODELS_ON_ACTUALS = f"""
SELECT variant, n_rows AS n_cases, mae, rmse, r2,
    (row_number() OVER (ORDER BY round(mae, 6), variant))::INTEGER AS position
FROM (SELECT variant, {_METRICS} FROM {_scored_homes_sql(_CASES, "model_bundles")} GROUP BY variant)
"""
