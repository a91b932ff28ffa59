"""DuckDB reference queries for the serving jobs."""

from hearthline.plans.sql_parts import (
    LATEST_BUNDLES,
    PREDICTIONS,
    TYPED_REQUESTS,
    estimate,
    location_weight,
    to_utc,
)

SERVE_PREDICTIONS = f"""
WITH routed AS (
    SELECT *, (
        SELECT arg_max(variant, model_version) FROM model_bundles
        WHERE model_role = CASE WHEN contains(lower(service), 'candidate') THEN 'CO' ELSE 'BO' END
            AND {to_utc("saved_ts")} <= ts
    ) AS variant
    FROM {TYPED_REQUESTS}
)
SELECT request_id, ts, variant,
    CASE WHEN NOT fails THEN round_even({estimate("b", "total_sqft")}, 2) END AS prediction,
    CASE WHEN fails OR variant IS NULL THEN 'prediction_failed' END AS error_type
FROM routed LEFT JOIN model_bundles b USING (variant)
"""

VALIDATE_REQUESTS = f"""
SELECT request_id, total_sqft, location, bhk, bath,
    concat_ws(',', CASE WHEN total_sqft IS NULL THEN 'total_sqft' END,
        CASE WHEN location IS NULL THEN 'location' END, CASE WHEN bhk IS NULL THEN 'bhk' END,
        CASE WHEN bath IS NULL THEN 'bath' END) AS bad_fields,
    CASE WHEN fails THEN 'prediction_failed' END AS error_type
FROM {TYPED_REQUESTS}
"""


def _price(bundle_alias: str) -> str:
    return f"CASE WHEN location IS NOT NULL THEN round_even({estimate(bundle_alias, 'sqft')}, 2) END"


SHADOW_SCORE_LOGS = f"""
SELECT id, {_price("p")} AS production_price, {_price("c")} AS candidate_price,
    {location_weight("p", "location")} IS NOT NULL AS production_knows,
    {location_weight("c", "location")} IS NOT NULL AS candidate_knows
FROM {PREDICTIONS}
LEFT JOIN {LATEST_BUNDLES} p ON p.model_role = 'BO'
LEFT JOIN {LATEST_BUNDLES} c ON c.model_role = 'CO'
"""
