"""Score homes with the linear models in a table with the ``model_bundles`` schema.

A home has ``total_sqft``, ``bath``, ``bhk`` and ``location``. Scoring joins homes to the model
weights, which avoids one-hot encoding and does not shuffle the homes. The table has one row per
deployed version, so arrays collected from it do not grow with the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hearthline.functions.listings import NUMERIC_FEATURES, location_key
from hearthline.functions.numbers import finite, round_two_decimals
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import get_top_n_per_group


def select_logged_homes(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``id``, ``extra_cols`` and the home features from logged predictions."""
    total_sqft = finite("sqft").alias("total_sqft")
    return predictions.select("id", *extra_cols, total_sqft, "bath", "bhk", "location")


def filter_scorable_homes(homes: DataFrame) -> DataFrame:
    """Drop homes that are missing a required model feature."""
    return homes.dropna(subset=[*NUMERIC_FEATURES, "location"])


def to_quoted_price(estimate: Column | str = "estimate") -> Column:
    """Round an estimate to the price shown to users. Negative prices are not clamped."""
    return round_two_decimals(finite(estimate))


def get_latest_bundles(bundles: DataFrame) -> DataFrame:
    """Return the bundle with the highest version for each model role."""
    row_num = row_number().over(
        Window.partitionBy("model_role").orderBy(desc("model_version"))
    )
    return bundles.withColumn("recency", row_num).where("recency = 1").drop("recency")


def with_active_variant(df: DataFrame, bundles: DataFrame, ts_col: str) -> DataFrame:
    """Add the ``variant`` of each row's ``model_role``: the highest version as of ``ts_col``."""
    release = struct("model_version", "saved_ts", "variant")
    newest_first = sort_array(collect_list(release), asc=False)
    releases = bundles.groupBy("model_role").agg(newest_first.alias("releases"))
    active_release = get(
        F.filter("releases", lambda x: x["saved_ts"] <= col(ts_col)), 0
    )
    with_releases = lookup_join(df, releases, ["model_role"])
    return with_releases.withColumn("variant", active_release["variant"]).drop(
        "releases"
    )


def extract_location_weights(bundles: DataFrame) -> DataFrame:
    """Return one weight per ``variant`` and ``location_key``, keeping the first of any duplicates.

    Numeric features are skipped by position, since a location may share a name with one of them.
    """
    entries = bundles.select(
        "variant", posexplode(arrays_zip("data_columns", "weights"))
    )
    return (
        entries.where(col("pos") >= len(NUMERIC_FEATURES))
        .groupBy("variant", col("col.data_columns").alias("location_key"))
        .agg(min_by("col.weights", "pos").alias("location_weight"))
    )


def _build_linear_terms() -> Column:
    coefficients = (
        col("weights")[i].alias(name) for i, name in enumerate(NUMERIC_FEATURES)
    )
    return struct("intercept", *coefficients).alias("terms")


def _apply_linear_model(
    homes: DataFrame, weights: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Compute ``estimate`` and ``is_known`` from each home's ``terms`` and location weight."""
    with_weights = lookup_join(
        homes.withColumn("location_key", location_key()), weights, join_keys
    )
    products = (col(f"terms.{name}") * col(name) for name in NUMERIC_FEATURES)
    estimate = sum(products, col("terms.intercept")) + zeroifnull("location_weight")
    output_cols = {
        "estimate": when(col("location").isNotNull(), estimate),
        "is_known": col("location_weight").isNotNull(),
    }
    return with_weights.withColumns(output_cols).drop("terms", "location_weight")


def with_estimates(homes: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each home with its ``variant``, adding the unrounded ``estimate`` and ``is_known``.

    A location missing from the bundle has zero weight. The estimate is null if the home has
    missing features or no matching bundle.
    """
    with_terms = lookup_join(
        homes, bundles.select("variant", _build_linear_terms()), ["variant"]
    )
    return _apply_linear_model(
        with_terms, extract_location_weights(bundles), ["variant", "location_key"]
    )


def with_role_estimates(homes: DataFrame, bundles: DataFrame, role: str) -> DataFrame:
    """Score all homes with the latest bundle for ``role``."""
    latest = (
        bundles.where(col("model_role") == role).orderBy(desc("model_version")).limit(1)
    )
    with_terms = homes.withColumn(
        "terms", latest.select(_build_linear_terms()).scalar()
    )
    return _apply_linear_model(
        with_terms, extract_location_weights(latest).drop("variant"), ["location_key"]
    )


def with_all_bundle_estimates(homes: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each home with every deployed bundle in a single pass over the homes."""
    variants = bundles.agg(collect_list("variant")).scalar()
    return with_estimates(homes.withColumn("variant", explode(variants)), bundles)


def with_latest_estimates(homes: DataFrame, bundles: DataFrame) -> DataFrame:
    """Score each home with the latest bundle for its ``model_role``, recorded in ``variant``."""
    latest_variants = get_latest_bundles(bundles).select("model_role", "variant")
    return with_estimates(lookup_join(homes, latest_variants, ["model_role"]), bundles)


def get_top_unknown_locations(
    predictions: DataFrame, bundles: DataFrame, top_n: int
) -> DataFrame:
    """Return each variant's ``top_n`` unknown locations and its overall unknown-location share."""
    request_counts = (
        predictions.where(col("location").isNotNull())
        .groupBy("variant", location_key().alias("location_key"))
        .agg(count("*").alias("n_requests"))
    )
    deployed = lookup_join(
        request_counts, bundles.select("variant"), ["variant"], "inner"
    )
    with_weights = lookup_join(
        deployed, extract_location_weights(bundles), ["variant", "location_key"]
    )
    is_unknown = col("location_weight").isNull()
    unknown_share = F.sum(when(is_unknown, col("n_requests"))) / F.sum("n_requests")
    shares = with_weights.groupBy("variant").agg(
        unknown_share.alias("variant_unknown_share")
    )
    unknown = with_weights.where(is_unknown).withColumnRenamed(
        "location_key", "location"
    )
    ranked = get_top_n_per_group(
        unknown, ["variant"], [desc("n_requests"), asc("location")], top_n
    )
    return ranked.select("variant", "position", "location", "n_requests").join(
        shares, "variant"
    )
