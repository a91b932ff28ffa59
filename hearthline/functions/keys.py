"""Key layout of a deployment's object store. Version numbers are encoded in the object keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    explode,
    format_string,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

PRODUCTION = "BO"
CANDIDATE = "CO"
ARMS = {PRODUCTION: "production", CANDIDATE: "candidate"}

# Service name for each role. Each service loads its model from a folder of the same name.
SERVICES = {PRODUCTION: "best_model", CANDIDATE: "candidate_model"}

# Version assumed when the store has none for an artifact, so the first version written is 2.
DEFAULT_VERSION = 1

# Name and key templates, compatible with both Python's % and Spark's format_string.
VARIANT_NAME = "price_check_%s%s"
MODELS_FOLDER = "models"
MODEL_PREFIX = "models/price_check_%s%s/"
RAW_KEY = "data/raw/train_V%s.csv"
LEGACY_RAW_KEY = "data/raw/train.csv"
PROCESSED_KEY = "data/processed/preprocessed_data_V%s.csv"

# Files under a model's prefix.
MANIFEST_FILE = "columns.json"
METADATA_FILE = "metadata.json"
VALIDATION_FILE = "validation/model_metrics.json"

# Patterns that capture the version in group 1.
RAW_DATASET_PATTERN = r"\Adata/raw/train_V([0-9]+)\.csv"
PROCESSED_DATASET_PATTERN = r"\Adata/processed/train_V([0-9]+)\.csv"
MODEL_PATTERN = r"\Amodels/price_check_(?:BO|CO)([0-9]+)/"

# Patterns that capture the role in group 1.
VARIANT_PATTERN = r"price_check_(BO|CO)0*([1-9][0-9]*)"
_ROLE_PATTERN = r"\Amodels/price_check_(BO|CO)"


def extract_version(key: Column | str, pattern: str) -> Column:
    """Extract the version from a key; null if the pattern does not match or the version is 0."""
    digits = ltrim(regexp_extract(key, pattern, 1), lit("0"))
    # Both cases yield an empty string. Nullify it first to avoid a costly cast exception per key.
    return nullif(digits, lit("")).try_cast("bigint")


def extract_role(key: Column | str) -> Column:
    """Extract the role from a model file's key."""
    return regexp_extract(key, _ROLE_PATTERN, 1)


def extract_model_file(key: Column | str) -> Column:
    """Extract the file path relative to the model prefix."""
    return regexp_replace(key, MODEL_PATTERN, "")


def version_or_default(version: Column | str) -> Column:
    """Return the version, or ``DEFAULT_VERSION`` if it is null."""
    return coalesce(version, lit(DEFAULT_VERSION))


def model_prefix(role: Column | str, version: Column | str) -> Column:
    """Build the key prefix for a model version, including the trailing slash."""
    return format_string(MODEL_PREFIX, role, version)


def explode_roles() -> Column:
    """Generate one row per role in a ``model_role`` column."""
    return explode(lit(list(ARMS))).alias("model_role")


def role_of_service(service: Column | str) -> Column:
    """Return ``CANDIDATE`` if the label contains "candidate" (any case), else ``PRODUCTION``."""
    return when(lower(service).contains(ARMS[CANDIDATE]), CANDIDATE).otherwise(
        PRODUCTION
    )


def arm_of_variant(variant: Column) -> Column:
    """Map a logged variant (a versioned name or a service label) to its experiment arm."""
    arms = [
        when(
            (variant == SERVICES[role]) | variant.startswith(VARIANT_NAME % (role, "")),
            arm,
        )
        for role, arm in ARMS.items()
    ]
    return coalesce(*arms, lit("unknown"))
