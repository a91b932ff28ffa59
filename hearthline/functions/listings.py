"""Column expressions for parsing free-text listing fields and deriving features."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring_index, try_divide, when

from hearthline.functions.numbers import finite
from hearthline.functions.text import parse_decimal, parse_integer

RUPEES_PER_LAKH = 100_000

# Numeric features in model input order. They precede the location features in every model.
NUMERIC_FEATURES = ("total_sqft", "bath", "bhk")

# Catch-all category for rare locations, and the models' reference category.
OTHER_LOCATION = "other"


def bedrooms(size: Column) -> Column:
    """Parse the integer before the first space: 2 for ``2 BHK``, null for ``Studio``/``3BHK``."""
    return parse_integer(substring_index(size, " ", 1))


def is_area_range(area: Column) -> Column:
    """Check whether the area string contains exactly one hyphen."""
    return area.contains("-") & (substring_index(area, "-", 2) == area)


def square_feet(area: Column) -> Column:
    """Parse a decimal or the midpoint of a range like ``1120 - 1255``. Units are not converted."""
    low = parse_decimal(substring_index(area, "-", 1))
    high = parse_decimal(substring_index(area, "-", -1))
    return when(is_area_range(area), low / 2 + high / 2).otherwise(parse_decimal(area))


def price_per_sqft(price: Column, area: Column) -> Column:
    """Compute rupees per square foot; null if the price or area is missing."""
    return finite(try_divide(price * RUPEES_PER_LAKH, area))


def location_key(location: Column | str = "location") -> Column:
    """Lowercase a location to form the models' lookup key. Whitespace is not trimmed."""
    return lower(location)
