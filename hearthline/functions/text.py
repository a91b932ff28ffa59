"""Strict parsing of form and CSV text. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from hearthline.functions.numbers import finite

# Missing-value markers that spreadsheets and data tools write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_INTEGER = r"\A\s*+[+-]?[0-9]++\s*+\z"

# Characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal. A plain cast also accepts ``12d``, ``0x1p3`` and ``NaN``."""
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a signed ASCII integer that fits ``data_type``. Accepts ``02`` but not ``2.0``."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def strip_padding(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def nullify_missing_tokens(text: Column) -> Column:
    """Replace values that exactly match one of ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_null_or_empty(text: Column) -> Column:
    """Check whether the text is null or empty. Whitespace-only text is not considered empty."""
    return text.isNull() | (text == "")


def is_missing(field: StructField) -> Column:
    """Check whether the field's value is null, a missing-value token or a non-finite number."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, StringType):
        return nullify_missing_tokens(value).isNull()
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return finite(value).isNull()
    return value.isNull()
