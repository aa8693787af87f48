"""Parsing of lab values and reference ranges, which are both stored as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, struct, when

_NUMBER_PATTERN = r"[0-9]{1,18}(?:\.[0-9]{1,18})?"
_DECIMAL_TYPE = "decimal(36,18)"


def _extract_number(column_name: str, pattern: str) -> Column:
    extracted = regexp_extract(column_name, rf"\A{pattern}\z", 1)
    return when(extracted != "", extracted.cast(_DECIMAL_TYPE))


def numeric_value(column_name: str) -> Column:
    """Parse a lab result as a decimal. Return null for values such as ``Negative``, ``<0.5`` and ``4,7``."""
    return _extract_number(column_name, rf" *(-?{_NUMBER_PATTERN}) *")


def range_bounds(column_name: str) -> Column:
    """Parse a reference range into a struct of bounds.

    ``a-b`` is inclusive, while ``<b`` and ``>a`` are exclusive. All bounds are null for any other format.
    """
    return struct(
        _extract_number(
            column_name, rf" *({_NUMBER_PATTERN}) *- *{_NUMBER_PATTERN} *"
        ).alias("at_least"),
        _extract_number(
            column_name, rf" *{_NUMBER_PATTERN} *- *({_NUMBER_PATTERN}) *"
        ).alias("at_most"),
        _extract_number(column_name, rf"> *({_NUMBER_PATTERN}) *").alias("above"),
        _extract_number(column_name, rf"< *({_NUMBER_PATTERN}) *").alias("below"),
    )


def abnormal_flag(value: Column, bounds: Column) -> Column:
    """Return ``low`` or ``high`` for an out-of-range value, or null if it is normal or cannot be evaluated."""
    is_low = (value < bounds["at_least"]) | (value <= bounds["above"])
    is_high = (value > bounds["at_most"]) | (value >= bounds["below"])
    return when(is_low, "low").when(is_high, "high")
