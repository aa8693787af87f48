"""Strict casting of strings to the types declared in the schema.

Spark's casts are lenient: they accept ``1e3`` as a decimal and ``2025-6`` as a date. Each value is therefore
validated against a regex for its type first, leaving the cast to check only numeric range and date validity.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, trim, when

from wardlens.sources.schema import AMOUNT, DATE, ID, INT, PRICE, TEXT, TIME

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    ID: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    PRICE: _DECIMAL_PATTERN,
    AMOUNT: _DECIMAL_PATTERN,
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def cast_text(text: Column, declared_type: str) -> Column:
    """Cast validated text to ``declared_type``, returning null if blank. String types pass through unchanged."""
    return text if declared_type == TEXT else trim(text).try_cast(declared_type)


def try_cast_text(text: Column, declared_type: str) -> Column:
    """Like :func:`cast_text`, but accept unvalidated text and return null if it is invalid for the type."""
    if declared_type == TEXT:
        return text
    return when(
        trim(text).rlike(rf"\A{_PATTERNS_BY_TYPE[declared_type]}\z"),
        cast_text(text, declared_type),
    )


def conforms_to_type(text: Column, declared_type: Column, max_length: Column) -> Column:
    """Check whether ``text`` satisfies a column's type and length limit.

    Both may vary by row, so a feed with mixed types can be validated in a single pass.
    """
    is_valid = (
        when(text.isNull(), True)
        .when(declared_type == TEXT, length(text) <= max_length)
        .when(trim(text) == "", True)
    )
    for data_type in _PATTERNS_BY_TYPE:
        is_valid = is_valid.when(
            declared_type == data_type, try_cast_text(text, data_type).isNotNull()
        )
    return is_valid
