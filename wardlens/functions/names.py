"""Name formatting and normalization. Reports handle null name parts differently, hence three concatenation variants."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    translate,
    trim,
    when,
)


def full_name() -> Column:
    """Concatenate first and last name, returning null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def join_non_null_name_parts() -> Column:
    """Concatenate the non-null name parts, returning an empty string if both are null."""
    return concat_ws(" ", "first_name", "last_name")


def full_name_with_blanks() -> Column:
    """Concatenate first and last name, treating nulls as empty strings and always keeping the separating space."""
    return concat_ws("", "first_name", lit(" "), "last_name")


def normalize_for_matching(column_name: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters for matching. Non-ASCII letters keep their case."""
    text = trim(column_name)
    # ``lower`` is several times faster than ``translate`` and is equivalent for ASCII-only strings.
    is_ascii = octet_length(column_name) == length(column_name)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
