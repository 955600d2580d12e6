"""Strict parsers for numeric strings.

Spark's casts accept padding, 'NaN' and suffixes such as '5d'. Clients send all of those by
mistake, so each cast here is guarded by a regex that must match the entire string.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def parse_integer(text: Column, default: int | None = None) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. Return ``default`` for anything else."""
    value = F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_integer_between(
    text: Column, min_value: int, max_value: int = 2**63 - 1
) -> Column:
    """Parse an integer, returning null if it is outside the inclusive bounds."""
    value = text.try_cast("bigint")
    return F.when(
        value.between(min_value, max_value) & is_full_match(text, _INTEGER_PATTERN),
        value,
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return F.when(
        (F.abs(value) < math.inf) & is_full_match(text, NUMBER_PATTERN), value
    )
