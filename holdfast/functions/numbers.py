"""Numeric parsing and scaling. Invalid values return null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, nanvl, when

# Spark's cast alone is too lenient: it also accepts "NaN", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PADDED_DECIMAL = rf"^\s*{DECIMAL_PATTERN}\s*\z"

Bound = Column | float | None


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and padding; null if invalid."""
    # x % inf is x, or NaN on overflow. Unlike `finite_or_null`, this parses the text only once.
    number = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(_PADDED_DECIMAL), number)


def parse_integer(text: Column) -> Column:
    """Parse a number and truncate toward zero ("12.7" becomes 12); null on 32-bit overflow."""
    return when(text.rlike(_PADDED_DECIMAL), text.try_cast("double").try_cast("int"))


def min_max_scale(value: Column, low: Bound, high: Bound) -> Column:
    """Return (value - low) / (high - low), unclipped, if high > low; else the unscaled value."""
    low = lit(low).cast("double")
    high = lit(high).cast("double")
    has_range = high > low
    shift = when(has_range, low).otherwise(0.0)
    span = when(has_range, high - low).otherwise(1.0)
    return (value - shift) / span


def floor_as_double(value: Column) -> Column:
    """Floor a double of any magnitude. Spark's built-in floor is limited to the bigint range."""
    return when(F.abs(value) < 2.0**52, floor(value).cast("double")).otherwise(value)
