"""Exact, case-sensitive string operations on raw text."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, translate, trim, when


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def remove_spaces(text: Column) -> Column:
    """Remove all spaces (U+0020), including inner ones. Tabs and other whitespace are kept."""
    return replace(text, lit(" "), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only spaces (U+0020). Null input returns null."""
    return trim(text) == ""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def recode(text: Column, mapping: Mapping[str, object], default: Column) -> Column:
    """Look up the text in `mapping` by exact match, falling back to `default`."""
    cases = None
    for key, value in mapping.items():
        cases = (
            when(text == key, value)
            if cases is None
            else cases.when(text == key, value)
        )
    return default if cases is None else cases.otherwise(default)


def indicator(text: Column, category: str) -> Column:
    """Return 1 if the text equals `category` and 0 otherwise, including for null."""
    return text.eqNullSafe(category).cast("int")
