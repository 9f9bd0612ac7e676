"""Column roles and the rules for cleaning and encoding raw values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from holdfast import schema
from holdfast.functions.numbers import finite_or_null, parse_integer, parse_number
from holdfast.functions.text import named, recode, remove_spaces

UnknownValuePolicy = Literal["number", "keep", "error"]


@dataclass(frozen=True)
class ColumnRoles:
    """Preprocessing configuration for a table. Columns without a role pass through unchanged.

    Attributes:
        key: Entity identifier, used as the deduplication key.
        order: Ordering column for deduplication; the row with the lowest value is kept.
        integers: String columns to parse as integers.
        decimals: String columns to parse as decimal numbers.
        spaced: Numeric columns whose spaces are removed before parsing, as in "1 234.50".
        synonyms: Per-column mapping from synonym to canonical value.
        codes: Per-column mapping from canonical value to integer code.
        categories: Columns to one-hot encode.
        scaled: Columns to min-max scale.
    """

    key: str
    order: str
    integers: Sequence[str] = ()
    decimals: Sequence[str] = ()
    spaced: Sequence[str] = ()
    synonyms: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    codes: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    categories: Sequence[str] = ()
    scaled: Sequence[str] = ()

    def text(self, column: str) -> Column:
        """Return the raw string, with spaces removed if the column is in `spaced`."""
        return remove_spaces(named(column)) if column in self.spaced else named(column)

    def number(self, column: str) -> Column:
        """Parse a column as int or double. Blank, malformed and non-finite values become null."""
        if column in self.integers:
            return parse_integer(self.text(column))
        if column in self.decimals:
            return parse_number(self.text(column))
        return finite_or_null(named(column).cast("double"))

    def standardized(self, column: str) -> Column:
        """Replace each synonym with its canonical value."""
        return recode(named(column), self.synonyms.get(column, {}), named(column))

    def words(self, column: str) -> dict[str, int]:
        """Return the value-to-code mapping of an encoded column, including synonyms."""
        codes = self.codes[column]
        synonyms = self.synonyms.get(column, {})
        synonym_codes = {
            synonym: codes[canonical]
            for synonym, canonical in synonyms.items()
            if canonical in codes
        }
        return {**codes, **synonym_codes}

    def encoded_text(self, column: str) -> Column:
        """Encode known values as numeric strings, preserving unmapped values for inspection."""
        string_codes = {value: str(code) for value, code in self.words(column).items()}
        return recode(
            named(column),
            {**self.synonyms.get(column, {}), **string_codes},
            named(column),
        )

    def cleaned(self, column: str, unknown: UnknownValuePolicy) -> Column:
        """Clean a column according to its role. See `clean` for the `unknown` policies."""
        raw = named(column)
        if column in (*self.integers, *self.decimals, *self.scaled):
            return self.number(column)
        if column not in self.codes:
            return self.standardized(column)
        if unknown == "keep":
            return self.encoded_text(column)
        if unknown == "number":
            return recode(raw, self.words(column), parse_integer(raw))
        error_expr = raise_error(concat(lit(f"unknown value in {column}: "), raw))
        return recode(raw, self.words(column), when(raw.isNotNull(), error_expr))

    def model_value(self, column: str) -> Column:
        """Return a column as an unscaled model input. Unmapped values are parsed as numbers."""
        if column in self.codes:
            return recode(
                named(column), self.words(column), parse_number(named(column))
            )
        return self.number(column).cast("double")

    def clean(self, df: DataFrame, unknown: UnknownValuePolicy = "number") -> DataFrame:
        """Clean every column in a single projection, without dropping rows.

        `unknown` controls unmapped values in encoded columns: 'number' parses them as integers
        (null on failure), 'keep' preserves them in a string column, and 'error' fails the job.
        """
        return df.select(
            *[self.cleaned(name, unknown).alias(name) for name in df.columns]
        )

    def is_unmapped(self, column: str) -> Column:
        """Check whether an encoded column's value has no mapping. Null input yields null."""
        return ~col(column).isin(*self.words(column))


# Maps the billing export's values to the encodings the models were trained on.
CUSTOMER_ROLES = ColumnRoles(
    key=schema.KEY,
    order=schema.ROW_ID,
    integers=("seniorcitizen", "tenure"),
    decimals=("monthlycharges", "totalcharges"),
    spaced=("totalcharges",),
    synonyms={
        "multiplelines": {"No phone service": "No"},
        **dict.fromkeys(schema.ADD_ONS, {"No internet service": "No"}),
    },
    codes={
        "gender": {"Male": 0, "Female": 1},
        **dict.fromkeys(schema.FLAGS, {"No": 0, "Yes": 1}),
    },
    categories=schema.CATEGORIES,
    scaled=schema.MEASURES,
)
