"""Fit one-hot encoding and min-max scaling on a table, and apply them to the same or new data."""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    inline,
    lit,
    when,
)

from holdfast import storage
from holdfast.errors import MissingInputError, require_columns
from holdfast.features.roles import ColumnRoles
from holdfast.functions.arrays import total
from holdfast.functions.numbers import min_max_scale
from holdfast.functions.text import named
from holdfast.operators.dedup import keep_first
from holdfast.operators.skew import MAX_BROADCAST_BYTES
from holdfast.schema import INT, STRING, struct
from holdfast.session import create_local_df


class Indicator(NamedTuple):
    """A one-hot feature `name` that is 1 when `column` equals `category` and 0 otherwise."""

    column: str
    category: str
    name: str


@dataclass(frozen=True)
class FeatureFit:
    """Fitted preprocessing state needed to reproduce the same features in the same order.

    Attributes:
        plain: Non-indicator feature columns, in table order.
        ranges: Min and max of each scaled column; both None if the column has no values.
        categories: Distinct values of each categorical column, in code-point order. They make up
            the feature file header, so a fit is about as large as that header.
        spellings: Output column names, where they differ from the names in `roles`.
    """

    roles: ColumnRoles
    plain: list[str]
    ranges: dict[str, list[float | None]]
    categories: dict[str, list[str]]
    spellings: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, roles: ColumnRoles) -> "FeatureFit":
        """Fit on rows that are already deduplicated, in one pass and one small shuffle."""
        require_columns(
            df.columns, [*roles.categories, *roles.scaled], "the table to fit on"
        )
        stats = _compute_fit_statistics(df, roles).collect()
        levels = sorted(
            (row.column, row.category) for row in stats if row.column is not None
        )
        global_ranges = next((row.ranges for row in stats if row.column is None), None)
        return cls(
            roles,
            plain=_non_categorical_columns(df, roles),
            ranges=dict(
                zip(roles.scaled, global_ranges or [[None, None]] * len(roles.scaled))
            ),
            categories={
                name: [category for column, category in levels if column == name]
                for name in roles.categories
            },
        )

    @classmethod
    def of_raw(cls, df: DataFrame, roles: ColumnRoles) -> "FeatureFit":
        """Fit on the first row per key, shuffling only the columns needed for the statistics."""
        required_cols = [roles.key, roles.order, *roles.categories, *roles.scaled]
        deduped_df = keep_first(
            df.select(*map(named, required_cols)), [roles.key], roles.order
        )
        return replace(
            cls.of(deduped_df, roles), plain=_non_categorical_columns(df, roles)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureFit":
        """Load a fit written by `save`."""
        if not storage.exists(spark, path):
            raise MissingInputError(f"no saved fit at {path}")
        data = storage.read_json(spark, path)
        roles = ColumnRoles(**data["roles"])
        spellings = data.get("spellings", {})
        return cls(roles, data["plain"], data["ranges"], data["categories"], spellings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fit and its feature order as JSON."""
        storage.write_json(
            spark, path, {**asdict(self), "features": self.feature_names}
        )

    @cached_property
    def indicators(self) -> list[Indicator]:
        """The indicators in order, named column_value with spaces replaced by underscores.

        Spark column names are case-insensitive, so names that collide ignoring case get a suffix
        (__2, __3, ...).
        """
        used_names = {
            _fold_case(name) for name in (self.roles.key, self.roles.order, *self.plain)
        }
        result = []
        for column, categories in self.categories.items():
            for category in categories:
                base_name = f"{self.spelled(column)}_{category.replace(' ', '_')}"
                candidates = (
                    base_name if i == 1 else f"{base_name}__{i}" for i in count(1)
                )
                name = next(
                    name for name in candidates if _fold_case(name) not in used_names
                )
                used_names.add(_fold_case(name))
                result.append(Indicator(column, category, name))
        return result

    @property
    def feature_names(self) -> list[str]:
        """The feature column names in order, excluding the key."""
        return [
            *map(self.spelled, self.plain),
            *(indicator.name for indicator in self.indicators),
        ]

    def spelled(self, column: str) -> str:
        """Return the output name of a raw column."""
        return self.spellings.get(column, column)

    def feature(self, column: str) -> Column:
        """Clean a raw column and scale it if configured. Out-of-range values are not clipped."""
        value = self.roles.cleaned(column, unknown="keep")
        return (
            min_max_scale(value, *self.ranges[column])
            if column in self.ranges
            else value
        )

    def plain_features(self) -> list[Column]:
        """Return the key and non-indicator features, aliased to their output names."""
        features = [self.feature(name).alias(self.spelled(name)) for name in self.plain]
        return [named(self.roles.key).alias(self.spelled(self.roles.key)), *features]

    def with_category_numbers(self, df: DataFrame) -> DataFrame:
        """Add a category index for each categorical column. Null or unseen values get null.

        Uses one lookup join per column, so the query plan does not grow with cardinality.
        """
        required_cols = [self.roles.key, *self.plain, *self.categories]
        require_columns(df.columns, required_cols, "the table to prepare")
        for column, categories in self.categories.items():
            schema = struct(**{_category_index_name(column): INT, "_category": STRING})
            lookup_df = create_local_df(df.sparkSession, enumerate(categories), schema)
            if (
                sum(len(category.encode()) + 16 for category in categories)
                <= MAX_BROADCAST_BYTES
            ):
                lookup_df = broadcast(lookup_df)
            join_condition = _cast_to_string(column) == col("_category")
            df = df.join(lookup_df, join_condition, "left").drop("_category")
        return df

    def indicator_cells(self, zeros: Callable[[Column], Column], one: Column) -> Column:
        """Build the concatenated one-hot encoding of a row, padding with runs of zeros.

        Requires the index columns added by `with_category_numbers`.
        """
        encodings = []
        for column, categories in self.categories.items():
            index = named(_category_index_name(column))
            n_categories = lit(len(categories))
            one_hot = concat(zeros(index), one, zeros(n_categories - index - 1))
            encodings.append(coalesce(one_hot, zeros(n_categories)))
        return concat(zeros(lit(0)), *encodings)

    def n_unseen(self) -> Column:
        """Count each row's non-null unseen categories, for use as an `extra` column."""
        return total(
            (
                named(column).isNotNull() & named(_category_index_name(column)).isNull()
            ).cast("int")
            for column in self.categories
        )

    def transform_packed(self, df: DataFrame, *extra: Column | str) -> DataFrame:
        """Return the key, non-indicator features, an `indicators` array and any `extra` columns.

        Null or unseen categories are encoded as all zeros.
        """
        indicator_array = self.indicator_cells(
            lambda n: array_repeat(lit(0), n), array(lit(1))
        )
        indexed_df = self.with_category_numbers(df)
        return indexed_df.select(
            *self.plain_features(), indicator_array.alias("indicators"), *extra
        )

    def transform(self, df: DataFrame, *extra: Column | str) -> DataFrame:
        """Like `transform_packed`, but return a named column per indicator."""
        index_counters = {column: count() for column in self.categories}
        indicator_cols = [
            named(_category_index_name(column))
            .eqNullSafe(next(index_counters[column]))
            .cast("int")
            .alias(name)
            for column, _, name in self.indicators
        ]
        return self.with_category_numbers(df).select(
            *self.plain_features(), *indicator_cols, *extra
        )


def _category_index_name(column: str) -> str:
    return f"_number_of_{column}"


def _non_categorical_columns(df: DataFrame, roles: ColumnRoles) -> list[str]:
    excluded_cols = (roles.key, roles.order, *roles.categories)
    return [name for name in df.columns if name not in excluded_cols]


def _compute_fit_statistics(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per (column, category), plus a null-keyed row holding the global ranges."""
    numeric_aliases = [f"number_{i}" for i in range(len(roles.scaled))]
    levels = [
        when(
            named(name).isNotNull(),
            F.struct(
                lit(name).alias("column"), _cast_to_string(name).alias("category")
            ),
        )
        for name in roles.categories
    ]
    global_group_key = lit(None).cast("struct<column: string, category: string>")
    ranges = array(*[array(F.min(name), F.max(name)) for name in numeric_aliases])
    return (
        df.select(
            array(global_group_key, *levels).alias("levels"),
            *[
                roles.number(name).cast("double").alias(alias)
                for name, alias in zip(roles.scaled, numeric_aliases)
            ],
        )
        .select(inline("levels"), *numeric_aliases)
        .groupBy("column", "category")
        .agg(ranges.alias("ranges"))
    )


def _cast_to_string(column: str) -> Column:
    return named(column).cast("string")


def _fold_case(name: str) -> str:
    return name.upper().casefold()
