"""Lossless bit-packing of double columns that are nearly always 0 or 1, to reduce row size."""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, getbit, isnull, lit, when

from holdfast.functions.arrays import total
from holdfast.functions.text import named

_FLAGS_PER_WORD = 63


def pack_flags(df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Replace `flag_columns` with bitmasks, falling back to an array if a value is not 0 or 1."""
    for mask_col, fallback_col, names in _flag_groups(flag_columns):
        values = [named(name) for name in names]
        # A null or any value other than 0 or 1 makes the sum null, which triggers the fallback.
        bits = [when(x == 0, 0).when(x == 1, 1 << i) for i, x in enumerate(values)]
        df = (
            df.withColumn(mask_col, total([bit.cast("bigint") for bit in bits]))
            .withColumn(fallback_col, when(isnull(mask_col), array(*values)))
            .drop(*names)
        )
    return df


def unpack_flags(df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_flags`, appending them after the other columns."""
    for mask_col, fallback_col, names in _flag_groups(flag_columns):
        unpacked_columns = {
            name: coalesce(
                getbit(mask_col, lit(i)).cast("double"), col(fallback_col)[i]
            )
            for i, name in enumerate(names)
        }
        df = df.withColumns(unpacked_columns).drop(mask_col, fallback_col)
    return df


def _flag_groups(
    flag_columns: Sequence[str],
) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    for index, names in enumerate(batched(flag_columns, _FLAGS_PER_WORD)):
        yield f"_bits_{index}", f"_verbatim_{index}", names
