"""Report padding for groups that have no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.schema import STRING, struct
from holdfast.session import create_local_df


def fill_missing_groups(
    report_df: DataFrame, group_col: str, groups: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Return report rows for all `groups`, even empty ones, with nulls in `zero` columns as 0."""
    groups_df = create_local_df(
        report_df.sparkSession,
        [(group,) for group in groups],
        struct(**{group_col: STRING}),
    )
    return groups_df.join(report_df, group_col, "left").fillna(0, list(zero))
