"""Split incoming data into accepted and quarantined records.

Both jobs write their two outputs as partitions of one table, in a single pass and commit, so every
row lands in exactly one output. Each partition directory can also be read as a standalone table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from holdfast.quality.validation import bad_columns
from holdfast.sinks.files import write_table
from holdfast.sources.csv_lines import UNREADABLE_STATUSES, parse_customer_lines


class IntakeResult(NamedTuple):
    """The accepted and quarantined records, as stored in the output table."""

    accepted: DataFrame
    quarantined: DataFrame


def load_reseller_lines(lines: DataFrame, path: str) -> IntakeResult:
    """Load lines as raw customer rows; quarantine malformed ones with file, line number and text."""
    is_malformed = col("status").isin(*UNREADABLE_STATUSES)
    parsed = parse_customer_lines(lines)
    records = parsed.withColumn("line_text", when(is_malformed, col("line_text")))
    accepted, quarantined = _split_and_write(records, is_malformed, path)
    malformed_lines = quarantined.select("file_name", "line_no", "status", "line_text")
    return IntakeResult(accepted.drop("line_text"), malformed_lines)


def quarantine_invalid(records: DataFrame, path: str) -> IntakeResult:
    """Write valid records as accepted; quarantine the rest unchanged, adding `bad_columns`."""
    validated = records.withColumn("bad_columns", bad_columns())
    accepted, quarantined = _split_and_write(validated, size("bad_columns") > 0, path)
    return IntakeResult(accepted.drop("bad_columns"), quarantined)


def _split_and_write(df: DataFrame, is_invalid: Column, path: str) -> IntakeResult:
    partition_value = when(is_invalid, "quarantined").otherwise("accepted")
    table = write_table(df.withColumn("verdict", partition_value), path, "verdict")
    return IntakeResult(
        accepted=table.filter(col("verdict") == "accepted").drop("verdict"),
        quarantined=table.filter(col("verdict") == "quarantined").drop("verdict"),
    )
