"""Prediction archive maintenance: run correction and compaction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_date

from holdfast.schema import KEY, PREDICTION, PREDICTION_SCHEMA
from holdfast.sinks.archive import PredictionArchive, archive_name
from holdfast.sinks.files import overwrite_partitions


def correct_run(archive: PredictionArchive, run_ts: datetime) -> int:
    """Rewrite a run without duplicate rows or null customer IDs, and return the new row count."""
    corrected = archive.read_run(run_ts).filter(col(KEY).isNotNull()).distinct()
    return archive.put(corrected, run_ts)


def summarize_archive(archive: PredictionArchive) -> DataFrame:
    """Return the archive name, row count and predicted churn count for each stored run."""
    return (
        archive.read()
        .groupBy("run_ts")
        .agg(
            count("*").alias("n_rows"), count_if(col(PREDICTION) == 1).alias("n_churn")
        )
        .select(
            "run_ts",
            archive_name(col("run_ts")).alias("archive_name"),
            "n_rows",
            "n_churn",
        )
    )


def compact_archive(archive: PredictionArchive, path: str) -> DataFrame:
    """Compact the archive into a typed table partitioned by `run_date`; return the stored table.

    Identical rows are deduplicated, with their count stored in `n_copies`.
    """
    history = (
        archive.read()
        .groupBy("run_ts", *PREDICTION_SCHEMA.names, "label_only")
        .agg(count("*").alias("n_copies"))
    )
    output = history.select(
        "run_ts", to_date("run_ts").alias("run_date"), *history.columns[1:]
    )
    return overwrite_partitions(output, path, "run_date")
