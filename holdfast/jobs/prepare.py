"""Preprocess a raw customer file into a feature file."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from holdfast.features.feature_file import write_feature_file
from holdfast.features.fit import FeatureFit
from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.operators.dedup import keep_first
from holdfast.schema import KEY, ROW_ID
from holdfast.scratch import materialize, scratch_scope
from holdfast.sources.csv_files import Paths, read_customer_file, read_header

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableShape:
    """Row and column counts of the data processed by a stage."""

    n_rows: int
    n_cols: int


@dataclass(frozen=True)
class Prepared:
    """The feature file path, the input and output shapes, and the feature fit that was applied."""

    path: str
    raw: TableShape
    features: TableShape
    fit: FeatureFit


def prepare_file(
    spark: SparkSession,
    raw_paths: Paths,
    features_path: str,
    fit: FeatureFit | None = None,
    keep_spelling: bool = False,
) -> Prepared:
    """Keep each customer's first record, clean, encode and scale it, and write the feature CSV.

    Categories and ranges are fitted on the deduplicated records, unless a saved `fit` is passed to
    keep features comparable across files. The raw file is read once and shuffled once. A .csv
    extension is added to the output path if missing. Column names are lowercased, unless
    `keep_spelling` is set when creating a new fit, which preserves the source header's case.
    """
    path = features_path.rstrip("/").removesuffix(".csv") + ".csv"
    records = read_customer_file(spark, raw_paths)
    deduped = keep_first(records, [KEY], ROW_ID, _n_copies=count("*")).drop(ROW_ID)
    with scratch_scope(spark):
        if fit is None:
            deduped = materialize(deduped)
            fit = FeatureFit.of(deduped.drop("_n_copies"), CUSTOMER_ROLES)
            if keep_spelling:
                source_names = {
                    name.lower(): name for name in read_header(spark, raw_paths)
                }
                fit = replace(fit, spellings=source_names)
        # Count raw rows after the shuffle so that recomputed tasks cannot double-count them.
        metrics = Observation()
        n_rows = write_feature_file(
            deduped.observe(metrics, F.sum("_n_copies").alias("n")), fit, path
        )
    raw_size = TableShape(metrics.get["n"] or 0, len(records.columns) - 1)
    prepared = Prepared(
        path, raw_size, TableShape(n_rows, 1 + len(fit.feature_names)), fit
    )
    log.info("Prepared %s: raw %s, features %s", path, prepared.raw, prepared.features)
    return prepared
