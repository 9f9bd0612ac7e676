"""Prediction archive: one CSV with a header per run, named by the run's UTC timestamp."""

import re
import uuid
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    substring_index,
    to_timestamp_ntz,
    translate,
)
from pyspark.sql.types import StructType

from holdfast import storage
from holdfast.errors import MissingInputError
from holdfast.schema import KEY, PREDICTION, PREDICTION_SCHEMA, PROBABILITY, STRING
from holdfast.sinks.files import repartition_for_write, write_and_count, write_csv
from holdfast.sources.csv_files import CSV_DIALECT, read_csv_as
from holdfast.sources.labels import STRING_LABEL_SCHEMA, with_typed_labels

# Example archive name: predictions/predictions_20250131_174502.csv.
FOLDER = "predictions"
_FILE_NAME = "predictions_%s.csv"
_FILE_PATTERN = r"predictions_(\d{8}_\d{6})\.csv"
_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
_MANIFESTS = "manifests"


def format_run_timestamp(run_ts: datetime) -> str:
    """Format a run timestamp for use in file names."""
    return run_ts.strftime(_TIMESTAMP_FORMAT)


def archive_name(run_ts: Column) -> Column:
    """Return the archive name for a run timestamp."""
    return concat(lit(f"{FOLDER}/"), _file_name(run_ts))


@dataclass(frozen=True)
class PredictionArchive:
    """Versioned archive of prediction runs stored under `root`.

    Tasks write each version of a run directly to its final location, so data is never moved. A
    version is committed once a manifest in `manifests` records its folder and schema, so an
    interrupted write leaves either the old run or the new one. A single run is written to a
    subfolder under its archive name, and a batch of runs to a `runs-*` folder. Previous versions
    are retained.

    CSV files written by external programs are also read if they follow the archive naming scheme.
    """

    spark: SparkSession
    root: str

    @property
    def folder(self) -> str:
        return storage.join(self.root, FOLDER)

    def put(self, predictions: DataFrame, run_ts: datetime) -> int:
        """Archive one run, replacing only that run, and return its row count.

        `predictions` may be derived from the archived run that it replaces.
        """
        name = _FILE_NAME % format_run_timestamp(run_ts)
        output_df = predictions.select(*_output_columns(predictions))
        run_path = storage.join(self.folder, name)
        version = uuid.uuid4().hex
        is_external_file = storage.is_file(self.spark, run_path)
        folder = f"runs-{version}/{name}" if is_external_file else f"{name}/{version}"
        n_rows = write_csv(output_df, storage.join(self.folder, folder))
        self._commit({name: folder}, output_df.schema)
        return n_rows

    def put_runs(self, runs: DataFrame) -> int:
        """Archive every `run_ts` in `runs` in a single job and commit, and return the row count."""
        columns = _output_columns(runs)
        version = f"runs-{uuid.uuid4().hex}"
        repartitioned_df = repartition_for_write(
            runs.select("run_ts", *columns), "run_ts"
        )
        output_df = repartitioned_df.select(
            *columns, _file_name(col("run_ts")).alias("file")
        )
        path = storage.join(self.folder, version)
        n_rows = write_and_count(
            output_df,
            lambda writer: writer.partitionBy("file").csv(path, **CSV_DIALECT),
        )
        partition_dirs = [
            entry.name
            for entry in storage.list_entries(self.spark, path)
            if entry.is_folder
        ]
        folders = {
            name.removeprefix("file="): f"{version}/{name}" for name in partition_dirs
        }
        self._commit(folders, output_df.drop("file").schema)
        return n_rows

    def run_times(self) -> list[datetime]:
        """Return the timestamps of all archived runs in ascending order."""
        timestamps = (re.fullmatch(_FILE_PATTERN, name)[1] for name in self._runs())
        return sorted(
            datetime.strptime(ts_str, _TIMESTAMP_FORMAT) for ts_str in timestamps
        )

    def read(self) -> DataFrame:
        """Read all runs, returning `run_ts`, the prediction columns and `label_only`.

        Runs from models without probabilities have two columns and are flagged `label_only`.
        If any run has string labels, all labels are cast to string.
        """
        paths_by_layout = defaultdict(list)
        for path, layout in self._runs().values():
            paths_by_layout[layout].append(path)
        dfs = [
            layout.scan(self.spark, paths) for layout, paths in paths_by_layout.items()
        ]
        dfs = dfs or [_Layout(PREDICTION_SCHEMA).scan(self.spark, [])]
        if any(df.schema[PREDICTION].dataType == STRING for df in dfs):
            dfs = [
                df.withColumn(PREDICTION, col(PREDICTION).cast(STRING)) for df in dfs
            ]
        return reduce(DataFrame.union, map(_to_common_schema, dfs))

    def read_run(self, run_ts: datetime) -> DataFrame:
        """Read one run with its original two- or three-column schema."""
        name = _FILE_NAME % format_run_timestamp(run_ts)
        runs = self._runs()
        if name not in runs:
            raise MissingInputError(f"the archive {self.root} has no run {name}")
        path, layout = runs[name]
        return layout.scan(self.spark, [path]).drop("run_ts")

    def _runs(self) -> dict[str, tuple[str, "_Layout"]]:
        """Map each run name to the path and layout of its latest version."""
        runs = {}
        for manifest_path in self._manifests():
            manifest = storage.read_json(self.spark, manifest_path)
            layout = _Layout(StructType.fromJson(manifest["schema"]))
            for name, folder in manifest["runs"].items():
                runs[name] = storage.join(self.folder, folder), layout
        for entry in storage.list_entries(self.spark, self.folder):
            is_external = entry.name not in runs and re.fullmatch(
                _FILE_PATTERN, entry.name
            )
            if is_external and (layout := _Layout.of_foreign(self.spark, entry.path)):
                runs[entry.name] = entry.path, layout
        return runs

    def _manifests(self) -> list[str]:
        entries = storage.list_entries(self.spark, storage.join(self.root, _MANIFESTS))
        return sorted(entry.path for entry in entries if entry.name[0].isdigit())

    def _commit(self, folders: dict[str, str], schema: StructType) -> None:
        name = f"{len(self._manifests()):08d}-{uuid.uuid4().hex}.json"
        manifest = {"runs": folders, "schema": schema.toNullable().jsonValue()}
        storage.commit_json(
            self.spark, storage.join(self.root, _MANIFESTS), name, manifest
        )


@dataclass(frozen=True)
class _Layout:
    """Schema of archived files. For external files, the label type is inferred on read."""

    schema: StructType
    is_foreign: bool = False

    @classmethod
    def of_foreign(cls, spark: SparkSession, path: str) -> "_Layout | None":
        """Infer the layout of an external run from its CSV header.

        Return None if there is no non-empty part file, e.g. after an interrupted first write.
        """
        for part_file in storage.list_entries(spark, path):
            if part_file.size and part_file.name.endswith(".csv"):
                has_probability = (
                    PROBABILITY in storage.first_line(spark, part_file.path).lower()
                )
                return cls(
                    STRING_LABEL_SCHEMA if has_probability else STRING_LABEL_SCHEMA[:2],
                    is_foreign=True,
                )
        return None

    def scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read the files and add `run_ts`, parsed from the last archive name in each file path."""
        ts_str = regexp_extract("_metadata.file_path", f".*{_FILE_PATTERN}", 1)
        run_ts = to_timestamp_ntz(ts_str, lit("yyyyMMdd_HHmmss"))
        df = read_csv_as(spark, paths, self.schema, mode="FAILFAST").withColumn(
            "run_ts", run_ts
        )
        return with_typed_labels(df) if self.is_foreign else df


def _to_common_schema(rows: DataFrame) -> DataFrame:
    label_only = PROBABILITY not in rows.columns
    probability = (
        lit(None).cast("double").alias(PROBABILITY) if label_only else PROBABILITY
    )
    label_only_col = lit(label_only).alias("label_only")
    return rows.select(
        "run_ts", col(KEY).alias(KEY), PREDICTION, probability, label_only_col
    )


def _output_columns(predictions: DataFrame) -> list[str]:
    key_col = next((name for name in predictions.columns if name.lower() == KEY), KEY)
    return [key_col, PREDICTION, *({PROBABILITY} & set(predictions.columns))]


def _file_name(run_ts: Column) -> Column:
    # Avoid date_format: it converts through the session time zone and shifts times in a DST gap.
    ts_str = translate(substring_index(run_ts.cast("string"), ".", 1), " -:", "_")
    prefix, suffix = _FILE_NAME.split("%s")
    return concat(lit(prefix), ts_str, lit(suffix))
