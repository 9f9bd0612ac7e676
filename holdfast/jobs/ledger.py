"""Durable checkpoints that track the completed stages of a run."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from holdfast import storage


@dataclass(frozen=True)
class StageCheckpointStore:
    """Stores a small JSON checkpoint per stage, written atomically once its output is complete.

    Each checkpoint includes a fingerprint of the output. If the output changes, for example when
    a later run reuses the path or a rewrite is interrupted, the stage is considered incomplete.
    """

    spark: SparkSession
    folder: str

    def record(self, stage: str, result: dict, output_path: str | None = None) -> None:
        """Write a checkpoint for `stage` with its result and output path."""
        checkpoint = {
            "result": result,
            "output": output_path,
            "files": self._fingerprint(output_path),
        }
        file_name = f"{stage}-{len(self._paths(stage)) + 1:04d}.json"
        storage.commit_json(self.spark, self.folder, file_name, checkpoint)

    def is_finished(self, stage: str) -> bool:
        """Check whether `stage` has completed and its output is unchanged."""
        checkpoint = self._entry(stage)
        return checkpoint is not None and checkpoint["files"] == self._fingerprint(
            checkpoint["output"]
        )

    def result(self, stage: str) -> dict:
        """Return the recorded result of `stage`, or an empty dict if it has no checkpoint."""
        checkpoint = self._entry(stage)
        return {} if checkpoint is None else checkpoint["result"]

    def _paths(self, stage: str) -> list[str]:
        files = storage.list_entries(self.spark, self.folder)
        return sorted(file.path for file in files if file.name.startswith(f"{stage}-"))

    def _entry(self, stage: str) -> dict | None:
        paths = self._paths(stage)
        return storage.read_json(self.spark, paths[-1]) if paths else None

    def _fingerprint(self, output_path: str | None) -> list[int] | None:
        return (
            None
            if output_path is None
            else storage.fingerprint(self.spark, output_path)
        )
