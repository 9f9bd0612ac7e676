"""Exception types for expected job failures."""

from collections.abc import Iterable


class HoldfastError(Exception):
    """Base class for all input and output errors raised by this package."""


class MissingInputError(HoldfastError):
    """A required file, directory or model is missing or unreadable."""


class MissingColumnsError(HoldfastError):
    """A table is missing required columns."""


class ModelError(HoldfastError):
    """A model is malformed or failed on its input rows."""


class SinkWriteError(HoldfastError):
    """Predictions could not be written to a configured sink."""


class StageFailedError(HoldfastError):
    """A stage of a scoring run failed after exhausting its retries."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_label: str
) -> None:
    """Raise `MissingColumnsError` listing any missing `required` columns (case-insensitive)."""
    available = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise MissingColumnsError(
            f"{table_label} lacks the column(s) {', '.join(missing)}"
        )
