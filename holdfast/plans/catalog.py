"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import (
    evaluation,
    preparation,
    quality,
    risk,
    scoring,
    steps,
    training,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public (spark, data_dir) query in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            steps,
            scoring,
            upkeep,
            quality,
            risk,
            evaluation,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(inspect.signature(function))
    }


def _is_query(signature: inspect.Signature) -> bool:
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
