"""Small synthetic datasets, files and models for the job tests."""

import csv
from datetime import datetime
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from holdfast.models.base import ModelInput, OutputKind
from holdfast.models.layered import LayeredModel
from holdfast.models.layers import Layer
from holdfast.session import create_local_df
from tests.awkward_data import make_customer

RUN_TS = datetime(2025, 3, 9, 2, 30, 5)

# After deduplication and min-max scaling, the tenures are 0, 0.5 and 1.
CUSTOMERS = [
    make_customer(customerid="007", tenure="10"),
    make_customer(customerid="7", tenure="20", contract="Two year"),
    make_customer(customerid="007", tenure="999", contract="Discarded"),
    make_customer(customerid=" x ", tenure="30"),
    make_customer(customerid=None, tenure=" "),
]
PREDICTIONS = [(None, 0, None), (" x ", 1, 1.0), ("007", 0, 0.0), ("7", 0, 0.5)]


def create_tenure_model() -> LayeredModel:
    """Create a model that returns the scaled tenure as its probability."""
    inputs = [ModelInput("tenure", "tenure", low=0.0, high=100.0)]
    layer = Layer("linear", np.ones((1, 1)), np.zeros(1))
    return LayeredModel("tenure", OutputKind.SCORE, 0.5, inputs, [layer])


def write_csv_file(path: Path, rows: list[dict]) -> str:
    """Write a single plain CSV file, as an upstream system would, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def table(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name, filling missing columns with null."""
    return create_local_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )
