"""Scoring with a Spark ML pipeline, entirely in the JVM."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from holdfast.functions.arrays import all_of
from holdfast.functions.text import named
from holdfast.models.base import ModelInput
from holdfast.schema import PREDICTION, PROBABILITY


@dataclass(frozen=True)
class PipelineClassifier:
    """A fitted pipeline that starts with a VectorAssembler and ends with a classifier.

    The assembler's input columns define the feature order. Labels come from the classifier.
    """

    pipeline: PipelineModel

    @property
    def inputs(self) -> list[ModelInput]:
        return [
            ModelInput.called(name) for name in self.pipeline.stages[0].getInputCols()
        ]

    def predict(
        self, df: DataFrame, feature_exprs: Mapping[str, Column], keep: Sequence[str]
    ) -> DataFrame:
        input_df = df.select(
            *keep, *[expr.alias(name) for name, expr in feature_exprs.items()]
        )
        # Missing features pass through as NaN; predictions for those rows are set to null below.
        scored_df = self.pipeline.transform(
            input_df, {self.pipeline.stages[0].handleInvalid: "keep"}
        )
        classifier = self.pipeline.stages[-1]
        outputs = {PREDICTION: col(classifier.getPredictionCol()).cast("int")}
        if classifier.hasParam("probabilityCol"):
            outputs[PROBABILITY] = vector_to_array(col(classifier.getProbabilityCol()))[
                1
            ]
        is_complete = all_of(named(name).isNotNull() for name in feature_exprs)
        return scored_df.select(
            *keep,
            *[when(is_complete, expr).alias(name) for name, expr in outputs.items()]
        )
