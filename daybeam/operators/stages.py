"""Spark ML feature transformers that can be persisted as part of a pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from daybeam.functions import features
from daybeam.functions.columns import drop_columns, numeric_columns, quoted
from daybeam.schema import ID, PREDICTION, TARGET
from daybeam.sources.files import escape_glob


class FeatureAdder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds time features, then interaction features."""

    timeFeatures = Param(
        Params._dummy(),
        "timeFeatures",
        "cyclic, calendar or none",
        TypeConverters.toString,
    )
    monthPeriod = Param(
        Params._dummy(),
        "monthPeriod",
        "period of the cyclic month",
        TypeConverters.toFloat,
    )
    interactions = Param(
        Params._dummy(),
        "interactions",
        "interactions to add",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        timeFeatures: str = "cyclic",
        monthPeriod: float = 1,
        interactions: Sequence[str] = tuple(features.INTERACTIONS),
    ):
        super().__init__()
        self._set(
            timeFeatures=timeFeatures,
            monthPeriod=monthPeriod,
            interactions=interactions,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        match self.getOrDefault(self.timeFeatures):
            case "cyclic":
                feature_exprs = features.cyclic_encodings(
                    self.getOrDefault(self.monthPeriod)
                )
            case "calendar":
                feature_exprs = features.calendar_features()
            case "none":
                feature_exprs = {}
            case unknown:
                raise ValueError(f"unknown time features {unknown!r}")
        feature_exprs |= features.interactions(self.getOrDefault(self.interactions))
        return dataset.withColumns(feature_exprs) if feature_exprs else dataset


class ColumnDropper(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Drops columns. Duplicate names are allowed; unknown names raise an error."""

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_columns(dataset, self.getInputCols())


class ConstantFiller(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with a constant in all numeric columns except the label and the request id."""

    value = Param(Params._dummy(), "value", "replaces nulls", TypeConverters.toFloat)

    def __init__(self, value: float = 0.0):
        super().__init__()
        self._set(value=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = numeric_columns(dataset, exclude=[TARGET, ID])
        return dataset.fillna(
            self.getOrDefault(self.value), subset=list(map(quoted, input_cols))
        )


class Clipper(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Sets small and negative predictions to 0."""

    below = Param(
        Params._dummy(), "below", "the least prediction kept", TypeConverters.toFloat
    )

    def __init__(self, below: float = features.CLIP_BELOW):
        super().__init__()
        self._set(below=below)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            PREDICTION, features.clip_predictions(below=self.getOrDefault(self.below))
        )


class TableModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose fitted state is a DataFrame, ``table``, persisted alongside its parameters."""

    def __init__(self, table: DataFrame | None = None):
        super().__init__()
        self.table = table

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves both the parameters and the table."""
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a model saved by :meth:`write`."""
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.table.write.parquet(f"{path}/table")
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(escape_glob(f"{path}/table"))
        return model
