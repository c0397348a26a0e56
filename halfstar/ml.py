"""The additive model as a `pyspark.ml` stage, for categorical features and a numeric label."""

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasRegParam,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from halfstar.functions.ratings import is_finite
from halfstar.operators.effects import fit
from halfstar.operators.model import STANDARD_EFFECTS, Effect, EffectsModel
from halfstar.sources.models import load_model, save_model


class _AdditiveEffectsParams(HasInputCols, HasLabelCol, HasPredictionCol, HasRegParam):
    def __init__(self) -> None:
        super().__init__()
        keys = [effect.key for effect in STANDARD_EFFECTS]
        self._setDefault(inputCols=keys, labelCol="rating", regParam=0.0)


class AdditiveEffectsModel(Model, _AdditiveEffectsParams, MLReadable, MLWritable):
    """Model that adds a prediction column; `fitted` holds the global mean and the effect tables."""

    def __init__(self, fitted: EffectsModel) -> None:
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self.fitted.prediction().alias(self.getPredictionCol())
        return self.fitted.attach(dataset).select(*dataset.columns, prediction)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.fitted, f"{path}/effects")


class _ModelReader(MLReader):
    def load(self, path: str) -> AdditiveEffectsModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = AdditiveEffectsModel(load_model(self.sparkSession, f"{path}/effects"))
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


class AdditiveEffects(
    Estimator, _AdditiveEffectsParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits an effect for each of `inputCols` in order, with shrinkage `regParam`.

    Rows without a finite label are skipped, and null is treated as its own category.
    """

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        labelCol: str = "rating",
        predictionCol: str = "prediction",
        regParam: float = 0.0,
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> AdditiveEffectsModel:
        label = self.getLabelCol()
        effects = [Effect(key, key, nullable=True) for key in self.getInputCols()]
        fitted = fit(
            dataset.where(is_finite(label)), self.getRegParam(), effects, label
        )
        return self._copyValues(AdditiveEffectsModel(fitted))
