"""A ``pyspark.ml`` estimator and model over the pilot-and-one-step quantile fit.

``QuantileRegression(featuresCol="x", labelCol="y", taus=[0.5]).fit(df)`` takes
a DataFrame whose features column is an ``array<double>`` or an ML vector (the
intercept, if wanted, included as a column of ones) and returns a model whose
``transform`` adds one prediction column per quantile level.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfit.operators import fit as qf
from quantfit.operators.sampling import pilot_size, smallest_by


class _QuantileParams(HasFeaturesCol, HasLabelCol):
    taus = Param(Params._dummy(), "taus", "quantile levels in (0, 1)", typeConverter=TypeConverters.toListFloat)
    keyCol = Param(Params._dummy(), "keyCol", "row key hashed to draw the pilot (content hash if unset)",
                   typeConverter=TypeConverters.toString)
    predictionPrefix = Param(Params._dummy(), "predictionPrefix", "prefix of the prediction columns",
                             typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", taus=[0.5], predictionPrefix="prediction_q")


def _as_array(df: DataFrame, column: str):
    col = F.col(column)
    if isinstance(df.schema[column].dataType, VectorUDT):
        from pyspark.ml.functions import vector_to_array

        col = vector_to_array(col)
    return col


class QuantileRegression(Estimator, _QuantileParams):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", taus=None, keyCol=None,
                 predictionPrefix="prediction_q"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "QuantileRegressionModel":
        taus = [float(t) for t in self.getOrDefault(self.taus)]
        x = _as_array(dataset, self.getFeaturesCol())
        y = F.col(self.getLabelCol()).cast("double")
        key = (F.col(self.getOrDefault(self.keyCol)) if self.isSet(self.keyCol)
               else F.xxhash64(y, x))
        d = dataset.select(y.alias("y"), x.alias("x"), key.alias("_key")).filter(
            F.col("y").isNotNull() & F.col("x").isNotNull())
        d = d.withColumn("u", F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) / F.lit(float(1 << 30))).persist()
        try:
            p = len(d.select("x").first()["x"])
            pilot = smallest_by(d, "u", pilot_size, tie=("_key",)).select("y", "x")
            fits = {r["tau"]: r for r in qf.exact_fits(pilot, p, taus, inference=True).collect()}
            qf.require_fitted(fits.values(), "pilot")
            beta0 = {t: np.asarray(fits[t]["beta"]) for t in taus}
            h = {t: float(fits[t]["hs_h"]) for t in taus}
            step = qf.one_step(d.select("y", "x"), p, taus, beta0, h)
        finally:
            d.unpersist()
        coef = {t: [float(b) for b in step[t]["beta1"]] for t in taus}
        se = {t: [float(v) for v in np.sqrt(np.diag(step[t]["cov"]))] for t in taus}
        model = QuantileRegressionModel(coef, se)
        model._set(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(), taus=taus,
                   predictionPrefix=self.getOrDefault(self.predictionPrefix))
        return model


class QuantileRegressionModel(Model, _QuantileParams):
    def __init__(self, coefficients: dict | None = None, std_errors: dict | None = None):
        super().__init__()
        self.coefficients = coefficients or {}
        self.std_errors = std_errors or {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = _as_array(dataset, self.getFeaturesCol())
        prefix = self.getOrDefault(self.predictionPrefix)
        out = dataset
        for t, beta in sorted(self.coefficients.items()):
            fitted = sum((F.get(x, k) * F.lit(b) for k, b in enumerate(beta)), F.lit(0.0))
            out = out.withColumn(f"{prefix}{str(t).replace('.', '_')}", fitted)
        return out
