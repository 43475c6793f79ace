"""Calibration of scores: an isotonic curve from predicted probability to observed rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE_SCHEMA = "P double, CALIBRATED double"


def fit_curve(scored: DataFrame, score: str = "P", label: str = "TARGET") -> DataFrame:
    """The never-falling curve (P, CALIBRATED) with the least squared error over the labelled rows of ``scored``.

    Rows are counted by score before the fit. Only the ends of the curve's level
    pieces come back, and their number grows with about the cube root of the rows.
    Without labelled rows the curve is empty.
    """
    rates = (
        scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).alias("P"))
        .agg(F.avg(label).alias("RATE"), F.count("*").cast("double").alias("ROWS"))
    )
    if rates.isEmpty():
        return scored.sparkSession.createDataFrame([], CURVE_SCHEMA)
    model = IsotonicRegression(featuresCol="P", labelCol="RATE", weightCol="ROWS").fit(rates)
    points = zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True)
    return scored.sparkSession.createDataFrame(list(points), CURVE_SCHEMA)


def calibrate(df: DataFrame, curve: DataFrame, score: str = "P") -> DataFrame:
    """Append ``CALIBRATED``: the curve at ``score``, linear between its points and level outside them.

    NULL where the score is NULL or the curve has no points.
    """
    points = curve.orderBy("P").toPandas()
    if points.empty:
        return df.withColumn("CALIBRATED", F.lit(None).cast("double"))
    at, value = points["P"].to_numpy(), points["CALIBRATED"].to_numpy()

    @F.pandas_udf("double")
    def observed_rate(scores: pd.Series) -> pd.Series:
        # A missing score is NaN here; pandas hands it back to Spark as NULL.
        return pd.Series(np.interp(scores.to_numpy(dtype="float64", na_value=np.nan), at, value))

    return df.withColumn("CALIBRATED", observed_rate(F.col(score)))
