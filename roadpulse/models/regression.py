"""Regression model that predicts speed as a continuous value rather than a class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from roadpulse.domain import FREE_FLOW_SPEED_THRESHOLD
from roadpulse.models.encoding import prepare
from roadpulse.models.settings import BoostSettings
from roadpulse.sources.sinks import materialize


def predict_speed(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    settings: BoostSettings,
    seed: int,
) -> DataFrame:
    """Fit gradient-boosted trees on ``train_df`` and add ``predicted_speed`` to ``df``.

    Training rows with identical features are aggregated into one weighted mean, which leaves the
    least-squares solution unchanged. With no training data, the prediction falls back to the
    free-flow speed threshold.
    """
    aggregated_df = train_df.groupBy(*features).agg(
        avg("speed").alias("speed"), count("*").alias("weight")
    )
    examples = prepare(materialize(aggregated_df, "speed-cells"), features, "speed")
    if examples is None:
        return df.withColumn("predicted_speed", lit(FREE_FLOW_SPEED_THRESHOLD))
    regressor = GBTRegressor(
        labelCol="target", **settings.as_mllib(seed, examples.rows)
    )
    predictions = regressor.fit(examples.points).transform(examples.encoder.encode(df))
    return predictions.select(*df.columns, col("prediction").alias("predicted_speed"))
