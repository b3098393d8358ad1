"""Sensor classifiers that train on archived readings before a cutoff time and score the rest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_div
from furrow.functions.readings import (
    MAX_TEMPERATURE,
    MIN_HUMIDITY,
    is_alert,
    is_valid_reading,
)
from furrow.functions.times import HOUR, timestamp_lit, to_millis
from furrow.operators.sensors.rollups import MEASURES, with_hour_start
from furrow.schemas import STATUSES
from furrow.session import cached, materialize

# Scales that normalize the distance to each alert threshold, in degrees and humidity points.
_TEMPERATURE_SCALE = 3
_HUMIDITY_SCALE = 6

_MAX_STEPS = 200


def _with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )


def predict_status(readings: DataFrame, train_before: datetime, seed: int) -> DataFrame:
    """Predict the status of each valid reading from `train_before` onward, using its measures.

    Devices set the status by thresholds, which a shallow decision tree can recover despite noise. If the
    training set is empty, every prediction is 'OK'.
    """
    statuses = F.lit(list(STATUSES))
    status = F.col("status")
    valid_df = readings.filter(is_valid_reading())
    is_train = F.col("ts_ms") < to_millis(train_before)
    features = [F.col(measure) for measure in MEASURES]
    test_df = _with_features(valid_df.filter(~is_train), features)

    # Probes have a coarse resolution, so train on distinct combinations weighted by count instead of raw readings.
    label = (F.array_position(statuses, status) - 1).cast("double").alias("label")
    weighted_examples = (
        valid_df.filter(is_train & status.isin(*STATUSES))
        .groupBy(*MEASURES, label)
        .count()
    )
    with cached(_with_features(weighted_examples, features)) as train_df:
        if train_df.isEmpty():
            scored = test_df.withColumn("prediction", F.lit(STATUSES.index("OK")))
        else:
            tree = DecisionTreeClassifier(
                maxDepth=6,
                maxBins=256,
                seed=seed,
                weightCol="count",
                probabilityCol="",
                rawPredictionCol="",
            )
            scored = tree.fit(train_df).transform(test_df)
    predicted = F.get(statuses, F.col("prediction").cast("int"))
    return scored.select(
        "sensor_id", "ts_ms", "status", predicted.alias("predicted_status")
    )


def _alert_proximity(temperature: Column, humidity: Column) -> Column:
    """Return 1 at or beyond an alert threshold, decaying toward 0 with distance from the nearest threshold."""
    margin = F.least(
        (MAX_TEMPERATURE - temperature) / _TEMPERATURE_SCALE,
        (humidity - MIN_HUMIDITY) / _HUMIDITY_SCALE,
    )
    return F.exp(-F.greatest(margin, F.lit(0.0)))


def _select_alert_free_hours(readings: DataFrame) -> DataFrame:
    """Return alert-free sensor-hours whose next hour has readings, with features as of the end of the hour."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_no")

    def value_at_hour_offset(column: str, offset: int) -> Column:
        return F.max(column).over(sensor_window.rangeBetween(offset, offset))

    window_columns = {
        "alert_next": value_at_hour_offset("alerts", 1),
        "warming": F.col("temperature") - value_at_hour_offset("temperature", -1),
        "dampening": F.col("humidity") - value_at_hour_offset("humidity", -1),
        "next_peak_yesterday": value_at_hour_offset("peak", -23),
    }
    return (
        with_hour_start(readings)
        .groupBy("sensor_id", "hour_start")
        .agg(
            F.count("*").alias("readings"),
            F.bool_or(is_alert()).alias("alerts"),
            _alert_proximity(F.max("temperature"), F.min("humidity")).alias("peak"),
            *(F.max_by(measure, "ts_ms").alias(measure) for measure in MEASURES),
        )
        .withColumn("hour_no", floor_div(F.unix_millis("hour_start"), to_millis(HOUR)))
        .withColumns(window_columns)
        .filter(~F.col("alerts") & F.isnotnull("alert_next"))
        .fillna(0, ["warming", "dampening"])
    )


def _build_risk_features() -> list[Column]:
    """Build alert proximity features: peak, end of hour, extrapolated, and yesterday's peak for the next hour.

    The log reading count is also included, since each reading is a chance for a spike.
    """
    temperature = F.col("temperature")
    humidity = F.col("humidity")
    return [
        F.col("peak"),
        _alert_proximity(temperature, humidity),
        _alert_proximity(temperature + F.col("warming"), humidity + F.col("dampening")),
        F.coalesce("next_peak_yesterday", "peak"),
        F.ln("readings"),
    ]


def predict_alert_risk(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the probability of an alert in the hour after an alert-free one, using logistic regression.

    If the training set does not contain both classes, the risk falls back to the peak alert proximity.
    """
    examples = _with_features(
        materialize(_select_alert_free_hours(readings)), _build_risk_features()
    )
    test_df = examples.filter(F.col("hour_start") >= timestamp_lit(train_before))
    # The label comes from the following hour, which must also end by the cutoff to avoid leakage.
    train_examples = examples.filter(
        F.col("hour_start") <= timestamp_lit(train_before - 2 * HOUR)
    )
    with cached(
        train_examples.select(
            "features", F.col("alert_next").cast("double").alias("label")
        )
    ) as train_df:
        if train_df.select("label").distinct().count() < 2:
            scored = test_df.withColumn("risk", F.col("peak"))
        else:
            model = LogisticRegression(regParam=1e-3, maxIter=_MAX_STEPS, tol=1e-3).fit(
                train_df
            )
            if model.summary.totalIterations >= _MAX_STEPS:
                raise ArithmeticError(
                    f"the regression did not converge in {_MAX_STEPS} steps"
                )
            scored = model.transform(test_df).withColumn(
                "risk", vector_to_array("probability")[1]
            )
    return scored.select("sensor_id", "hour_start", "alert_next", "risk")
