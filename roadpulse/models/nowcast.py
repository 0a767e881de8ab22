"""Short-term speed forecasts from the traffic on a segment and its downstream segments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    when,
)

from roadpulse.domain import (
    CONGESTED_SPEED_THRESHOLD,
    FREE_FLOW_SPEED_THRESHOLD,
    SLOT_MINUTES,
)
from roadpulse.functions.stations import segment_end_station, segment_start_station
from roadpulse.functions.times import date_of, minutes_interval
from roadpulse.sources.sinks import materialize

# Features and labels are clipped to this range so that a few outliers cannot distort the fit.
_SPEED_BOUNDS = (0.0, 200.0)
# Prior weight, in slots, for shrinking a segment's hourly baseline towards its all-day mean.
_PRIOR_SLOTS = 20


def with_neighbour_speeds(slot_speeds: DataFrame, lead_minutes: int) -> DataFrame:
    """Return ``segment``, ``slot`` and ``speed`` with lag, lead and downstream speeds.

    ``earlier_speed`` is the segment's speed one slot earlier, ``later_speed`` is its speed after
    ``lead_minutes``, and ``ahead_speed`` is the mean speed of the other segments that start where
    it ends. Each is null if unavailable.
    """

    def shift_speeds(offset_minutes: int, output_col: str) -> DataFrame:
        slot = (col("slot") - minutes_interval(offset_minutes)).alias("slot")
        return slot_speeds.select("segment", slot, col("speed").alias(output_col))

    is_loop = segment_start_station("segment") == segment_end_station("segment")
    outbound_speeds = slot_speeds.groupBy(
        segment_start_station("segment").alias("station"), "slot"
    ).agg(avg("speed").alias("all"), avg(when(~is_loop, col("speed"))).alias("onward"))
    downstream_speed = (
        when(is_loop, col("onward")).otherwise(col("all")).alias("ahead_speed")
    )
    return (
        slot_speeds.join(
            shift_speeds(-SLOT_MINUTES, "earlier_speed"), ["segment", "slot"], "left"
        )
        .join(shift_speeds(lead_minutes, "later_speed"), ["segment", "slot"], "left")
        .withColumn("station", segment_end_station("segment"))
        .join(outbound_speeds, ["station", "slot"], "left")
        .select(
            "segment", "slot", "speed", "earlier_speed", downstream_speed, "later_speed"
        )
    )


def forecast_speeds(
    slot_speeds: DataFrame, cutoff: dt.date, lead_minutes: int
) -> DataFrame:
    """Return the ``with_neighbour_speeds`` rows on or after ``cutoff`` with ``predicted_speed``.

    The model is piecewise linear in the current speeds and the hourly baseline. It is fitted in a
    single pass over the rows whose target speed was observed before ``cutoff``. With no training
    rows, the prediction falls back to the current speed.
    """
    df = materialize(
        with_neighbour_speeds(materialize(slot_speeds, "cells"), lead_minutes),
        "neighbours",
    )
    df = df.withColumn("then", col("slot") + minutes_interval(lead_minutes))
    baseline_df = _compute_baseline_speeds(df.filter(date_of("slot") < cutoff))
    df = df.withColumn("hour", hour("then")).join(
        baseline_df, ["segment", "hour"], "left"
    )
    train_df = df.filter((date_of("then") < cutoff) & col("later_speed").isNotNull())
    prediction = col("speed")
    if not train_df.isEmpty():
        examples = train_df.select(
            array_to_vector(array(_build_features())).alias("features"),
            _clip_speed("later_speed").alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(examples)
        terms = zip(model.coefficients.toArray().tolist(), _build_features())
        prediction = model.intercept + sum(
            weight * feature for weight, feature in terms
        )
    return df.filter(date_of("slot") >= cutoff).withColumn(
        "predicted_speed", prediction
    )


def _compute_baseline_speeds(history: DataFrame) -> DataFrame:
    speed_sum = col("total")
    n_slots = col("slots")
    segment_window = Window.partitionBy("segment")
    segment_mean = F.sum(speed_sum).over(segment_window) / F.sum(n_slots).over(
        segment_window
    )
    baseline = (
        (speed_sum + _PRIOR_SLOTS * segment_mean) / (n_slots + _PRIOR_SLOTS)
    ).alias("usual_speed")
    hourly_df = history.groupBy("segment", hour("slot").alias("hour")).agg(
        F.sum(_clip_speed("speed")).alias("total"), count("*").alias("slots")
    )
    return materialize(hourly_df.select("segment", "hour", baseline), "usual-speeds")


def _build_features() -> list[Column]:
    speed = _clip_speed("speed")
    context_speeds = [
        coalesce(name, "speed")
        for name in ("earlier_speed", "ahead_speed", "usual_speed")
    ]
    hinges = [
        least(speed, lit(knot))
        for knot in (CONGESTED_SPEED_THRESHOLD, FREE_FLOW_SPEED_THRESHOLD)
    ]
    return [speed, *hinges, *map(_clip_speed, context_speeds)]


def _clip_speed(speed: Column | str) -> Column:
    lower_bound, upper_bound = map(lit, _SPEED_BOUNDS)
    return least(greatest(speed, lower_bound), upper_bound)
