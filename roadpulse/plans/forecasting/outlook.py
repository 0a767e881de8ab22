"""Forecasts for the next half hour, the coming days and a year's holidays."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from roadpulse.concurrency import run_concurrently
from roadpulse.domain import LONG_HOLIDAY
from roadpulse.functions.stations import direction_flag
from roadpulse.models.classifier import SpeedClassifier, predict_or_null
from roadpulse.models.nowcast import forecast_speeds
from roadpulse.models.settings import FEATURES, BoostSettings
from roadpulse.models.splitting import SEED
from roadpulse.operators.calendar import (
    parse_calendar_dates,
    with_date_parts,
    with_holiday_code,
)
from roadpulse.operators.distribution import repartition_small_scan
from roadpulse.operators.holidays import (
    HOLIDAY_KEY,
    HOLIDAY_NAMES,
    holiday_days,
    holiday_eves,
    with_holiday_year,
)
from roadpulse.operators.labelling import ROW_KEY, with_road_attributes
from roadpulse.operators.slots import aggregate_slot_speeds
from roadpulse.plans import views
from roadpulse.plans.forecasting import fitting
from roadpulse.plans.forecasting.evaluation import HISTORY_END
from roadpulse.sources.sinks import create_empty_df, write_parquet
from roadpulse.sources.storage import Location, resolve_output_folder
from roadpulse.sources.tables import InputSource, read_table

_HOLIDAY_FORECAST_SCHEMA = (
    "holiday_name string, holiday_order int, obs_date date, hour int, segment string,"
    " predicted_class int"
)


def half_hour_speed_forecast(
    spark: SparkSession,
    data: InputSource,
    *,
    cutoff: dt.date = HISTORY_END,
    lead_minutes: int = 30,
) -> DataFrame:
    """Forecast each segment's car speed half an hour ahead from its own and downstream traffic.

    The model is trained on readings before ``cutoff``. Returns the prediction for each later time
    slot alongside the observed ``later_speed``.
    """
    slot_speeds = aggregate_slot_speeds(views.read_car_readings(spark, data)).drop(
        "volume"
    )
    return forecast_speeds(slot_speeds, cutoff, lead_minutes).select(
        "segment", "slot", "speed", "ahead_speed", "later_speed", "predicted_speed"
    )


def forecast_coming_days(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    model: str | None = None,
    days: int = 14,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Forecast every segment's speed class for each hour of the ``days`` after the latest data.

    ``model`` is the path of a model saved by ``congestion_model``; if omitted, a model is trained
    with ``settings`` and saved first. Writes ``forecast``. Predictions are null for long holidays,
    which are excluded from the training data.
    """
    output_dir = resolve_output_folder(spark, output, "forecast_coming_days")
    return build_history_and_forecast(spark, data, output_dir, model, days, settings)[1]


def forecast_holidays(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    models: str | None = None,
    year: int | None = None,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Forecast every segment's speed class for each hour of a year's holidays and their eves.

    ``year`` defaults to the latest year in the holiday calendar. ``models`` is the directory of
    models saved by ``holiday_congestion_models``; if omitted, they are trained first. Writes
    ``forecast``. Holidays without a model are skipped.
    """
    output_dir = resolve_output_folder(spark, output, "forecast_holidays")
    if models is None:
        fitting.holiday_congestion_models(
            spark, data, output_dir.path, settings=settings
        )
    models_root = Location(spark, models) if models else output_dir / "models"
    calendar = read_table(spark, data, "holiday_calendar")
    climb_segments = read_table(spark, data, "climb_segments")
    supported_holidays = with_holiday_year(calendar).filter(
        col("holiday_name").isin(*HOLIDAY_NAMES)
    )
    year = (
        year
        or parse_calendar_dates(supported_holidays)
        .agg(F.max("holiday_year"))
        .first()[0]
    )
    year_calendar = supported_holidays.filter(col("holiday_year") == year)
    forecast_days = (
        holiday_days(year_calendar)
        .unionByName(holiday_eves(year_calendar))
        .dropna()
        .collect()
    )

    def predict_holiday(holiday_name: str) -> DataFrame:
        model_dir = fitting.holiday_model_folder(models_root, holiday_name)
        day_structs = [
            _as_struct(day)
            for day in forecast_days
            if day["holiday_name"] == holiday_name
        ]
        if not (day_structs and SpeedClassifier.is_saved(model_dir)):
            return create_empty_df(spark, _HOLIDAY_FORECAST_SCHEMA)
        segments = with_road_attributes(
            repartition_small_scan(fitting.saved_codes(model_dir), "segment"),
            climb_segments,
        )
        segment_days = segments.select("*", inline(array(day_structs)))
        features = _explode_hours(
            segment_days.withColumn("direction", direction_flag("segment"))
        )
        predictions = SpeedClassifier.load(model_dir).predict(features)
        return predictions.select(*HOLIDAY_KEY, *ROW_KEY, "predicted_class")

    forecasts = run_concurrently(
        spark, [partial(predict_holiday, name) for name in HOLIDAY_NAMES]
    )
    return write_parquet(
        reduce(DataFrame.unionByName, forecasts), output_dir / "forecast"
    )


def build_history_and_forecast(
    spark: SparkSession,
    data: InputSource,
    output_dir: Location,
    model: str | None,
    days: int,
    settings: BoostSettings,
) -> tuple[DataFrame, DataFrame]:
    """Write the forecast for the days after the training data and return ``(history, forecast)``."""
    history, classifier = fitting.load_or_fit(spark, data, model, settings, SEED)
    if model is None and classifier is not None:
        fitting.save_with_codes(classifier, history, output_dir / "model")
        history, classifier = fitting.load_with_codes(output_dir / "model", history)
    features = _build_future_features(
        history, read_table(spark, data, "day_calendar"), days
    )
    is_ordinary_day = col("holiday_code") != LONG_HOLIDAY
    forecast = predict_or_null(classifier, features).select(
        *ROW_KEY,
        *[name for name in FEATURES if name not in ROW_KEY],
        when(is_ordinary_day, col("predicted_class")).alias("predicted_class"),
    )
    return history, write_parquet(forecast, output_dir / "forecast")


def _build_future_features(
    history: DataFrame, day_calendar: DataFrame, days: int
) -> DataFrame:
    """Build hourly features for every segment in ``history`` for the ``days`` after its last date."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    last_date = lit(history.agg(F.max("obs_date")).first()[0]).cast("date")
    future_dates = sequence(date_add(last_date, 1), date_add(last_date, days))
    segments = history.select(
        "segment", "direction", "segment_code", "climb", "high"
    ).distinct()
    # Set the partition count to prevent AQE coalescing: each segment explodes into hundreds of rows to score.
    num_partitions = history.sparkSession.sparkContext.defaultParallelism
    segment_days = segments.repartition(num_partitions, "segment").withColumn(
        "obs_date", explode(future_dates)
    )
    return _explode_hours(with_holiday_code(segment_days, day_calendar))


def _explode_hours(days: DataFrame) -> DataFrame:
    return with_date_parts(days).withColumn("hour", explode(sequence(lit(0), lit(23))))


def _as_struct(row: Row) -> Column:
    return struct([lit(value).alias(name) for name, value in row.asDict().items()])
