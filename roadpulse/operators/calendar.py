"""Calendar features derived from a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, month, when, year

from roadpulse.domain import DAY_OFF, WORKDAY
from roadpulse.functions.times import parse_compact_date, weekday
from roadpulse.operators.distribution import broadcast_if_small

_SUNDAY, _SATURDAY = 0, 6


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the ``wday`` (Sunday = 0), ``year`` and ``month`` of ``obs_date``."""
    return df.withColumns(
        {
            "wday": weekday("obs_date"),
            "year": year("obs_date"),
            "month": month("obs_date"),
        }
    )


def parse_calendar_dates(calendar: DataFrame) -> DataFrame:
    """Parse ``date_start`` into ``obs_date`` for either calendar table, dropping invalid dates."""
    parsed_df = calendar.withColumn("obs_date", parse_compact_date(col("date_start")))
    return parsed_df.filter(col("obs_date").isNotNull()).drop("date_start")


def with_holiday_code(df: DataFrame, day_calendar: DataFrame) -> DataFrame:
    """Add ``holiday_code``, the day type of ``obs_date``.

    Calendar entries take precedence, even if they mark a Saturday as a workday; duplicate dates
    resolve to the highest code. Unlisted weekends default to days off and weekdays to workdays.
    """
    calendar_codes = (
        parse_calendar_dates(day_calendar)
        .groupBy("obs_date")
        .agg(F.max("holiday_code").alias("listed"))
    )
    default_code = when(
        weekday("obs_date").isin(_SUNDAY, _SATURDAY), DAY_OFF
    ).otherwise(WORKDAY)
    return df.join(broadcast_if_small(calendar_codes), "obs_date", "left").select(
        *df.columns, coalesce("listed", default_code).alias("holiday_code")
    )
