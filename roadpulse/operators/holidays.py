"""Label readings taken on named holidays and on the days before them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    date_sub,
    explode,
    lit,
    month,
    sequence,
    substring_index,
    when,
    xxhash64,
    year,
)

from roadpulse.domain import HOLIDAY_EXTRACTS, PRE_HOLIDAY_ORDER
from roadpulse.functions.times import DATE_FORMATS, date_of, parse_compact_date
from roadpulse.operators.calendar import parse_calendar_dates
from roadpulse.operators.cleaning import clean, with_reading_time
from roadpulse.operators.distribution import broadcast_if_small
from roadpulse.operators.hourly import hourly_rollup
from roadpulse.schemas import READING_COLUMNS

HOLIDAY_KEY = ("holiday_name", "holiday_order")
HOLIDAY_NAMES = tuple(HOLIDAY_EXTRACTS)

_LABEL_COLUMNS = ("obs_date", "year", *HOLIDAY_KEY)


def holiday_days(
    calendar: DataFrame, names: Collection[str] = HOLIDAY_NAMES
) -> DataFrame:
    """Return the distinct dated calendar entries whose name exactly matches one of ``names``."""
    holidays = parse_calendar_dates(calendar).filter(
        col("holiday_name").isin(list(names))
    )
    return holidays.select("obs_date", *HOLIDAY_KEY).distinct()


def with_holiday_year(calendar: DataFrame) -> DataFrame:
    """Add ``holiday_year`` from ``calendar_year``, falling back to ``infer_holiday_year``."""
    calendar_year = (
        col("calendar_year") if "calendar_year" in calendar.columns else lit(None)
    )
    inferred_year = infer_holiday_year(parse_compact_date(col("date_start")))
    return calendar.withColumn("holiday_year", coalesce(calendar_year, inferred_year))


def infer_holiday_year(date: Column) -> Column:
    """Return the year of ``date``, plus one for December dates with ``holiday_name`` New Year."""
    is_december_new_year = (col("holiday_name") == "New Year") & (month(date) == 12)
    return year(date) + is_december_new_year.cast("int")


def holiday_eves(
    calendar: DataFrame, days_before: int = 1, names: Collection[str] = HOLIDAY_NAMES
) -> DataFrame:
    """Return the days before each holiday starts, with the same schema as ``holiday_days``."""
    if days_before < 1:
        raise ValueError(f"days_before must be at least 1, not {days_before}")
    lookback_dates = sequence(
        date_sub("obs_date", days_before), date_sub("obs_date", 1)
    )
    return (
        holiday_days(calendar, names)
        .filter(col("holiday_order") == 1)
        .select(explode(lookback_dates).alias("obs_date"), "holiday_name")
        .distinct()
        .withColumn("holiday_order", lit(PRE_HOLIDAY_ORDER))
    )


def label_holidays(
    readings: DataFrame, calendar: DataFrame, names: Collection[str] = HOLIDAY_NAMES
) -> DataFrame:
    """Return the readings taken on holidays, with one row per reading and matching holiday."""
    return _join_holiday_days(readings, holiday_days(calendar, names))


def select_pre_holiday_readings(
    readings: DataFrame,
    calendar: DataFrame,
    days_before: int = 1,
    names: Collection[str] = HOLIDAY_NAMES,
) -> DataFrame:
    """Return the readings from the ``days_before`` days before each holiday starts.

    Only a few days per year match, so rows are prefiltered on the raw date string, in any supported
    format, and timestamps are parsed only for the matching rows.
    """
    pre_holiday_days = holiday_eves(calendar, days_before, names)
    formatted_dates = array(
        [date_format("obs_date", pattern) for pattern in DATE_FORMATS]
    )
    date_lookup = broadcast_if_small(
        pre_holiday_days.select(explode(formatted_dates).alias("spelling"))
    )
    join_condition = xxhash64(substring_index("time_text", " ", 1)) == xxhash64(
        "spelling"
    )
    return _join_holiday_days(
        readings.select(*READING_COLUMNS).join(
            date_lookup, join_condition, "left_semi"
        ),
        pre_holiday_days,
    )


def tag_extracts(
    extracts: DataFrame, extract_names: Mapping[str, str] = HOLIDAY_EXTRACTS
) -> DataFrame:
    """Label pre-holiday extract rows by ``extract_name``, dropping unmapped extracts."""
    extract_col = col("extract_name")
    holiday_name = coalesce(
        *[when(extract_col == name, holiday) for holiday, name in extract_names.items()]
    )
    return (
        _with_date_and_year(
            extracts.filter(extract_col.isin(list(extract_names.values())))
        )
        .withColumns(
            {"holiday_name": holiday_name, "holiday_order": lit(PRE_HOLIDAY_ORDER)}
        )
        .select(*READING_COLUMNS, *_LABEL_COLUMNS)
    )


def append_extracts(labelled_readings: DataFrame, extracts: DataFrame) -> DataFrame:
    """Union labelled holiday readings with tagged extracts, filling missing columns with null."""
    return labelled_readings.unionByName(
        tag_extracts(extracts), allowMissingColumns=True
    )


def holiday_rollup(
    labelled_readings: DataFrame, aliases: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Clean labelled readings and aggregate them by hour for each day of each holiday.

    Nulls in ``extra_keys`` form their own group, so extract rows that lack those columns are kept.
    """
    holiday_readings = labelled_readings.filter(col("holiday_order").isNotNull())
    return hourly_rollup(
        clean(holiday_readings, aliases), [*HOLIDAY_KEY, *extra_keys]
    ).select(
        *HOLIDAY_KEY,
        "obs_date",
        "hour",
        "segment",
        "direction",
        "vehicle_type",
        *extra_keys,
        "volume",
        "speed",
        "wday",
        "year",
        "month",
    )


def _with_date_and_year(readings: DataFrame) -> DataFrame:
    parsed_readings = with_reading_time(readings).filter(
        col("reading_time").isNotNull()
    )
    obs_date = date_of("reading_time")
    return parsed_readings.withColumns({"obs_date": obs_date, "year": year(obs_date)})


def _join_holiday_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    matched = _with_date_and_year(readings).join(broadcast_if_small(days), "obs_date")
    return matched.select(*readings.columns, *_LABEL_COLUMNS)
