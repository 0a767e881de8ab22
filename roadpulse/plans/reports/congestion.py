"""Reports on the location and duration of car congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    rank,
    when,
)

from roadpulse.domain import SLOT_MINUTES
from roadpulse.functions.measures import is_car, is_congested
from roadpulse.functions.stations import (
    segment_end_station,
    extract_road,
    segment_start_station,
)
from roadpulse.functions.times import month_start, slot_start
from roadpulse.operators.hourly import hourly_rollup
from roadpulse.operators.slots import find_congested_slots, runs, with_first_slot
from roadpulse.plans import views
from roadpulse.sources.sinks import materialize
from roadpulse.sources.tables import InputSource


def top_bottlenecks(
    spark: SparkSession, data: InputSource, *, top: int = 3
) -> DataFrame:
    """Rank the ``top`` segments by congested hours for each road and month; ties share a rank."""
    rank_window = Window.partitionBy("road", "month_start").orderBy(
        desc("congested_hours")
    )
    return (
        hourly_rollup(views.read_car_readings(spark, data))
        .withColumns(
            {"month_start": month_start("obs_date"), "road": extract_road("segment")}
        )
        .groupBy("month_start", "segment", "road")
        .agg(
            count("*").alias("hours"), count_if(is_congested()).alias("congested_hours")
        )
        .filter(col("congested_hours") > 0)
        .withColumn("congestion_rank", rank().over(rank_window))
        .filter(col("congestion_rank") <= top)
    )


def congestion_episodes(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find runs of consecutive congested slots per segment, with minimum speed and total volume."""
    return runs(
        find_congested_slots(views.read_car_readings(spark, data)),
        ["segment"],
        F.min("speed").alias("min_speed"),
        F.sum("volume").alias("volume"),
    )


def congestion_spillback(
    spark: SparkSession, data: InputSource, *, within_minutes: int = 30
) -> DataFrame:
    """Measure how often, and how soon, a congestion onset propagates to the upstream segment.

    Onsets are aligned to five-minute slots, so each is exploded to the few earlier slots it could
    match. The next upstream onset can then be found with an equi-join instead of a range join.
    """
    marked_slots = materialize(
        _mark_congested_slots(views.read_clean_readings(spark, data)),
        "congestion-marks",
    )
    congested_slots = marked_slots.filter(col("slot").isNotNull())
    onsets = with_first_slot(congested_slots).filter(col("slot") == col("first_slot"))
    upstream = marked_slots.select(col("segment").alias("upstream_segment")).distinct()
    lags = lit(list(range(SLOT_MINUTES, within_minutes + 1, SLOT_MINUTES)))
    next_onsets = (
        onsets.withColumn("lag", explode(lags))
        .groupBy(
            col("segment").alias("upstream_segment"),
            (col("slot") - col("lag").cast("interval minute")).alias("slot"),
        )
        .agg(F.min("lag").alias("lag"))
    )
    return (
        onsets.join(
            upstream,
            segment_start_station("segment") == segment_end_station("upstream_segment"),
        )
        .filter(col("segment") != col("upstream_segment"))
        .join(next_onsets, ["upstream_segment", "slot"], "left")
        .groupBy("segment", "upstream_segment")
        .agg(
            count("*").alias("onsets"),
            count("lag").alias("spread_onsets"),
            avg("lag").alias("mean_lag_minutes"),
        )
    )


def _mark_congested_slots(readings: DataFrame) -> DataFrame:
    """Return each segment's congested car slots, plus one null-slot row if it has other readings."""
    car_slot = when(is_car(), slot_start("reading_time")).alias("slot")
    return (
        readings.groupBy("segment", car_slot)
        .agg(avg("speed").alias("speed"))
        .select("segment", when(is_congested(), col("slot")).alias("slot"))
        .distinct()
    )
