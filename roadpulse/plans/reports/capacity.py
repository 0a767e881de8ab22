"""Traffic capacity estimates per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from roadpulse.domain import SLOT_MINUTES
from roadpulse.functions.times import slot_start
from roadpulse.operators.merging import to_reading_versions, latest_versions
from roadpulse.plans import views
from roadpulse.sources.tables import InputSource, read_table

_SLOTS_PER_HOUR = 60 // SLOT_MINUTES
# A valid fit needs a density range (vehicles per km) above the minimum and a slope below the maximum.
_MIN_DENSITY_RANGE = 1
_MAX_SLOPE = -0.001


def segment_capacity(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate each segment's free-flow speed and capacity from its speed-density relationship.

    Fits a linear regression of speed on density over the segment's slots (Greenshields, 1935).
    ``free_speed`` is the intercept and ``capacity`` is the fitted maximum hourly flow; both are
    null unless the slope is clearly negative. Only the latest version of each reading is used.
    """
    versions = to_reading_versions(
        views.read_raw(spark, data), read_table(spark, data, "station_aliases")
    )
    hourly_flow = _SLOTS_PER_HOUR * col("volume")
    slot_speed = col("flow") / col("density")
    density = col("density")
    slope = regr_slope(slot_speed, density)
    is_valid_fit = (F.max(density) - F.min(density) > _MIN_DENSITY_RANGE) & (
        slope < _MAX_SLOPE
    )
    free_speed = regr_intercept(slot_speed, density)
    return (
        latest_versions(versions)
        .filter((col("speed") > 0) & (col("volume") > 0))
        .groupBy("segment", slot_start("reading_time"))
        .agg(
            F.sum(hourly_flow).alias("flow"),
            F.sum(hourly_flow / col("speed")).alias("density"),
        )
        .groupBy("segment")
        .agg(
            count("*").alias("slots"),
            F.max("flow").alias("peak_flow"),
            when(is_valid_fit, free_speed).alias("free_speed"),
            when(is_valid_fit, free_speed**2 / (-4 * slope)).alias("capacity"),
        )
    )
