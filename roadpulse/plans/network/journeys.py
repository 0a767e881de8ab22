"""Travel times between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.functions.stations import segment_end_station, segment_start_station
from roadpulse.operators.routes import find_shortest_paths
from roadpulse.operators.travel import compute_segment_travel_times, simulate_trips
from roadpulse.plans import views
from roadpulse.sources.tables import InputSource


def travel_time_reliability(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the median and upper-tail car travel times per segment and hour of day."""
    return compute_segment_travel_times(views.read_car_readings(spark, data))


def fastest_route_times(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute shortest-path times between stations per hour of day, using median car travel times."""
    edges = travel_time_reliability(spark, data).select(
        "hour",
        segment_start_station("segment").alias("origin"),
        segment_end_station("segment").alias("destination"),
        col("median_minutes").alias("cost"),
    )
    routes = find_shortest_paths(edges, ["hour"])
    return routes.select("hour", "origin", "destination", col("cost").alias("minutes"))


def timed_trip_times(spark: SparkSession, data: InputSource) -> DataFrame:
    """Simulate trip durations from observed speeds, departing from each station on every hour.

    A trip follows each station's most used segment, at that segment's speed in the hour of entry.
    It stops at the end of the road, at a segment with no speed data, or before it would form a
    cycle.
    """
    return simulate_trips(views.read_car_readings(spark, data))
