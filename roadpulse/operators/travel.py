"""Per-segment travel times and time-dependent trip simulation."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from roadpulse.functions.stations import (
    STATION_LENGTH,
    extract_carriageway,
    segment_end_station,
    length_km,
    segment_start_station,
)
from roadpulse.functions.times import epoch_seconds, from_epoch_seconds, hour_start
from roadpulse.operators.distribution import prevent_inlining, get_shuffle_partitions
from roadpulse.operators.ranking import exact_quantiles
from roadpulse.sources.sinks import materialize

_COGROUP_KEYS = ("carriageway", "day")
_MAX_EPOCH_DAY = (dt.date.max - dt.date(1970, 1, 1)).days
_TRIP_ARROW_SCHEMA = pa.schema(
    {
        "carriageway": pa.string(),
        "day": pa.int64(),
        "origin": pa.string(),
        "departure": pa.int64(),
        "destination": pa.string(),
        "segments": pa.int32(),
        "km": pa.float64(),
        "minutes": pa.float64(),
        "most_segments": pa.int64(),
    }
)
_TRIP_SCHEMA = from_arrow_schema(_TRIP_ARROW_SCHEMA)


def with_length(df: DataFrame) -> DataFrame:
    """Add ``length_km`` and keep only rows whose ``segment`` has a known, positive length."""
    enriched = df.withColumn("length_km", prevent_inlining(length_km("segment")))
    return enriched.where(col("length_km") > 0)


def compute_segment_travel_times(car_readings: DataFrame) -> DataFrame:
    """Compute the exact median and 95th percentile travel time per segment and hour of day.

    A segment's travel time decreases as speed increases, so quantiles are computed on negated
    speeds and only the two resulting values are converted to minutes.
    """
    speeds = car_readings.where(col("speed") > 0).select(
        "segment",
        F.hour("reading_time").alias("hour"),
        (-col("speed")).alias("slowness"),
    )
    speed_bucket = floor(col("slowness") / 10)
    quantiles = exact_quantiles(
        speeds, ["segment", "hour"], "slowness", speed_bucket, {"p50": 50, "p95": 95}
    )
    return (
        with_length(quantiles)
        .select(
            "segment",
            "hour",
            "length_km",
            col("rows").alias("readings"),
            (60 * col("length_km") / -col("p50")).alias("median_minutes"),
            (60 * col("length_km") / -col("p95")).alias("p95_minutes"),
        )
        .withColumn("planning_ratio", col("p95_minutes") / col("median_minutes"))
    )


def simulate_trips(car_readings: DataFrame) -> DataFrame:
    """Simulate a trip from every station at every hour, using each segment's speed at entry time.

    Each step depends on the trip's elapsed time, so the steps cannot be computed with a bulk join.
    Trips are instead simulated in groups of one carriageway and one day, with at most 24 speeds per
    station. A trip still in progress at midnight carries over to the next day's group.
    """
    legs = _select_outgoing_legs(car_readings)
    # The simulation is CPU-heavy on little data, so stop AQE from coalescing partitions by size.
    partitioned_legs = legs.repartition(
        get_shuffle_partitions(car_readings.sparkSession), *_COGROUP_KEYS
    )
    trip_states = partitioned_legs.groupBy(*_COGROUP_KEYS).applyInArrow(
        _start_trips, _TRIP_SCHEMA
    )
    completed_batches = []
    while True:
        trip_states = materialize(trip_states, "trips")
        completed_batches.append(
            trip_states.where(col("day").isNull()).drop(*_COGROUP_KEYS, "most_segments")
        )
        active_trips = trip_states.where(col("day").isNotNull())
        if active_trips.isEmpty():
            break
        candidate_legs = legs.join(
            active_trips.select(*_COGROUP_KEYS).distinct(),
            list(_COGROUP_KEYS),
            "left_semi",
        )
        cogrouped = active_trips.groupBy(*_COGROUP_KEYS).cogroup(
            candidate_legs.groupBy(*_COGROUP_KEYS)
        )
        trip_states = cogrouped.applyInArrow(_advance_trips, _TRIP_SCHEMA)
    trips = reduce(DataFrame.unionByName, completed_batches)
    return trips.withColumn("departure", from_epoch_seconds(col("departure") * 3600))


def _select_outgoing_legs(car_readings: DataFrame) -> DataFrame:
    """Return travel times by epoch hour for each station's outgoing segment with most readings."""
    speeds = (
        car_readings.where(col("speed") > 0)
        .groupBy("segment", hour_start("reading_time").alias("hour_start"))
        .agg(count("*").alias("rows"), avg("speed").alias("speed"))
    )
    speeds = materialize(speeds, "hourly-speeds")
    rank_window = Window.partitionBy(segment_start_station("segment")).orderBy(
        desc("rows"), "segment"
    )
    outgoing_segments = (
        with_length(speeds.groupBy("segment").agg(F.sum("rows").alias("rows")))
        .withColumn("choice", row_number().over(rank_window))
        .where(col("choice") == 1)
        .groupBy(extract_carriageway("segment"))
        .applyInArrow(
            _with_max_trip_segments,
            "segment string, length_km double, most_segments bigint",
        )
    )
    epoch_hour = floor(epoch_seconds(col("hour_start")) / 3600)
    return speeds.join(outgoing_segments, "segment").select(
        extract_carriageway("segment").alias("carriageway"),
        floor(epoch_hour / 24).alias("day"),
        segment_start_station("segment").alias("station"),
        epoch_hour.alias("hour"),
        segment_end_station("segment").alias("next_station"),
        col("length_km").alias("km"),
        (60 * col("length_km") / col("speed")).alias("minutes"),
        "most_segments",
    )


def _with_max_trip_segments(onward: pa.Table) -> pa.Table:
    """Add ``most_segments``: the hops from each segment before a dead end or a repeated station."""
    segments = onward["segment"].to_pylist()
    successors = {
        segment[:STATION_LENGTH]: segment[-STATION_LENGTH:] for segment in segments
    }
    max_hops: dict[str, int] = {}
    for station in successors:
        path: dict[str, int] = {}
        while station in successors and station not in max_hops and station not in path:
            path[station], station = len(path), successors[station]
        cycle = list(path)[path.get(station, len(path)) :]
        max_hops |= dict.fromkeys(cycle, len(cycle) - 1)
        for station in reversed(path):
            max_hops.setdefault(station, 1 + max_hops.get(successors[station], 0))
    max_segments = pa.array(
        [max_hops[segment[:STATION_LENGTH]] for segment in segments]
    )
    return onward.select(["segment", "length_km"]).append_column(
        "most_segments", max_segments
    )


def _start_trips(legs: pa.Table) -> pa.Table:
    start_cols = [legs[name] for name in (*_COGROUP_KEYS, "station", "hour", "station")]
    initial_totals = [
        np.zeros(legs.num_rows, dtype) for dtype in (np.int32, float, float)
    ]
    return _advance_trips(
        pa.table(
            [*start_cols, *initial_totals, legs["most_segments"]],
            schema=_TRIP_ARROW_SCHEMA,
        ),
        legs,
    )


def _advance_trips(trips: pa.Table, legs: pa.Table) -> pa.Table:
    """Advance trips in vectorized steps until each ends (null ``day``) or reaches a later day."""
    station_cols = (trips["destination"], legs["station"], legs["next_station"])
    stations = pc.unique(
        pa.concat_arrays([column.combine_chunks() for column in station_cols])
    )
    current_station, leg_start, leg_end = (
        pc.index_in(column, stations).to_numpy().copy() for column in station_cols
    )
    day = trips["day"][0].as_py()
    departure = trips["departure"].to_numpy()
    leg_lookup = np.full((len(stations), 25), -1)
    leg_lookup[leg_start, legs["hour"].to_numpy() - 24 * day] = np.arange(legs.num_rows)
    leg_km = legs["km"].to_numpy()
    leg_minutes = legs["minutes"].to_numpy()
    segments, km, minutes, max_segments = (
        trips[name].to_numpy().copy() for name in _TRIP_ARROW_SCHEMA.names[-4:]
    )

    active_idx = np.arange(trips.num_rows)
    while len(active_idx):
        hour = np.minimum(
            departure[active_idx] - 24 * day + np.floor(minutes[active_idx] / 60), 24
        )
        leg_idx = leg_lookup[current_station[active_idx], hour.astype(int)]
        can_advance = (leg_idx >= 0) & (segments[active_idx] < max_segments[active_idx])
        active_idx = active_idx[can_advance]
        leg_idx = leg_idx[can_advance]
        current_station[active_idx] = leg_end[leg_idx]
        segments[active_idx] += 1
        km[active_idx] += leg_km[leg_idx]
        minutes[active_idx] += leg_minutes[leg_idx]

    arrival_day = np.minimum(
        np.floor((departure + np.floor(minutes / 60)) / 24), _MAX_EPOCH_DAY + 1
    )
    next_day = pa.array(
        arrival_day.astype(np.int64),
        mask=(arrival_day == day) | (arrival_day > _MAX_EPOCH_DAY),
    )
    position_cols = [
        trips["carriageway"],
        next_day,
        trips["origin"],
        departure,
        stations.take(current_station),
    ]
    return pa.table(
        [*position_cols, segments, km, minutes, max_segments], schema=_TRIP_ARROW_SCHEMA
    )
