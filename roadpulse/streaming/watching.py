"""Streaming consumers that detect congestion in cleaned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    session_window,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.functions.measures import is_car, is_congested, is_free_flow, speed_class
from roadpulse.functions.stations import segment_end_station, segment_start_station
from roadpulse.functions.times import minutes_interval, month_start, seconds_between
from roadpulse.sources.sinks import cached
from roadpulse.sources.storage import Location
from roadpulse.sources.stored import AppendTable, MergeTable
from roadpulse.streaming.consumer import TOLERANCE_MINUTES, Consumer, is_timely


class SegmentStatusTracker(Consumer):
    """Upserts each segment's latest car speed into ``status``; late rows never overwrite it."""

    cars_only = True

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._table = MergeTable(
            folder / "status",
            "segment string, reading_time timestamp_ntz, received_at timestamp_ntz, speed double,"
            " last_congested_at timestamp_ntz",
            _get_latest_status,
            lit("all"),
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        congested_at = when(is_congested(), col("reading_time"))
        car_readings = stream.filter(is_car()).withColumn(
            "last_congested_at", congested_at
        )
        return [self._by_batch(car_readings, "status", self._store)]

    def result(self) -> DataFrame:
        current_class = speed_class(col("speed")).alias("speed_class")
        status = self._table.read()
        return status.select(
            "segment", "reading_time", "speed", current_class, "last_congested_at"
        )

    def _store(self, car_readings: DataFrame, batch_id: int) -> None:
        self._table.merge(_get_latest_status(car_readings), batch_id)


class JamAlerts(Consumer):
    """Emits one alert per sustained traffic jam on a segment.

    On-time congested car readings at most ``GAP_MINUTES`` apart are sessionized into one jam.
    Each micro-batch writes the open jams to ``ongoing``, so a jam is visible as soon as it is
    detected. It is finalized and appended to ``alerts`` once no on-time reading can change it.
    """

    needs_arrival_order = cars_only = True

    GAP_MINUTES = 10
    LASTING_MINUTES = 10

    _SCHEMA = (
        "segment string, first_time timestamp_ntz, last_time timestamp_ntz, readings bigint,"
        " min_speed double"
    )

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._alerts = AppendTable(folder / "alerts", self._SCHEMA)
        self._ongoing = AppendTable(folder / "ongoing", self._SCHEMA)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        on_time_cars = stream.filter(is_car() & is_timely())
        car_readings = on_time_cars.select(
            "segment", "reading_time", "speed", "received_at"
        )
        return [self._by_batch(car_readings, "alerts", self._store)]

    def ongoing(self) -> DataFrame:
        """Return alerts for the jams still open after the last committed batch."""
        return self._lasting(
            self._ongoing.read_batch(self._alerts.last_commit()["batch"])
        )

    def result(self) -> DataFrame:
        return self._alerts.read().unionByName(self.ongoing())

    def _store(self, car_readings: DataFrame, batch_id: int) -> None:
        with cached(car_readings):
            new_intervals = (
                car_readings.filter(is_congested())
                .groupBy("segment", col("reading_time").alias("first_time"))
                .agg(count("*").alias("readings"), F.min("speed").alias("min_speed"))
                .withColumn("last_time", col("first_time"))
            )
            close_cutoff = F.max("received_at") - minutes_interval(
                TOLERANCE_MINUTES + self.GAP_MINUTES
            )
            is_closed = (
                col("last_time") < car_readings.agg(close_cutoff).scalar()
            ).eqNullSafe(True)
            open_jams = self._ongoing.read_batch(batch_id - 1)
            with cached(self._joined(new_intervals.unionByName(open_jams))) as jams:
                self._ongoing.append(jams.filter(~is_closed), batch_id)
                self._alerts.append(self._lasting(jams.filter(is_closed)), batch_id)

    def _joined(self, intervals: DataFrame) -> DataFrame:
        """Merge each segment's congestion intervals that are at most ``GAP_MINUTES`` apart."""
        gap_seconds = (
            seconds_between(col("first_time"), col("last_time")) + 60 * self.GAP_MINUTES
        )
        # Session windows are end-exclusive, so add 1 ms to include the boundary.
        session = session_window(
            "first_time", format_string("%d seconds 1 millisecond", gap_seconds)
        )
        return (
            intervals.groupBy(session, "segment")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("readings").alias("readings"),
                F.min("min_speed").alias("min_speed"),
            )
            .drop("session_window")
        )

    def _lasting(self, jams: DataFrame) -> DataFrame:
        duration = col("last_time") - col("first_time")
        return jams.filter(duration >= minutes_interval(self.LASTING_MINUTES))


class QueueTailWarnings(Consumer):
    """Emits a warning when free-flowing cars are directly upstream of a congested segment.

    A stream-stream join would pair every fast row with every slow one. Instead, each micro-batch
    is unioned with the previous state still within the watermark and pre-aggregated to one row per
    segment and reading time. A warning is therefore emitted in the batch that completes the match,
    and later batches upsert it.
    """

    needs_arrival_order = cars_only = True

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._cells = AppendTable(
            folder / "cells",
            "reading_time timestamp_ntz, segment string, fast_speed double, slow_speed double,"
            " received_at timestamp_ntz",
        )
        self._warnings = MergeTable(
            folder / "warnings",
            "reading_time timestamp_ntz, fast_segment string, slow_segment string,"
            " fast_speed double, slow_speed double",
            _merge_warnings,
            month_start("reading_time"),
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        speed_extremes = stream.filter(
            is_car() & is_timely() & (is_free_flow() | is_congested())
        ).select(
            "reading_time",
            "segment",
            when(is_free_flow(), col("speed")).alias("fast_speed"),
            when(is_congested(), col("speed")).alias("slow_speed"),
            "received_at",
        )
        return [self._by_batch(speed_extremes, "warnings", self._store)]

    def result(self) -> DataFrame:
        return self._warnings.read()

    def _store(self, speed_extremes: DataFrame, batch_id: int) -> None:
        previous_state = self._cells.read_batch(batch_id - 1)
        watermark = previous_state.agg(
            F.max("received_at") - minutes_interval(TOLERANCE_MINUTES)
        ).scalar()
        updated_state = (
            speed_extremes.unionByName(
                previous_state.filter(col("reading_time") >= watermark)
            )
            .groupBy("reading_time", "segment")
            .agg(
                F.max("fast_speed").alias("fast_speed"),
                F.min("slow_speed").alias("slow_speed"),
                F.max("received_at").alias("received_at"),
            )
        )
        self._cells.append(updated_state, batch_id)
        self._warnings.merge(
            _join_fast_to_slow_segments(self._cells.read_batch(batch_id)), batch_id
        )


def _get_latest_status(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("segment")
        .agg(
            F.max(struct("reading_time", "received_at", "speed")).alias("current"),
            F.max("last_congested_at").alias("last_congested_at"),
        )
        .select("segment", "current.*", "last_congested_at")
    )


def _join_fast_to_slow_segments(segment_speeds: DataFrame) -> DataFrame:
    fast = segment_speeds.dropna(subset="fast_speed").select(
        "reading_time",
        segment_end_station("segment").alias("station"),
        col("segment").alias("fast_segment"),
        "fast_speed",
    )
    slow = segment_speeds.dropna(subset="slow_speed").select(
        "reading_time",
        segment_start_station("segment").alias("station"),
        col("segment").alias("slow_segment"),
        "slow_speed",
    )
    joined = fast.join(slow, ["reading_time", "station"])
    return joined.filter(col("fast_segment") != col("slow_segment"))


def _merge_warnings(warnings: DataFrame) -> DataFrame:
    return warnings.groupBy("reading_time", "fast_segment", "slow_segment").agg(
        F.max("fast_speed").alias("fast_speed"), F.min("slow_speed").alias("slow_speed")
    )
