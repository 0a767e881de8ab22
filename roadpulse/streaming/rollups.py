"""Consumers that aggregate speed and volume by hour or sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when
from pyspark.sql.streaming import DataStreamWriter

from roadpulse.domain import SLOT_MINUTES
from roadpulse.functions.measures import is_car, sum_or_zero
from roadpulse.functions.times import date_of, minutes_interval, slot_start
from roadpulse.operators.cleaning import clean
from roadpulse.operators.hourly import with_hourly_attributes, hourly_totals
from roadpulse.operators.merging import hourly_table
from roadpulse.sources import lines
from roadpulse.sources.intake import ChangedInputError
from roadpulse.sources.sinks import cached
from roadpulse.sources.storage import Location
from roadpulse.sources.stored import AppendTable, MergeTable
from roadpulse.streaming.consumer import Consumer, is_timely


class HourlyRollup(Consumer):
    """Upserts hourly totals of cleaned readings into ``hourly``, with no cutoff for late data."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._table = hourly_table(folder / "hourly")

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._by_batch(stream, "hourly", self._store)]

    def result(self) -> DataFrame:
        return with_hourly_attributes(self._table.read())

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(hourly_totals(batch_df), batch_id)


class SlotFileRollup(HourlyRollup):
    """An ``HourlyRollup`` of five-minute CSV files that writes invalid lines to ``quarantine``."""

    def __init__(self, folder: Location, aliases_df: DataFrame) -> None:
        super().__init__(folder)
        self._aliases = aliases_df
        self._quarantine = AppendTable(folder / "quarantine", lines.BAD_LINE_SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(lines.parse_slot_files(batch_df)) as parsed_df:
            self._quarantine.append(lines.select_bad_lines(parsed_df), batch_id)
            super()._store(
                clean(lines.select_valid_lines(parsed_df), self._aliases), batch_id
            )


class SlidingWindowSpeed(Consumer):
    """Maintains each segment's 15-minute mean car speed in ``windows``, sliding every five minutes.

    A window is published on its first reading and updated as more arrive. Windows are stored as
    additive totals partitioned by date, so a batch needs no state besides the table and rewrites
    only the partitions it shares with earlier batches. Cleaned car readings that arrive too early
    or too late are written to ``set_aside``.
    """

    needs_arrival_order = cars_only = True

    LENGTH_MINUTES = 15

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self._table = MergeTable(
            folder / "windows",
            "segment string, window_start timestamp_ntz, readings bigint, volume bigint,"
            " speed_sum double",
            _sum_window_totals,
            date_of("window_start"),
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._by_batch(stream.filter(is_car()), "windows", self._store)]

    def result(self) -> DataFrame:
        self._require_totals()
        mean_speed = col("speed_sum") / col("readings")
        return self._table.read().withColumn("speed", mean_speed).drop("speed_sum")

    def _store(self, cars_df: DataFrame, batch_id: int) -> None:
        self._require_totals()
        quarantine_table = AppendTable(self.folder / "set_aside", cars_df.schema)
        with cached(cars_df):
            quarantine_table.append(cars_df.filter(~is_timely()), batch_id)
            self._table.merge(
                self._totals(cars_df.filter(is_timely())), batch_id, totals=True
            )

    def _totals(self, cars_df: DataFrame) -> DataFrame:
        """Aggregate car readings by window, range-partitioned by day so each task writes few files.

        Readings are exploded into their windows only after the shuffle. Readings just after
        midnight are also assigned to the previous day, where some of their windows start.
        """
        slots_df = cars_df.select(
            "segment", slot_start("reading_time").alias("slot"), "speed", "volume"
        )
        window_starts = [
            col("slot") - minutes_interval(n)
            for n in range(0, self.LENGTH_MINUTES, SLOT_MINUTES)
        ]
        first_day = window_starts[-1].cast("date")
        last_day = date_of("slot")
        days = when(first_day == last_day, array(last_day)).otherwise(
            array(first_day, last_day)
        )
        return (
            slots_df.withColumn("day", explode(days))
            .repartitionByRange("day", "segment")
            .withColumn("window_start", explode(array(window_starts)))
            .filter(date_of("window_start") == col("day"))
            .groupBy("day", "segment", "window_start")
            .agg(
                count("*").alias("readings"),
                sum_or_zero("volume").alias("volume"),
                F.sum("speed").alias("speed_sum"),
            )
        )

    def _require_totals(self) -> None:
        last_commit = self._table.last_commit()
        if last_commit["batch"] >= 0 and not last_commit.get("totals"):
            raise ChangedInputError(
                f"{self.folder.path} holds means, not totals; use a new output"
            )


def _sum_window_totals(totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("readings", "volume", "speed_sum")]
    return totals.groupBy("segment", "window_start").agg(*sums)
