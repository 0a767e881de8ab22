"""Jobs that merge batches of readings into stored tables. Rerun with the same ``output`` to resume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from roadpulse.functions.times import month_start, quarter_start
from roadpulse.operators import hourly
from roadpulse.operators.batches import MIN_BATCHES, batch_id_by_arrival
from roadpulse.operators.cleaning import clean
from roadpulse.operators.dictionary import DICTIONARY_SCHEMA, build_new_entries
from roadpulse.operators.merging import (
    to_reading_versions,
    hourly_table,
    latest_versions,
    versions_table,
)
from roadpulse.plans import views
from roadpulse.sources.intake import IncrementalIngestor
from roadpulse.sources.sinks import materialize
from roadpulse.sources.storage import resolve_output_folder
from roadpulse.sources.stored import AppendTable, MergeTable
from roadpulse.sources.tables import InputSource, read_table


def upsert_corrected_readings(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    batches: int = MIN_BATCHES,
) -> DataFrame:
    """Upsert the latest version of each reading, handling resends, corrections and deletes.

    New and changed files are merged into ``versions`` in ``batches`` arrival-time intervals. A
    version without a measured speed is a tombstone. It is kept in the table but filtered from the
    result, so that a late-arriving older version cannot restore the deleted reading.
    """
    table = versions_table(
        resolve_output_folder(spark, output, "upsert_corrected_readings") / "versions"
    )
    aliases = read_table(spark, data, "station_aliases")

    def build_batches(readings: DataFrame) -> DataFrame:
        versions = to_reading_versions(views.repartition_by_day(readings), aliases)
        batch_id = batch_id_by_arrival(readings, "received_at", batches)
        return latest_versions(versions.withColumn("batch", batch_id), ["batch"])

    _merge_new_readings(table, data, build_batches, repeats_harmless=True)
    return table.read().filter(col("speed") != 0)


def refresh_hourly_table(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored rollup table ``hourly``.

    Readings are merged in one batch per arrival quarter, and each batch rewrites only the affected
    month partitions. Later runs read only new files, regardless of when their rows were received,
    so every reading is counted exactly once, even if an earlier run was interrupted.
    """
    table = hourly_table(
        resolve_output_folder(spark, output, "refresh_hourly_table") / "hourly"
    )
    aliases = read_table(spark, data, "station_aliases")

    def build_batches(readings: DataFrame) -> DataFrame:
        cleaned_df = clean(views.repartition_by_day(readings), aliases)
        batch_id = unix_date(quarter_start("received_at"))
        return hourly.hourly_totals(cleaned_df.withColumn("batch", batch_id), ["batch"])

    _merge_new_readings(table, data, build_batches, repeats_harmless=False)
    return hourly.with_hourly_attributes(table.read()).select(
        "obs_date",
        "hour",
        "segment",
        "vehicle_type",
        "readings",
        "volume",
        "speed",
        "last_received_at",
    )


def extend_segment_dictionary(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Append new segments to ``dictionary`` with the next available codes, preserving existing codes.

    Segments are added in order of the month they first arrived. Completed months are written first,
    then the latest month is appended to the saved dictionary.
    """
    dictionary_dir = (
        resolve_output_folder(spark, output, "extend_segment_dictionary") / "dictionary"
    )
    dictionary = AppendTable(dictionary_dir, f"{DICTIONARY_SCHEMA}, first_month date")
    first_seen = (
        views.read_clean_readings(spark, data)
        .groupBy("segment")
        .agg(F.min("received_at").alias("at"))
    )
    segments = first_seen.select("segment", month_start("at").alias("first_month"))
    segments = materialize(segments, "sightings")
    latest_month = segments.agg(F.max("first_month")).first()[0]
    for batch_df in (segments.filter(col("first_month") < latest_month), segments):
        dictionary.append(build_new_entries(dictionary.read(), batch_df))
    return dictionary.read()


def _merge_new_readings(
    table: MergeTable,
    data: InputSource,
    build_batches: Callable[[DataFrame], DataFrame],
    *,
    repeats_harmless: bool,
) -> None:
    """Merge pending batches from an earlier run, then new rows batched by ``build_batches``."""
    ingestor = IncrementalIngestor(table.folder / "intake")

    def merge_staged_batches() -> None:
        for batch in ingestor.batches():
            if batch.number > table.last_commit()["batch"]:
                table.merge(batch.read(), batch.number)

    merge_staged_batches()
    ingestor.take_new_rows(
        data, "readings", build_batches, repeats_harmless=repeats_harmless
    )
    merge_staged_batches()
    ingestor.release()
