"""Jobs that build labelled training data for the congestion model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.concurrency import run_concurrently
from roadpulse.models.splitting import SEED, with_split
from roadpulse.operators import hourly
from roadpulse.operators.cleaning import clean
from roadpulse.operators.labelling import ROW_KEY, build_training_rows
from roadpulse.operators.lookups import find_duplicate_keys
from roadpulse.plans import views
from roadpulse.sources import archives
from roadpulse.sources.sinks import export_csv, materialize, write_report
from roadpulse.sources.stages import StagedPipeline
from roadpulse.sources.storage import resolve_output_folder
from roadpulse.sources.tables import InputSource, find, read_table


def training_set(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Add road attributes and a speed class label to the hourly car rows of ordinary days.

    Uses exported features if ``data`` provides a path for ``hourly_features``. Duplicate segments
    in the climb lookup table are exported to ``repeated_climb_segments``.
    """
    climb_segments = read_table(spark, data, "climb_segments")
    duplicates_dir = (
        resolve_output_folder(spark, output, "training_set") / "repeated_climb_segments"
    )
    steps = [
        lambda: views.features(spark, data, cars_only=True),
        lambda: export_csv(
            find_duplicate_keys(climb_segments, "segment"), duplicates_dir
        ),
    ]
    features, _ = run_concurrently(spark, steps)
    return build_training_rows(features, climb_segments)


def split_and_folds(
    spark: SparkSession, data: InputSource, *, seed: int = SEED
) -> DataFrame:
    """Deterministically assign each training row to the 10% holdout set or one of five folds."""
    split_df = with_split(views.read_training_data(spark, data), ROW_KEY, seed)
    return split_df.select(*ROW_KEY, "speed_class", "held_out", "fold")


def archives_to_training_set(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from downloaded archives to labelled training data.

    Saves the stages ``landed`` (including its quarantine), ``features`` and ``training_set`` and
    reports their row counts. A rerun with the same ``output`` skips completed stages.
    """
    output_dir = resolve_output_folder(spark, output, "archives_to_training_set")
    input_names = (
        "daily_archives",
        "station_aliases",
        "day_calendar",
        "climb_segments",
    )
    pipeline = StagedPipeline(
        output_dir, [find(spark, data, name) for name in input_names]
    )

    def ingest_archives() -> DataFrame:
        return archives.build_landing_rows(
            views.read_file_table(spark, data, "daily_archives")
        )

    def build_features() -> DataFrame:
        cleaned_df = clean(readings, read_table(spark, data, "station_aliases"))
        hourly_df = hourly.with_hourly_attributes(
            materialize(hourly.hourly_totals(cleaned_df), "hourly-totals")
        )
        return hourly.add_features(hourly_df, read_table(spark, data, "day_calendar"))

    def label_features() -> DataFrame:
        return build_training_rows(features, read_table(spark, data, "climb_segments"))

    landed_df = pipeline.save(
        "landed", ingest_archives, archives.LANDING_PARTITION_COLUMNS
    )
    readings = archives.select_accepted_readings(landed_df)
    features = pipeline.save("features", build_features)
    labelled_df = pipeline.save("training_set", label_features)

    tables = {
        "readings": readings,
        "quarantine": archives.select_quarantined_items(landed_df),
        "features": features,
        "training_set": labelled_df,
    }
    row_counts = run_concurrently(spark, [df.count for df in tables.values()])
    write_report(output_dir, rows=dict(zip(tables, row_counts)))
    return labelled_df
