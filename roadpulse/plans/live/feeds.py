"""One job per consumer of the live feed."""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from roadpulse.functions.measures import is_car, sum_or_zero
from roadpulse.models.classifier import SpeedClassifier, fit_classifier
from roadpulse.models.encoding import class_cells
from roadpulse.models.settings import FEATURES, BoostSettings
from roadpulse.operators.batches import (
    estimate_batch_count,
    batch_id_by_arrival,
    batch_id_by_hash,
)
from roadpulse.operators.calendar import with_holiday_code
from roadpulse.operators.cleaning import clean
from roadpulse.operators.distribution import repartition_small_scan
from roadpulse.operators.hourly import FEATURE_COLUMNS, HOUR_KEY
from roadpulse.operators.labelling import ROW_KEY, build_training_rows
from roadpulse.plans import views
from roadpulse.plans.forecasting.evaluation import HISTORY_END
from roadpulse.plans.forecasting.fitting import load_with_codes, save_with_codes
from roadpulse.sources.intake import IncrementalIngestor
from roadpulse.sources.sinks import materialize
from roadpulse.sources.storage import Location, resolve_output_folder
from roadpulse.sources.tables import (
    FILE_PATTERNS,
    InputSource,
    list_empty_files,
    is_parquet,
    locate,
    read_table_stream,
    read_table,
)
from roadpulse.streaming.consumer import Consumer
from roadpulse.streaming.loading import ArchiveLoader, ReadingDeduplicator
from roadpulse.streaming.replay import replay
from roadpulse.streaming.rollups import HourlyRollup, SlidingWindowSpeed, SlotFileRollup
from roadpulse.streaming.scoring import ModelMonitor
from roadpulse.streaming.watching import (
    JamAlerts,
    QueueTailWarnings,
    SegmentStatusTracker,
)


def stream_ingest_archives(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Load each newly downloaded daily archive exactly once and return the stored totals per date."""
    loader = ArchiveLoader(
        resolve_output_folder(spark, output, "stream_ingest_archives")
    )
    _run_consumer(spark, data, "daily_archives", loader, feed, batches)
    if feed_folder := _resolve_feed_folder(spark, data, "daily_archives", feed):
        loader.quarantine_empty(list_empty_files(feed_folder, "daily_archives"))
    return (
        loader.result()
        .groupBy("archive_date")
        .agg(
            count_distinct("file_path").alias("archives"),
            count("*").alias("readings"),
            sum_or_zero("volume").alias("volume"),
        )
    )


def stream_slot_files(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Incrementally aggregate five-minute CSV files into hourly speed and volume."""
    aliases = read_table(spark, data, "station_aliases")
    rollup = SlotFileRollup(
        resolve_output_folder(spark, output, "stream_slot_files"), aliases
    )
    hourly = _run_consumer(spark, data, "unpacked_files", rollup, feed, batches)
    return hourly.select(*HOUR_KEY, "readings", "volume", "speed")


def stream_hourly_features(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Maintain hourly speed, volume and day type, updating past hours as late readings arrive."""
    rollup = HourlyRollup(
        resolve_output_folder(spark, output, "stream_hourly_features")
    )
    hourly = _run_consumer(spark, data, "readings", rollup, feed, batches)
    features = with_holiday_code(hourly, read_table(spark, data, "day_calendar"))
    return features.select([name for name in FEATURE_COLUMNS if name != "segment_code"])


def stream_drop_resends(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Deduplicate the feed so that each reading is emitted once."""
    deduplicator = ReadingDeduplicator(
        resolve_output_folder(spark, output, "stream_drop_resends")
    )
    return _run_consumer(spark, data, "readings", deduplicator, feed, batches)


def stream_segment_status(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Track each segment's latest car speed and when it was last congested."""
    tracker = SegmentStatusTracker(
        resolve_output_folder(spark, output, "stream_segment_status")
    )
    return _run_consumer(spark, data, "readings", tracker, feed, batches)


def stream_sliding_speed(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Publish each segment's 15-minute car speed every five minutes; quarantine late readings."""
    sliding_speed = SlidingWindowSpeed(
        resolve_output_folder(spark, output, "stream_sliding_speed")
    )
    return _run_consumer(spark, data, "readings", sliding_speed, feed, batches)


def stream_congestion_alerts(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Emit one alert per jam that lasts at least ten minutes, including ongoing jams."""
    alerts = JamAlerts(resolve_output_folder(spark, output, "stream_congestion_alerts"))
    return _run_consumer(spark, data, "readings", alerts, feed, batches)


def stream_queue_tail_warnings(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Emit a warning where free-flowing cars are directly upstream of a congested segment."""
    warnings = QueueTailWarnings(
        resolve_output_folder(spark, output, "stream_queue_tail_warnings")
    )
    return _run_consumer(spark, data, "readings", warnings, feed, batches)


def stream_model_monitor(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    feed: str | None = None,
    batches: int | None = None,
    cutoff: dt.date = HISTORY_END,
    settings: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Incrementally score completed hours from ``cutoff`` onwards and track daily accuracy.

    The classifier is fitted on the hours before ``cutoff`` and saved, with its segment codes, as
    ``model``; later runs reuse it. ``feed`` supplies completed hours as Parquet files of hourly
    features. If it is unset, each run scores the new or changed hours in the stored readings.
    """
    output_folder = resolve_output_folder(spark, output, "stream_model_monitor")
    model_path = output_folder / "model"
    is_history = col("obs_date") < cutoff
    get_training_data = cache(
        lambda: materialize(views.read_training_data(spark, data), "training")
    )
    if not SpeedClassifier.is_saved(model_path):
        history = get_training_data().filter(is_history)
        if fitted_model := fit_classifier(
            class_cells(history, FEATURES), FEATURES, settings
        ):
            save_with_codes(fitted_model, history, model_path)
    if feed:
        features = read_table_stream(Location(spark, feed), "hourly_features")
        hourly = build_training_rows(
            features, read_table(spark, data, "climb_segments")
        )
    else:
        hourly = get_training_data()
    model = None
    if SpeedClassifier.is_saved(model_path):
        hourly, model = load_with_codes(model_path, hourly)
    monitor, hourly = ModelMonitor(output_folder, model), hourly.filter(~is_history)

    def ingest_unscored(ingestor: IncrementalIngestor) -> None:
        unscored = hourly.join(
            monitor.scored_hours(), [*ROW_KEY, "speed_class"], "left_anti"
        )
        with_day = unscored.withColumn("day", col("obs_date").cast("timestamp_ntz"))
        batch_id = batch_id_by_arrival(
            with_day, "day", batches or estimate_batch_count(get_training_data())
        )
        ingestor.take(with_day.withColumn("batch", batch_id).drop("day"))

    monitor.bind(Location(spark, feed).uri() if feed else "the stored readings")
    if feed:
        monitor.catch_up(hourly)
    else:
        replay(monitor, hourly.schema, ingest_unscored)
    return monitor.result()


def _run_consumer(
    spark: SparkSession,
    data: InputSource,
    table_name: str,
    consumer: Consumer,
    feed: str | None,
    batches: int | None,
) -> DataFrame:
    """Run ``consumer`` on new data from ``feed`` if set, or from the stored table ``table_name``."""

    def preprocess(stream: DataFrame) -> DataFrame:
        if table_name == "readings":
            return clean(stream, read_table(spark, data, "station_aliases"))
        return stream

    if feed_folder := _resolve_feed_folder(spark, data, table_name, feed):
        consumer.bind(feed_folder.uri())
        consumer.catch_up(preprocess(read_table_stream(feed_folder, table_name)))
        return consumer.result()

    table = read_table(spark, data, table_name)

    def assign_batches(df: DataFrame) -> DataFrame:
        filtered = df.filter(is_car()) if consumer.cars_only else df
        return _with_batch_id(filtered, batches or estimate_batch_count(table))

    def ingest_new_rows(ingestor: IncrementalIngestor) -> None:
        ingestor.take_new_rows(
            data, table_name, assign_batches, in_order=consumer.needs_arrival_order
        )

    consumer.bind(f"the stored {table_name}")
    replay(consumer, table.schema, ingest_new_rows, preprocess)
    return consumer.result()


def _resolve_feed_folder(
    spark: SparkSession, data: InputSource, table_name: str, feed: str | None
) -> Location | None:
    """Return the ``feed`` folder if set, else the table's folder if it holds raw files, else None."""
    if feed:
        return Location(spark, feed)
    source = locate(spark, data, table_name)
    return source if table_name in FILE_PATTERNS and not is_parquet(source) else None


def _with_batch_id(df: DataFrame, batches: int) -> DataFrame:
    """Add a ``batch`` column based on arrival time if available, otherwise on a hash of the key."""
    if "time_text" in df.columns:
        repartitioned = views.repartition_by_day(df)
        key_col = "time_text"
        arrival_col = "received_at"
    else:
        repartitioned = repartition_small_scan(df, "file_path")
        key_col = "file_path"
        arrival_col = "fetched_at"
    if arrival_col in df.columns:
        return repartitioned.withColumn(
            "batch", batch_id_by_arrival(df, arrival_col, batches)
        )
    return repartitioned.withColumn("batch", batch_id_by_hash(key_col, batches))
