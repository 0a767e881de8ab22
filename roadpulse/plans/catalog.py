"""Registry of all jobs, in pipeline order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from roadpulse.plans.features import csv_chain, training, yearly
from roadpulse.plans.forecasting import advice, evaluation, fitting, outlook, searching
from roadpulse.plans.holidays import comparisons, datasets
from roadpulse.plans.incremental import upkeep
from roadpulse.plans.ingest import csv_files, downloads
from roadpulse.plans.live import feeds
from roadpulse.plans.network import journeys, layout, tailbacks
from roadpulse.plans.quality import delivery, sensors
from roadpulse.plans.reports import capacity, congestion, speeds, volumes

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        downloads.listed_links,
        downloads.archive_manifest,
        downloads.pending_downloads,
        downloads.archive_audit,
        downloads.ingest_archives,
        csv_files.compact_daily_csv,
        csv_files.consolidate_year_csv,
        csv_files.land_readings,
        yearly.clean_readings,
        yearly.hourly_rollup,
        yearly.segment_dictionary,
        yearly.hourly_features,
        yearly.feature_preview,
        yearly.encode_with_saved_dictionary,
        training.training_set,
        training.split_and_folds,
        training.archives_to_training_set,
        csv_chain.slot_files_to_features,
        datasets.select_pre_holiday,
        datasets.append_csv_extracts,
        datasets.label_holiday_readings,
        datasets.holiday_rollup,
        datasets.holiday_features,
        datasets.holiday_features_abnormal,
        comparisons.holiday_vs_workday,
        comparisons.holiday_year_over_year,
        comparisons.holiday_best_hours,
        comparisons.holiday_direction_balance,
        comparisons.abnormal_speed_impact,
        fitting.congestion_model,
        searching.congestion_model_search,
        searching.search_to_saved_model,
        fitting.holiday_congestion_models,
        fitting.speed_regression,
        fitting.segment_profile_clusters,
        evaluation.feature_class_profile,
        evaluation.baseline_class_forecast,
        evaluation.class_roc_auc,
        evaluation.model_confusion_report,
        evaluation.feature_importance,
        evaluation.quarterly_backtest,
        outlook.half_hour_speed_forecast,
        outlook.forecast_coming_days,
        outlook.forecast_holidays,
        advice.departure_time_advice,
        upkeep.upsert_corrected_readings,
        upkeep.refresh_hourly_table,
        upkeep.extend_segment_dictionary,
        delivery.table_shapes,
        delivery.cleaning_funnel,
        delivery.rejected_readings,
        delivery.validate_lookups,
        delivery.late_arrival_profile,
        delivery.restated_hours,
        delivery.repeated_reading_report,
        delivery.approx_heavy_station_pairs,
        sensors.segment_day_coverage,
        sensors.reporting_gaps,
        sensors.stuck_sensor_runs,
        sensors.fill_hourly_gaps,
        sensors.station_flow_balance,
        sensors.approx_distinct_coverage,
        volumes.daily_segment_summary,
        volumes.road_traffic_totals,
        volumes.vehicle_mix,
        volumes.vehicle_delay_hours,
        volumes.rolling_weekly_trend,
        speeds.typical_speed_profile,
        speeds.speed_anomalies,
        speeds.weighted_speed_bias,
        speeds.climb_and_elevation_effect,
        speeds.approx_speed_quantiles,
        congestion.top_bottlenecks,
        congestion.congestion_episodes,
        congestion.congestion_spillback,
        capacity.segment_capacity,
        layout.resolve_station_renames,
        layout.suggest_station_aliases,
        layout.road_corridors,
        journeys.travel_time_reliability,
        journeys.fastest_route_times,
        journeys.timed_trip_times,
        tailbacks.jam_clusters,
        tailbacks.queue_lengths,
        feeds.stream_ingest_archives,
        feeds.stream_slot_files,
        feeds.stream_hourly_features,
        feeds.stream_drop_resends,
        feeds.stream_segment_status,
        feeds.stream_sliding_speed,
        feeds.stream_congestion_alerts,
        feeds.stream_queue_tail_warnings,
        feeds.stream_model_monitor,
    )
}
