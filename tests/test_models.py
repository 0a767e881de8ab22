"""Evaluate the models on held-out rows and check invariants that any fit must satisfy."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from roadpulse.models.clustering import cluster_profiles
from roadpulse.operators.labelling import ROW_KEY
from roadpulse.plans.features.training import split_and_folds
from roadpulse.plans.forecasting import outlook
from roadpulse.plans.live.feeds import stream_model_monitor
from roadpulse.sources.tables import Inputs
from tests.support import (
    A,
    B,
    C,
    D,
    assert_same_rows,
    run_reference_query,
    make_reading,
    collect_sorted_rows,
)

KEY = list(ROW_KEY)


@pytest.fixture(scope="module")
def training(medium_data):
    return run_reference_query("training_set", medium_data).to_pandas()


@pytest.fixture(scope="module")
def data(medium_data, tmp_path_factory):
    """Return the input tables with precomputed hourly features, so tests skip the aggregation."""
    features_path = tmp_path_factory.mktemp("saved") / "features.parquet"
    pq.write_table(run_reference_query("hourly_features", medium_data), features_path)
    return Inputs(medium_data, {"hourly_features": str(features_path)})


def majority_class_share(labels):
    return labels.value_counts(normalize=True).max()


def test_split_is_proportional_in_every_class_and_month(spark, data, training):
    split_pdf = (
        split_and_folds(spark, data)
        .toPandas()
        .merge(training, on=[*KEY, "speed_class"])
    )
    assert len(split_pdf) == len(training)
    assert (split_pdf.held_out == split_pdf.fold.isna()).all()
    for _, group in [
        (None, split_pdf),
        *split_pdf.groupby("speed_class"),
        *split_pdf.groupby("month"),
    ]:
        row_count = len(group)
        train_count = int((~group.held_out).sum())
        assert abs(row_count - train_count - row_count / 10) <= 1 + 1.5 * math.sqrt(
            row_count
        )
        for fold in range(5):
            assert abs(
                (group.fold == fold).sum() - train_count / 5
            ) <= 1 + 2 * math.sqrt(train_count)


def test_half_hour_forecast_beats_persistence_baseline(spark, medium_data):
    forecast = outlook.half_hour_speed_forecast(spark, medium_data)
    expected = run_reference_query("half_hour_neighbours", medium_data)
    assert_same_rows(forecast.drop("predicted_speed"), expected)
    pdf = forecast.toPandas()
    mse_scores = [
        ((pred - pdf.later_speed) ** 2).mean()
        for pred in (pdf.predicted_speed, pdf.speed)
    ]
    assert np.isfinite(pdf.predicted_speed).all() and mse_scores[0] < mse_scores[1]


def test_half_hour_forecast_falls_back_to_current_speed_without_history(
    spark, make_data
):
    speeds = {
        ("07:04", A, B): 60,
        ("07:30", A, B): 70,
        ("07:00", B, C): 20,
        ("07:00", B, B): 40,
    }
    rows = [
        make_reading(f"2020/10/01 {t}", start, end, speed=speed)
        for (t, start, end), speed in speeds.items()
    ]
    # This reading's target speed falls after the cutoff, so it must be excluded from training.
    rows += [
        make_reading("2020/09/30 23:30", C, D),
        make_reading("2020/10/01 00:00", C, D, speed=10),
    ]
    forecast = outlook.half_hour_speed_forecast(spark, make_data(readings=rows))
    assert collect_sorted_rows(forecast.drop("slot")) == [
        (f"{A}-{B}", 60, 30, 70, 60),
        (f"{A}-{B}", 70, None, None, 70),
        (f"{B}-{B}", 40, 20, None, 40),
        (f"{B}-{C}", 20, None, None, 20),
        (f"{C}-{D}", 10, None, None, 10),
    ]


@pytest.mark.parametrize(
    "levels, clusters", [([1, 1, 2], 2), ([1, 1, 1, 2, 3, 4, 10**6], 4)]
)
def test_cluster_count_is_min_of_k_and_distinct_profiles(spark, levels, clusters):
    rows = [(str(index), [float(level)] * 24) for index, level in enumerate(levels)]
    assignments = cluster_profiles(
        spark.createDataFrame(rows, ["segment", "profile"]), 4, 20
    ).collect()
    assert {row.cluster_id for row in assignments} == set(range(clusters))
    assert len({(row.profile[0], row.cluster_id) for row in assignments}) == len(
        set(levels)
    )
