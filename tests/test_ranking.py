"""Check exact ranks against brute-force results and estimates against their error bounds."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql.functions import col, floor

from roadpulse.operators.dictionary import build_dictionary
from roadpulse.operators.ranking import exact_quantiles
from roadpulse.plans.quality.sensors import approx_distinct_coverage
from roadpulse.plans.reports.speeds import approx_speed_quantiles
from tests.support import run_reference_query, collect_sorted_rows


def test_large_dictionary_assigns_consecutive_codes_in_code_point_order(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("01AaＦ\U0001f697", k=6)) for _ in range(5000)]
    dictionary = build_dictionary(
        spark.createDataFrame([(name,) for name in names], ["segment"])
    )
    assert collect_sorted_rows(dictionary) == [
        (name, code) for code, name in enumerate(sorted(set(names)))
    ]


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(-99, 100), k=size)) for size in (1, 2, 100, 777)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "size int, value int")
    percentiles = {"p7": 7, "p50": 50, "p100": 100}
    quantiles_df = exact_quantiles(
        df, ["size"], "value", floor(col("value") / 10), percentiles
    )
    assert collect_sorted_rows(quantiles_df) == [
        (
            size,
            size,
            *(
                values[(percentile * size + 99) // 100 - 1]
                for percentile in percentiles.values()
            ),
        )
        for size, values in groups.items()
    ]


def test_approx_speed_quantiles_are_within_one_percent_rank_error(spark, medium_data):
    groups = defaultdict(list)
    for row in run_reference_query("clean_readings", medium_data).to_pylist():
        groups[row["segment"], row["vehicle_type"]].append(row["speed"])
    estimates = approx_speed_quantiles(spark, medium_data).collect()
    assert len(estimates) == len(groups)
    for segment, vehicle_type, count, *quantiles in estimates:
        speeds = groups[segment, vehicle_type]
        assert count == len(speeds) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.15, 0.5, 0.85), quantiles):
            assert estimate in speeds
            assert (
                sum(speed < estimate for speed in speeds)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (probability - 0.01) * count - 1
            )


def test_approx_distinct_slot_counts_are_within_five_percent(spark, medium_data):
    groups = defaultdict(list)
    for row in run_reference_query("clean_readings", medium_data).to_pylist():
        time = row["reading_time"]
        slot = (row["segment"], time.date(), time.hour, time.minute // 5)
        for month in (row["received_at"].date().replace(day=1), None):
            groups[row["segment"][:2], month].append(slot)
    estimates = approx_distinct_coverage(spark, medium_data).collect()
    assert len(estimates) == len(groups)
    for road, month, count, estimate in estimates:
        distinct_count = len(set(groups[road, month]))
        assert count == len(groups[road, month])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
