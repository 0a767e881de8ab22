"""Test the report and data quality jobs on small inputs against hand-computed results.

The cases cover boundary conditions: values exactly at a threshold, ties, and midnight.
The ``make_reading`` default date, 9 March 2020, is a Monday, and adjacent stations are 5 km apart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from roadpulse.plans.catalog import JOBS
from tests.support import (
    A,
    B,
    C,
    D,
    parse_datetime,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

AB, BC, CD = f"{A}-{B}", f"{B}-{C}", f"{C}-{D}"
NORTHBOUND_STATIONS = ("01F0150N", "01F0100N")
MARCH = date(2020, 3, 1)
CASES: dict[str, tuple[dict, list[tuple]]] = {}


def register_case(job: str, gives: list[tuple], **tables) -> None:
    CASES[job] = tables, gives


def march_date(day: int) -> date:
    return date(2020, 3, day)


def march_reading(day: int, time: str, *station_ids: str, **overrides) -> dict:
    """Build a reading for the given day and time in March 2020."""
    return make_reading(f"2020/03/{day:02d} {time}", *station_ids, **overrides)


def when(day: int, time: str):
    return parse_datetime(f"2020-03-{day:02d} {time}")


register_case(
    "daily_segment_summary",
    readings=[
        march_reading(9, "07:00", speed=40, volume=6),
        march_reading(9, "07:00", kind=5, speed=10, volume=4),
        march_reading(9, "08:00", speed=40, volume=10),
        march_reading(9, "23:55", volume=None),
        march_reading(10, "00:00", kind=5),
    ],
    gives=[
        (AB, march_date(9), 3, 20, 7, 10, 7, 40),
        (AB, march_date(10), 1, 10, 0, 10, None, None),
    ],
)
register_case(
    "road_traffic_totals",
    readings=[
        make_reading(speed=50),
        march_reading(9, "08:00", speed=40),
        march_reading(9, "07:00", *NORTHBOUND_STATIONS, volume=None),
    ],
    gives=[
        (0, None, None, None, 2, 3, 20, 60, 1 / 3),
        (1, "01", None, None, 2, 3, 20, 60, 1 / 3),
        (2, "01", 0, None, 1, 2, 20, 45, 0.5),
        (2, "01", 1, None, 1, 1, 0, 90, 0),
        (3, "01", 0, MARCH, 1, 2, 20, 45, 0.5),
        (3, "01", 1, MARCH, 1, 1, 0, 90, 0),
    ],
)
register_case(
    "vehicle_mix",
    readings=[
        *[
            make_reading(kind=vehicle_type, volume=n)
            for vehicle_type, n in ((31, 6), (42, 1), (99, 1), (5, None))
        ],
        *[
            make_reading(start=B, end=C, kind=vehicle_type, volume=n)
            for vehicle_type, n in ((31, 3), (32, -3))
        ],
    ],
    gives=[(AB, MARCH, 6, 0, 0, 1, 0, 1, 0.75), (BC, MARCH, 3, -3, 0, 0, 0, 0, None)],
)
register_case(
    "vehicle_delay_hours",
    readings=[
        *[make_reading(speed=speed, volume=8) for speed in (40, 80, 160, -5)],
        make_reading(end="01FR150S"),
        make_reading(volume=-1),
    ],
    gives=[("01", 0, march_date(9), 120, 1 + 0.5 + 0.25, 0.5)],
)
register_case(
    "rolling_weekly_trend",
    readings=[
        *[march_reading(1, "07:00", speed=30)] * 2,
        march_reading(7, "07:00", speed=60),
        march_reading(8, "07:00", speed=100),
        march_reading(21, "07:00", volume=None),
    ],
    gives=[
        (AB, march_date(1), 1, 20, 30, None),
        (AB, march_date(7), 2, 30, 40, None),
        (AB, march_date(8), 2, 20, 80, 30),
        (AB, march_date(21), 1, 0, 90, 100),
    ],
)
register_case(
    "typical_speed_profile",
    readings=[
        *[
            march_reading(day, "07:00", speed=speed)
            for day, speed in ((9, 40), (10, 50), (11, 70), (12, 100))
        ],
        march_reading(14, "07:00", volume=None),
    ],
    gives=[
        (AB, 0, 7, 4, 65, 40, 50, 100, 0.25, 10),
        (AB, 1, 7, 1, 90, 90, 90, 90, 0, None),
    ],
)
register_case(
    "speed_anomalies",
    readings=[
        *[
            march_reading(9 + day, "07:00", speed=speed)
            for day, speed in enumerate((59, 60, 80, 90, 100))
        ],
        march_reading(9, "08:00", speed=10),
        march_reading(10, "08:00"),
    ],
    gives=[(march_date(9), 7, AB, 0, 59, 80, 5)],
)
register_case(
    "weighted_speed_bias",
    readings=[
        march_reading(9, "07:00", speed=40, volume=3),
        march_reading(9, "07:05", speed=60, volume=1),
        march_reading(9, "08:00", speed=80, volume=1),
        march_reading(9, "09:00", volume=0),
    ],
    gives=[(AB, 31, 60, 52, 2, 1)],
)
register_case(
    "climb_and_elevation_effect",
    readings=[
        make_reading(speed=100),
        make_reading(kind=42, speed=60),
        march_reading(9, "08:00", kind=42, speed=10),
        make_reading(start=B, end="01H0200S", speed=70),
    ],
    climb_segments=[(AB, 1)],
    gives=[
        (0, 1, 31, 1, 1, 70, 70),
        (1, 0, 31, 1, 1, 100, 100),
        (1, 0, 42, 1, 1, 60, 100),
    ],
)
register_case(
    "approx_speed_quantiles",
    readings=[make_reading(speed=speed) for speed in [30] * 30 + [60] * 40 + [90] * 30],
    gives=[(AB, 31, 100, 30, 60, 90)],
)
register_case(
    "top_bottlenecks",
    readings=[
        *[
            march_reading(9, f"0{hour}:00", *station_ids, speed=49)
            for station_ids, hours in {
                (A, B): 4,
                (B, C): 3,
                (C, D): 2,
                NORTHBOUND_STATIONS: 2,
                (A, C): 1,
            }.items()
            for hour in range(hours)
        ],
        march_reading(9, "09:00", speed=50),
    ],
    gives=[
        (MARCH, AB, "01", 5, 4, 1),
        (MARCH, "-".join(NORTHBOUND_STATIONS), "01", 2, 2, 3),
        (MARCH, BC, "01", 3, 3, 2),
        (MARCH, CD, "01", 2, 2, 3),
    ],
)
register_case(
    "congestion_episodes",
    readings=[
        march_reading(9, "23:59", speed=49),
        march_reading(10, "00:00", speed=20, volume=None),
        *[march_reading(10, "00:05", speed=speed) for speed in (40, 60)],
        *[march_reading(10, time, speed=30) for time in ("00:10", "00:20")],
    ],
    gives=[
        (AB, when(9, "23:55"), when(10, "00:00"), 2, 20, 10),
        (AB, when(10, "00:10"), when(10, "00:10"), 1, 30, 10),
        (AB, when(10, "00:20"), when(10, "00:20"), 1, 30, 10),
    ],
)
register_case(
    "congestion_spillback",
    readings=[
        *[
            march_reading(9, time, B, C, speed=30)
            for time in ("07:00", "07:20", "09:00", "11:00")
        ],
        *[march_reading(9, time, speed=30) for time in ("07:30", "09:00", "11:35")],
    ],
    gives=[(BC, AB, 4, 2, 20)],
)
register_case(
    "segment_capacity",
    readings=[
        # Densities of 12 and 60 at speeds of 90 and 50 lie on the line 100 - density / 1.2.
        *[march_reading(9, "07:00", speed=90, volume=90)] * 2,
        march_reading(9, "07:05", speed=50, volume=250),
        march_reading(9, "07:05", speed=99, volume=999, delay=5),
        march_reading(9, "07:10", speed=20),
        march_reading(9, "07:10", speed=0, delay=20),
        march_reading(9, "07:00", B, C),
    ],
    gives=[(AB, 2, 3000, 100, 3000), (BC, 1, 120, None, None)],
)
register_case(
    "jam_clusters",
    readings=[
        march_reading(9, "23:55", B, C, speed=30),
        march_reading(10, "00:00", B, C, speed=20),
        march_reading(10, "00:00", speed=40),
        march_reading(10, "00:00", C, D, speed=50),
        march_reading(10, "00:05", C, D, speed=10),
    ],
    gives=[
        (when(9, "23:55"), BC, when(10, "00:00"), 3, 2, 20),
        (when(10, "00:05"), CD, when(10, "00:05"), 1, 1, 10),
    ],
)

MOON_FESTIVAL_DAYS = [(20201001, "moon", 1), (20201002, "moon", 2)]
PRE_HOLIDAY_READINGS = [
    make_reading("2020/09/30 07:00", speed=10, extract_name="prior_moon")
]
register_case(
    "holiday_vs_workday",
    holiday_calendar=MOON_FESTIVAL_DAYS,
    pre_holiday_readings=PRE_HOLIDAY_READINGS,
    holiday_readings=[
        make_reading("2020/10/01 07:00", speed=40),
        make_reading("2020/10/02 07:00", speed=60, volume=None),
        make_reading("2020/10/02 08:00"),
    ],
    readings=[
        march_reading(9, "07:00", speed=100, volume=4),
        march_reading(14, "07:00"),
        march_reading(14, "08:00"),
    ],
    gives=[
        ("moon", AB, 7, 2, 1, 50, 100, 10, 4),
        ("moon", AB, 8, 1, 0, 90, None, 10, None),
    ],
)
register_case(
    "holiday_year_over_year",
    holiday_calendar=[(day, "New Year", 1) for day in (20170101, 20181230, 20200101)],
    holiday_readings=[
        make_reading("2017/01/01 07:00"),
        make_reading("2018/12/30 07:00", speed=60, volume=4),
        make_reading("2020/01/01 07:00", speed=70, volume=6),
        make_reading("2020/01/01 08:00"),
    ],
    gives=[("New Year", 2020, 1, 6, 4, 70, 60, 1.5)],
)
register_case(
    "holiday_best_hours",
    holiday_calendar=MOON_FESTIVAL_DAYS,
    pre_holiday_readings=PRE_HOLIDAY_READINGS,
    holiday_readings=[
        make_reading(f"2020/10/01 0{hour}:00", speed=speed)
        for hour, speed in enumerate((81, 80, 99, 10))
    ],
    gives=[("moon", -1, "01", 0, 1, 7, 0, 7, 0), ("moon", 1, "01", 0, 4, 0, 1, 1, 0)],
)
register_case(
    "holiday_direction_balance",
    holiday_calendar=MOON_FESTIVAL_DAYS,
    pre_holiday_readings=PRE_HOLIDAY_READINGS,
    holiday_readings=[
        make_reading("2020/10/01 07:00", kind=5),
        make_reading("2020/10/01 07:00", *NORTHBOUND_STATIONS, volume=30),
        make_reading("2020/10/02 07:00", volume=None),
    ],
    gives=[
        ("moon", "01", -1, 10, 0, 1, 10),
        ("moon", "01", 1, 10, 30, 0.25, -10),
        ("moon", "01", 2, 0, 0, None, -10),
    ],
)
register_case(
    "abnormal_speed_impact",
    holiday_calendar=MOON_FESTIVAL_DAYS,
    holiday_readings=[
        make_reading(f"2020/10/01 0{hour}:00", speed=speed, abnormal=flag)
        for hour, speeds_by_flag in enumerate(
            [{1: 49, 0: 50}, {1: 21, 0: 40}, {1: 5, None: 90, 7: 90}]
        )
        for flag, speed in speeds_by_flag.items()
    ],
    gives=[("moon", AB, 2, 35, 45, 1)],
)

register_case(
    "cleaning_funnel",
    readings=[
        make_reading("2020/02/30 07:00", speed=0, volume=1),
        make_reading(start="01F100S", volume=2),
        make_reading(end=NORTHBOUND_STATIONS[0], volume=4),
        make_reading(speed=0, kind=None, volume=8),
        make_reading(kind=None, volume=16),
        make_reading(speed=-1, volume=32),
    ],
    gives=[
        *[
            (table, stage, 0, 0, 0)
            for table in ("holiday_readings", "pre_holiday_readings")
            for stage in range(6)
        ],
        *[
            ("readings", stage, 6 - stage, min(stage, 1), volume)
            for stage, volume in enumerate((63, 62, 60, 56, 48, 32))
        ],
    ],
)
register_case(
    "validate_lookups",
    day_calendar=[(20200229, 1), (20210229, 1), (20200101, 1), (20200101, None)],
    holiday_calendar=[(20200101, "moon", 1)] * 2 + [(None, "moon", 1)],
    climb_segments=[(AB, 1), (f" {AB}", 1)],
    gives=[
        ("climb_segments", f" {AB}", "bad_key", 1),
        ("day_calendar", "20200101", "several_values", 2),
        ("day_calendar", "20210229", "bad_key", 1),
        ("holiday_calendar", None, "bad_key", 1),
        ("holiday_calendar", "20200101", "repeated", 2),
    ],
)
register_case(
    "late_arrival_profile",
    readings=[make_reading(delay=minutes) for minutes in (-5, 60, 61, 1440, 1441, 1)],
    gives=[(march_date(9), 6, 3, 1, 3600, 86_460, 86_460)],
)
register_case(
    "restated_hours",
    readings=[
        march_reading(9, "07:30", speed=80, delay=90),
        march_reading(9, "07:30", speed=82, delay=91),
        march_reading(9, "08:00", delay=120),
        march_reading(9, "09:00", delay=121, volume=None),
    ],
    gives=[
        (when(9, "07:00"), AB, 31, 1, 10, 80, 81, True),
        (when(9, "09:00"), AB, 31, 1, 0, None, 90, None),
    ],
)
register_case(
    "repeated_reading_report",
    readings=[
        make_reading(),
        make_reading("2020-3-9 7:00:00"),
        *[march_reading(9, "08:00", volume=volume) for volume in (None, 3, 5)],
        make_reading(kind=5),
    ],
    gives=[(AB, 6, 3, 2, 1, 13)],
)
register_case(
    "approx_heavy_station_pairs",
    readings=[make_reading()] * 4
    + [make_reading(start=A.lower())]
    + [make_reading(end=None)] * 295,
    gives=[(A, B, 4, 300)],
)
register_case(
    "segment_day_coverage",
    readings=[
        march_reading(9, "07:00"),
        march_reading(9, "07:04", kind=5),
        march_reading(9, "07:05"),
        march_reading(11, "00:00"),
    ],
    gives=[
        (AB, march_date(9), 2, 1, 2 / 288),
        (AB, march_date(10), 0, 0, 0),
        (AB, march_date(11), 1, 1, 1 / 288),
    ],
)
register_case(
    "reporting_gaps",
    readings=[
        march_reading(9, "22:30"),
        march_reading(9, "23:30", kind=5),
        march_reading(10, "00:00", speed=0),
        march_reading(10, "00:31"),
    ],
    gives=[(AB, when(9, "23:30"), when(10, "00:31"), 61)],
)
SIX_SLOTS = [
    (9, "23:45"),
    (9, "23:50"),
    (9, "23:55"),
    (10, "00:00"),
    (10, "00:05"),
    (10, "00:14"),
]
register_case(
    "stuck_sensor_runs",
    readings=[
        *[
            march_reading(*slot, *station_ids)
            for slot in SIX_SLOTS * 2
            for station_ids in ((A, B), (B, C))
        ],
        *[march_reading(*slot, C, D) for slot in SIX_SLOTS[:5]],
        *[march_reading(10, "00:00", B, C, speed=speed) for speed in (89, 91)],
    ],
    gives=[(AB, when(9, "23:45"), when(10, "00:10"), 6, 90)],
)
register_case(
    "fill_hourly_gaps",
    readings=[
        march_reading(9, "22:10", speed=40),
        march_reading(10, "02:50", speed=80),
        march_reading(10, "07:00"),
    ],
    gives=[
        (AB, when(9, "22:00"), 40, False),
        (AB, when(9, "23:00"), 50, True),
        (AB, when(10, "00:00"), 60, True),
        (AB, when(10, "01:00"), 70, True),
        (AB, when(10, "02:00"), 80, False),
        (AB, when(10, "07:00"), 90, False),
    ],
)
register_case(
    "station_flow_balance",
    readings=[
        make_reading(volume=6),
        make_reading(start=B, volume=2),
        make_reading(start=B, end=C, volume=None),
    ],
    gives=[
        (A, march_date(9), None, 6, None),
        (B, march_date(9), 8, 2, 0.25),
        (C, march_date(9), 0, None, None),
    ],
)
register_case(
    "suggest_station_aliases",
    readings=[
        march_reading(1, "07:00"),
        march_reading(2, "07:00", B, C),
        march_reading(3, "07:00", A, "01F0160S"),
        march_reading(4, "07:00", "01F0160S", C),
        march_reading(5, "07:00", A, "01F0171S"),
    ],
    gives=[(B, "01F0160S", when(2, "07:00"), when(3, "07:00"), 2)],
)
register_case(
    "feature_preview",
    readings=[
        *[
            march_reading(8, time, B, C, kind=vehicle_type)
            for time in ("09:00", "10:00")
            for vehicle_type in (31, 5)
        ],
        march_reading(8, "01:00", C, D),
        march_reading(9, "00:00"),
    ],
    gives=[
        (
            row_number,
            march_date(8),
            hour,
            segment,
            0,
            vehicle_type,
            10,
            90,
            0,
            2020,
            3,
            code,
            1,
        )
        for row_number, (segment, code, hour, vehicle_type) in enumerate(
            [
                (BC, 1, 9, 5),
                (BC, 1, 9, 31),
                (BC, 1, 10, 5),
                (BC, 1, 10, 31),
                (CD, 2, 1, 31),
            ],
            1,
        )
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected jobs and yield their futures. They are small enough to run concurrently."""
    items = [item for item in request.session.items if item.module is request.module]
    jobs = [item.callspec.params["job"] for item in items]
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), **CASES[job][0]) for job in jobs
    }

    def run_job(job):
        return collect_sorted_rows(JOBS[job](spark, data_dirs[job]))

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_results(results, job):
    assert results[job].result() == [
        tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        )
        for row in CASES[job][1]
    ]
