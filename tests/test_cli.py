from __future__ import annotations

import datetime as dt
import inspect
import json

import pytest

from roadpulse.cli import main
from roadpulse.plans.catalog import JOBS
from tests.support import assert_same_rows, run_reference_query


def test_job_uses_paths_from_cli_arguments(spark, small_data, empty_data, tmp_path):
    table_args = [
        f"{name}={small_data}/{name}.parquet"
        for name in ("readings", "station_aliases")
    ]
    path_args = [
        "--data",
        empty_data,
        "--output",
        str(tmp_path),
        "--save",
        str(tmp_path / "result"),
    ]
    main(
        [
            "segment_dictionary",
            *path_args,
            "--table",
            table_args[0],
            "--table",
            table_args[1],
        ]
    )
    for output_name in ("dictionary", "result"):
        df = spark.read.parquet(str(tmp_path / output_name))
        assert_same_rows(df, run_reference_query("segment_dictionary", small_data))


def test_python_api_defaults_to_full_run():
    job_params = [inspect.signature(job).parameters for job in JOBS.values()]
    assert {
        params["settings"].default.rounds
        for params in job_params
        if "settings" in params
    } == {872}
    assert {
        params["candidates"].default for params in job_params if "candidates" in params
    } == {100}
