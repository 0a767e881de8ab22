"""Split a stored table into batches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, pmod, xxhash64

from roadpulse.functions.times import epoch_seconds
from roadpulse.operators.distribution import (
    TASK_BYTES,
    get_shuffle_partitions,
    size_in_bytes,
)

MIN_BATCHES = 3


def estimate_batch_count(df: DataFrame) -> int:
    """Estimate how many batches are needed for each batch's state to fit on the executors."""
    spark = df.sparkSession
    batch_bytes = (
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        * TASK_BYTES
    )
    return max(MIN_BATCHES, math.ceil(size_in_bytes(df) / batch_bytes))


def batch_id_by_arrival(df: DataFrame, arrival_col: str, n_batches: int) -> Column:
    """Return a zero-based batch id by splitting the ``arrival_col`` range into equal intervals."""
    arrival_time = col(arrival_col)
    min_epoch, max_epoch, null_count = df.agg(
        epoch_seconds(F.min(arrival_time)),
        epoch_seconds(F.max(arrival_time)),
        count_if(arrival_time.isNull()),
    ).first()
    if null_count:
        raise ValueError(
            f"{null_count} rows have no {arrival_col}, so their order of arrival is unknown"
        )
    if min_epoch is None:
        return lit(0)
    period_seconds = (max_epoch - min_epoch) // n_batches + 1
    return floor((epoch_seconds(arrival_time) - min_epoch) / period_seconds)


def batch_id_by_hash(key_col: str, n_batches: int) -> Column:
    """Return a zero-based batch id by hashing ``key_col``, for tables with no arrival time."""
    return pmod(xxhash64(key_col), lit(n_batches))
