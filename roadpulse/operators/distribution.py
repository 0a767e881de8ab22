"""Size-based helpers for partitioning, broadcasting and file scan tuning."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode

from roadpulse.session import changed_settings

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024

# On-disk bytes per task. Readings compress so well that this is about two million rows.
TASK_BYTES = 8 * 1024 * 1024
_FILES_PER_TASK = 32
_PACKED_FILES_PER_TASK = 256

_ACTIVE_CONTEXTS_LOCK = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return spark._jconf.filesMaxPartitionBytes()


def size_in_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for ``table`` (the total file size for a scan)."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its estimated size is at most ``limit_bytes``.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(lookup) if size_in_bytes(lookup) <= limit_bytes else lookup


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``df`` by ``keys`` across all cores if it would use at most half of them.

    A few highly compressed files can be expensive to parse. Large inputs already have more splits
    than cores and are returned without a shuffle, as are streaming inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, *keys)


def repartition_by_input_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the input file size.

    Use this before grouping by high-cardinality keys. By default, Spark would partially aggregate a
    whole split in one task, then shuffle the groups to a fixed number of partitions. Here one task
    runs both the partial and the final aggregation, so it gets half of ``TASK_BYTES``.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = (leaves.apply(index) for index in range(leaves.size()))
    input_bytes = sum(
        node.relation().sizeInBytes()
        for node in inputs
        if node.nodeName() == "LogicalRelation"
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores + 2 * input_bytes // TASK_BYTES, *keys)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Cap file scan partitions at ``TASK_BYTES`` for actions run inside this context.

    A default-sized split holds over thirty million readings, too many to sort or aggregate in
    memory. Contexts may overlap, including across threads; the last to exit restores the settings.
    """
    with _ACTIVE_CONTEXTS_LOCK:
        if not _active_context_counts[spark]:
            split_bytes = min(spark._jconf.filesMaxPartitionBytes(), TASK_BYTES)
            open_cost = min(
                spark._jconf.filesOpenCostInBytes(), split_bytes // _FILES_PER_TASK
            )
            settings = {
                "spark.sql.files.maxPartitionBytes": str(split_bytes),
                "spark.sql.files.openCostInBytes": str(open_cost),
            }
            _restore_stacks[spark] = ExitStack()
            _restore_stacks[spark].enter_context(changed_settings(spark, settings))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _ACTIVE_CONTEXTS_LOCK:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _restore_stacks.pop(spark).close()


@contextmanager
def packed_scans(spark: SparkSession) -> Iterator[None]:
    """Pack small files into scan partitions, up to the split size, for actions in this context.

    Spark's default open cost is several MB per file, so small files produce many nearly empty
    tasks, each writing another small file. Threads must share one context, not open their own.
    """
    open_cost = get_max_partition_bytes(spark) // _PACKED_FILES_PER_TASK
    open_cost = min(open_cost, spark._jconf.filesOpenCostInBytes())
    with changed_settings(spark, {"spark.sql.files.openCostInBytes": str(open_cost)}):
        yield


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so it is not inlined into downstream filters and projections.

    The optimizer copies a column's expression into every filter on it, which doubles the cost of
    parsing. A generator acts as an optimization barrier. Spark allows only one per projection.
    """
    return explode(array(expr))
