"""Running counts and exact quantiles that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when


def with_running_count(
    counts: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Add the cumulative sum (``running``) and the ``total`` of ``rows`` within each group.

    Each group is split into range buckets that are summed in parallel. The group-level window
    processes only one subtotal per bucket.

    Args:
        counts: one row per ``keys`` and ``order_cols``, with a ``rows`` count column.
        bucket: a bucketing expression that is monotonically non-decreasing in ``order_cols``.
    """
    bucketed = counts.withColumn("block", struct(*keys, bucket.alias("position")))
    group_window = Window.partitionBy(*[f"block.{key}" for key in keys])
    offsets = (
        bucketed.groupBy("block")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "block",
            (
                F.sum("rows").over(group_window.orderBy("block.position")) - col("rows")
            ).alias("offset"),
            F.sum("rows").over(group_window).alias("total"),
        )
    )
    bucket_running_count = F.sum("rows").over(
        Window.partitionBy("block").orderBy(*order_cols)
    )
    return (
        bucketed.withColumn("in_block", bucket_running_count)
        .join(offsets, "block")
        .select(
            *counts.columns, (col("offset") + col("in_block")).alias("running"), "total"
        )
    )


def value_at_percentile(value_col: str, percentile: int) -> Column:
    """Return an aggregate for ``value_col`` at the 1-based rank ceil(percentile * total / 100).

    Input rows must have ``running`` (the cumulative count in ascending order) and ``total``. The
    comparison uses integer arithmetic, so rounding errors cannot shift the rank.
    """
    return F.min(
        when(100 * col("running") >= percentile * col("total"), col(value_col))
    )


def value_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Count ``rows`` per group and distinct value, adding ``running`` and ``total``."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    return with_running_count(counts, keys, [value_col], bucket)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``rows`` count and one exact quantile per entry in ``percentiles``."""
    quantiles = [
        value_at_percentile(value_col, percentile).alias(name)
        for name, percentile in percentiles.items()
    ]
    histogram = value_histogram(df, keys, value_col, bucket)
    return histogram.groupBy(*keys).agg(F.sum("rows").alias("rows"), *quantiles)
