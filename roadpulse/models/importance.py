"""Permutation feature importance for classifiers (Breiman, 2001)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    pmod,
    rank,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadpulse.functions.measures import fraction_where
from roadpulse.models.classifier import SCORES, SpeedClassifier
from roadpulse.models.metrics import is_right
from roadpulse.operators.distribution import get_shuffle_partitions
from roadpulse.operators.labelling import ROW_KEY

IMPORTANCE_SCHEMA = (
    "segment string, feature string, hours bigint, score_shift double, changed_share double,"
    " accuracy_drop double, importance double, importance_rank int"
)

_ROWS_PER_BUCKET = 10_000


def permutation_importance(
    model: SpeedClassifier, split_df: DataFrame, seed: int
) -> DataFrame:
    """Compute feature importance by permuting one feature at a time and rescoring every row.

    Returns one row per feature and segment, plus an overall row per feature with a null segment:

    * ``score_shift``: the mean probability mass that moves to other classes;
    * ``changed_share``: the fraction of rows whose predicted class changes;
    * ``accuracy_drop``: the decrease in accuracy on held-out rows, null if there are none;
    * ``importance``: ``score_shift`` normalized across features, ranked in ``importance_rank``.
    """
    features = model.encoder.features
    baseline = struct(*SCORES, "predicted_class").alias("before")
    exploded_df = model.predict(_with_donor_row(split_df, features, seed)).select(
        "segment",
        "speed_class",
        "held_out",
        "donor",
        baseline,
        *features,
        explode(lit(list(features))).alias("feature"),
    )
    permuted_cols = {
        name: when(col("feature") == name, col(f"donor.{name}")).otherwise(col(name))
        for name in features
    }
    score_shift = (
        sum(F.abs(col(score) - col(f"before.{score}")) for score in SCORES) / 2
    )
    accuracy_drop = is_right("before.predicted_class").cast("int") - is_right().cast(
        "int"
    )
    class_changed = col("predicted_class") != col("before.predicted_class")
    segment_window = Window.partitionBy("segment")
    return (
        model.predict(exploded_df.withColumns(permuted_cols))
        .groupingSets([["segment", "feature"], ["feature"]], "segment", "feature")
        .agg(
            count("*").alias("hours"),
            avg(score_shift).alias("score_shift"),
            fraction_where(class_changed).alias("changed_share"),
            avg(when(col("held_out"), accuracy_drop)).alias("accuracy_drop"),
        )
        .withColumns(
            {
                "importance": try_divide(
                    "score_shift", F.sum("score_shift").over(segment_window)
                ),
                "importance_rank": rank().over(
                    segment_window.orderBy(desc("score_shift"))
                ),
            }
        )
    )


def _with_donor_row(df: DataFrame, features: tuple[str, ...], seed: int) -> DataFrame:
    """Add ``donor``: the next row's features, cyclically, within a hash bucket of bounded size."""
    n_buckets = max(1, math.ceil(df.count() / _ROWS_PER_BUCKET))
    row_hash = xxhash64(lit("donor"), lit(seed), *ROW_KEY)
    window = Window.partitionBy("deck").orderBy(row_hash, *ROW_KEY)
    values = struct(*features)
    n_partitions = min(n_buckets, get_shuffle_partitions(df.sparkSession))
    bucketed_df = df.withColumn("deck", pmod(row_hash, lit(n_buckets))).repartition(
        n_partitions, "deck"
    )
    return bucketed_df.withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )
