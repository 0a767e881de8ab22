"""Detect congestion that spans multiple segments.

Both operators take cells: one row per congested ``segment`` and ``slot``, with its ``speed``. They
group cells by station instead of joining them pairwise, so the work at a busy junction is linear in
its number of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    right,
    when,
)

from roadpulse.functions.measures import sum_or_zero
from roadpulse.functions.stations import (
    SEGMENT_LENGTH,
    explode_endpoints,
    segment_end_station,
    segment_start_station,
)
from roadpulse.operators.components import connected_components
from roadpulse.operators.routes import find_shortest_paths
from roadpulse.operators.slots import with_first_slot
from roadpulse.sources.sinks import materialize


def detect_jams(cells: DataFrame) -> DataFrame:
    """Return one row per connected component of cells that are adjacent in time or at a station.

    Consecutive cells on the same segment are first merged into an episode. An episode's ID is its
    first slot followed by its segment, so the minimum ID in a component identifies where the jam
    began.
    """
    episode_id = concat(col("first_slot").cast("string"), "segment")
    cells = with_first_slot(cells).select(
        "segment", "slot", "speed", episode_id.alias("node")
    )
    cells = materialize(cells, "jam-cells")
    return (
        cells.join(connected_components(_link_adjacent_episodes(cells)), "node", "left")
        .groupBy(coalesce("component", "node").alias("jam"))
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            count("*").alias("cells"),
            count_distinct("segment").alias("segments"),
            F.min("speed").alias("min_speed"),
        )
        .withColumn("first_segment", right("jam", lit(SEGMENT_LENGTH)))
        .select(
            "first_slot", "first_segment", "last_slot", "cells", "segments", "min_speed"
        )
    )


def detect_queues(cells: DataFrame) -> DataFrame:
    """Summarize, per slot, the queue upstream of each head (a cell with no downstream cell)."""
    flagged_cells = materialize(_mark_queue_heads(cells), "queue-cells")
    heads = flagged_cells.filter("is_head").withColumnRenamed("start", "origin")
    upstream_cells = flagged_cells.filter(~col("is_head"))
    inbound_stats = upstream_cells.groupBy("slot", col("end").alias("destination")).agg(
        count("*").alias("cells"), F.min("speed").alias("speed")
    )

    # Traverse the station graph upstream, visiting only stations that have inbound cells.
    reversed_edges = upstream_cells.selectExpr(
        "slot", "end AS origin", "start AS destination", "1 AS cost"
    )
    reversed_edges = reversed_edges.join(
        inbound_stats, ["slot", "destination"], "left_semi"
    )
    zero_hop_paths = heads.selectExpr(
        "slot", "origin", "origin AS destination", "0 AS cost"
    ).distinct()
    upstream_paths = (
        find_shortest_paths(reversed_edges, ["slot"], heads)
        .drop("hops")
        .unionByName(zero_hop_paths)
    )
    tail_stats = (
        upstream_paths.join(inbound_stats, ["slot", "destination"], "left")
        .groupBy("slot", "origin")
        .agg(
            sum_or_zero("cells").alias("cells"),
            F.max(when(col("cells") > 0, col("cost") + 1).otherwise(0)).alias("depth"),
            F.min("speed").alias("tail_speed"),
        )
    )
    return heads.join(tail_stats, ["slot", "origin"]).select(
        "slot",
        col("segment").alias("head_segment"),
        (col("cells") + 1).alias("segments"),
        "depth",
        least("speed", "tail_speed").alias("min_speed"),
    )


def _mark_queue_heads(cells: DataFrame) -> DataFrame:
    """Add ``start``, ``end`` and ``is_head`` (no other cell in the slot starts at ``end``)."""
    start = segment_start_station("segment")
    end = segment_end_station("segment")
    outbound_count = count_if(~col("arrives")).over(
        Window.partitionBy("slot", "station")
    )
    return (
        cells.select("slot", "segment", "speed", explode_endpoints("segment"))
        .withColumn("is_head", outbound_count == (start == end).cast("int"))
        .filter("arrives")
        .select(
            "slot",
            "segment",
            "speed",
            start.alias("start"),
            end.alias("end"),
            "is_head",
        )
    )


def _link_adjacent_episodes(cells: DataFrame) -> DataFrame:
    """Build edges from each episode to the minimum episode ID at the same station and slot.

    Only stations with both inbound and outbound cells in that slot produce edges.
    """
    station_window = Window.partitionBy("slot", "station")
    has_inbound_and_outbound = F.max("arrives").over(station_window) & ~F.min(
        "arrives"
    ).over(station_window)
    return (
        cells.select("slot", "node", explode_endpoints("segment"))
        .select(
            "node",
            when(has_inbound_and_outbound, F.min("node").over(station_window)).alias(
                "other"
            ),
        )
        .filter(col("node") != col("other"))
    )
