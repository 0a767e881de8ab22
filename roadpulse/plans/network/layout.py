"""Station alias resolution and network topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lead, struct, when

from roadpulse.functions.measures import sum_or_zero
from roadpulse.functions.stations import (
    explode_endpoints,
    segment_end_station,
    extract_road_type,
    length_km,
    segment_name,
    segment_start_station,
)
from roadpulse.operators.components import connected_components
from roadpulse.operators.routes import resolve_alias_chains
from roadpulse.plans import views
from roadpulse.sources.sinks import materialize
from roadpulse.sources.tables import InputSource, read_table


def resolve_station_renames(spark: SparkSession, data: InputSource) -> DataFrame:
    """Resolve each raw station id through its alias chain and count its occurrences in the readings.

    ``current_id`` and ``renames`` are null if the chain contains a cycle.
    """
    station_counts = (
        read_table(spark, data, "readings")
        .select(explode(array("start_station", "end_station")).alias("station"))
        .dropna()
        .groupBy("station")
        .agg(count("*").alias("mentions"))
    )
    alias_chains = resolve_alias_chains(read_table(spark, data, "station_aliases"))
    is_renamed = col("old_id").isNotNull()
    return station_counts.join(
        alias_chains, col("station") == col("old_id"), "left"
    ).select(
        "station",
        when(is_renamed, col("current_id"))
        .otherwise(col("station"))
        .alias("current_id"),
        when(is_renamed, col("renames")).otherwise(0).alias("renames"),
        "mentions",
    )


def suggest_station_aliases(
    spark: SparkSession, data: InputSource, *, within_km: float = 1.0
) -> DataFrame:
    """Find likely station id changes that the alias table does not resolve.

    Such a change splits the history of two segments. An id is a candidate if it is last seen before
    another with the same road type and neighbour first appears, at most ``within_km`` away.
    """
    station_window = Window.partitionBy("station")
    neighbour = when(col("arrives"), segment_start_station("segment")).otherwise(
        segment_end_station("segment")
    )
    neighbour_window = Window.partitionBy(
        neighbour, "arrives", extract_road_type("station")
    )
    first_seen_window = neighbour_window.orderBy("first_seen", "station")
    successor = lead(struct("station", "first_seen")).over(first_seen_window)
    distance = length_km(segment_name("station", "successor.station"))
    return (
        views.read_clean_readings(spark, data)
        .groupBy("segment")
        .agg(
            F.min("reading_time").alias("first_seen"),
            F.max("reading_time").alias("last_seen"),
        )
        .select("*", explode_endpoints("segment"))
        .withColumn("first_seen", F.min("first_seen").over(station_window))
        .withColumn("last_seen", F.max("last_seen").over(station_window))
        .withColumn("successor", successor)
        .filter(
            (col("successor.first_seen") > col("last_seen")) & (distance <= within_km)
        )
        .groupBy(
            col("station").alias("old_id"),
            col("successor.station").alias("new_id"),
            col("last_seen").alias("old_last_seen"),
            col("successor.first_seen").alias("new_first_seen"),
        )
        .agg(count("*").alias("shared_neighbours"))
    )


def road_corridors(spark: SparkSession, data: InputSource) -> DataFrame:
    """Group stations into corridors (connected components), each labelled by its first station."""
    edges = (
        views.read_clean_readings(spark, data)
        .select("start_station", "end_station")
        .distinct()
    )
    edges = materialize(edges.toDF("node", "other"), "segments")
    out_degrees = edges.groupBy("node").agg(count("*").alias("leaving"))
    components = connected_components(edges)
    component_sizes = (
        components.join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(count("*").alias("stations"), sum_or_zero("leaving").alias("segments"))
    )
    return components.join(component_sizes, "component").select(
        col("node").alias("station"),
        col("component").alias("corridor"),
        "stations",
        "segments",
    )
