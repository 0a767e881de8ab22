"""Iterative graph traversal using path doubling.

Each iteration doubles the maximum known path length, so a path of n edges takes about log2(n)
joins. Every iteration is materialized to shared storage, which truncates lineage and tolerates
executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from roadpulse.sources.sinks import materialize


def find_shortest_paths(
    edges: DataFrame, keys: Sequence[str], origins: DataFrame | None = None
) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every other reachable ``destination``.

    Each iteration extends the best routes of up to n hops with the best routes of exactly n hops.
    Every route is therefore built in only one way, keeping the work proportional to the output.

    Args:
        edges: one row per ``keys``, ``origin`` and ``destination``, with a positive ``cost``. An
            optional ``via`` array column is concatenated in order along each route.
        keys: columns that identify independent graphs, such as the hour.
        origins: optional ``origin`` values to restrict the result to; may include any of ``keys``.
    """
    group_cols = [*keys, "origin", "destination", "wanted"]
    measures = ["cost", "hops", "via"] if "via" in edges.columns else ["cost", "hops"]
    one_hop_routes = edges.filter(col("origin") != col("destination")).withColumn(
        "hops", lit(1)
    )
    routes = materialize(
        _flag_requested_routes(one_hop_routes, keys, origins).select(
            *group_cols, *measures
        ),
        "routes",
    )
    max_hops = 1
    while not routes.filter(col("wanted") & (col("hops") == max_hops)).isEmpty():
        extended_routes = _extend_routes(
            routes, routes.filter(col("hops") == max_hops), keys
        )
        candidates = routes.filter("wanted").unionByName(extended_routes)
        best_routes = candidates.groupBy(group_cols).agg(
            F.min(struct(*measures)).alias("best")
        )
        routes = materialize(best_routes.select(*group_cols, "best.*"), "routes")
        max_hops *= 2
    return routes.filter("wanted").drop("wanted")


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each ``old_id`` to its final ``current_id`` and count the ``renames`` in between.

    Both are null if the chain enters a cycle. Iteration stops once no new chain is resolved, since
    all remaining chains must then lead into cycles.
    """
    non_terminal_ids = aliases.select(
        col("old_id").alias("new_id"), lit(False).alias("ended")
    )
    chains = aliases.join(non_terminal_ids, "new_id", "left").fillna({"ended": True})
    chains = chains.withColumn("renames", lit(1).cast("bigint"))
    resolved_count = 0
    while True:
        chains = materialize(chains, "renames")
        resolved_count, previous_count = chains.filter("ended").count(), resolved_count
        if resolved_count == previous_count:
            break
        successors = chains.select(
            col("old_id").alias("new_id"),
            struct("new_id", "renames", "ended").alias("next"),
        )
        chains = chains.join(successors, "new_id", "left").select(
            "old_id",
            coalesce("next.new_id", "new_id").alias("new_id"),
            (col("renames") + coalesce("next.renames", lit(0))).alias("renames"),
            coalesce("next.ended", "ended").alias("ended"),
        )
    return chains.select(
        "old_id",
        when(col("ended"), col("new_id")).alias("current_id"),
        when(col("ended"), col("renames")).cast("int").alias("renames"),
    )


def _flag_requested_routes(
    routes: DataFrame, keys: Sequence[str], origins: DataFrame | None
) -> DataFrame:
    if origins is None:
        return routes.withColumn("wanted", lit(True))
    join_keys = [name for name in (*keys, "origin") if name in origins.columns]
    requested_origins = (
        origins.select(join_keys).distinct().withColumn("wanted", lit(True))
    )
    return routes.join(requested_origins, join_keys, "left").fillna({"wanted": False})


def _extend_routes(
    routes: DataFrame, suffixes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    keyed_suffixes = suffixes.select(
        *keys, col("origin").alias("destination"), struct("*").alias("tail")
    )
    updated_cols = {
        "destination": col("tail.destination"),
        "cost": col("cost") + col("tail.cost"),
        "hops": col("hops") + col("tail.hops"),
    }
    if "via" in routes.columns:
        updated_cols["via"] = concat("via", "tail.via")
    joined = (
        routes.join(keyed_suffixes, [*keys, "destination"])
        .withColumns(updated_cols)
        .drop("tail")
    )
    return joined.filter(col("origin") != col("destination"))
