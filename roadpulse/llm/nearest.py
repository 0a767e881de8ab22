"""Exact maximum inner product search (MIPS) using cover trees over blocks of vectors."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from roadpulse.llm.cover_tree import DualTreeSearch, Vectors

BLOCK_VALUES = 1 << 20
_MATCH_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Both are
    hash-partitioned into blocks by id, so identical embeddings do not cause skew. Each pair of
    blocks is searched with a cover tree on each side, and only its top ``k`` matches per query are
    shuffled for the final ranking.

    Ties go to the smaller id. A query gets fewer than ``k`` rows, possibly none, if there are too
    few vectors. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Duplicate ids are merged, keeping the highest score. Scores are
    doubles, which are exact up to 2 ** 53 for integer vectors.

    Args:
        block_values: Approximate maximum number of vector components per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    shape_aggs = count("*"), F.max(F.size("vector"))
    shapes = [df.agg(*shape_aggs).first() for df in (queries, vectors)]
    width = max(size or 1 for _, size in shapes)
    num_query_blocks, num_vector_blocks = (
        math.ceil(max(n, 1) * width / block_values) for n, _ in shapes
    )
    query_blocks = queries.withColumns(
        {"row": _own(num_query_blocks), "column": _explode_block_ids(num_vector_blocks)}
    )
    vector_blocks = vectors.withColumns(
        {"row": _explode_block_ids(num_query_blocks), "column": _own(num_vector_blocks)}
    )
    search = partial(_search_blocks, k, exclude_own_id, width)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_blocks.groupBy("row", "column")
        .cogroup(vector_blocks.groupBy("row", "column"))
        .applyInArrow(
            lambda q, v: search(q, v), "query_id bigint, vec_id bigint, score double"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return typed_vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _own(num_blocks: int) -> Column:
    return pmod(F.hash("id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_blocks(
    k: int, exclude_own_id: bool, width: int, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    if not (queries.num_rows and vectors.num_rows):
        return _MATCH_SCHEMA.empty_table()
    query_vectors = _deduplicate_vectors(queries, width)
    candidates = _deduplicate_vectors(vectors, width)
    # Over-fetch: distinct vectors with the same id can take several top-k slots before merging.
    fetch_k = min(
        k + len(candidates.ids) - len(np.unique(candidates.ids)), len(candidates.ids)
    )
    search = DualTreeSearch(query_vectors, candidates, fetch_k, exclude_own_id)
    is_match = search.scores > -np.inf
    columns = [
        query_vectors.ids[is_match.nonzero()[0]],
        search.ids[is_match],
        search.scores[is_match],
    ]
    grouped_matches = pa.table(columns, schema=_MATCH_SCHEMA).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return grouped_matches.aggregate([("score", "max")]).rename_columns(
        {"score_max": "score"}
    )


def _deduplicate_vectors(block: pa.Table, width: int) -> Vectors:
    embeddings = block["vector"].combine_chunks()
    rows = np.zeros(len(embeddings), [("id", np.int64), ("point", float, (width,))])
    rows["id"] = block["id"].to_numpy()
    rows["point"][
        np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]
    ] = embeddings.flatten()
    rows = np.unique(rows.view(f"V{rows.itemsize}")).view(rows.dtype)
    return Vectors(rows["id"], rows["point"])
