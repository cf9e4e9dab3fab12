"""Exact maximum inner product search, using one ball tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, so
frequent vectors or ids cannot cause skew. Each task searches one shard for one block. Shards are
processed in waves that grow eightfold. After each wave, every query's kth best score becomes a
threshold for later shards, whose trees prune with it from the start and return only scores that
reach it. Waves stop growing once one shuffles about twice the candidates, which bounds disk usage.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.ball_tree import LEAF_SIZE, SENTINEL_ROW, BallTree, TopKResults
from closebook.llm.batches import arrow_schema, to_record_batch
from closebook.llm.vectors import to_padded_matrix, infer_element_type, is_finite_vector
from closebook.llm.workspace import Workspace, workspace
from closebook.operators.reshape import create_empty_df
from closebook.sources.scratch import WriteResult, materialize

# Maximum size of a shard, or of a query block, as a dense matrix.
TILE_BYTES = 32 << 20
# Shards are shrunk to use all cores, but must keep enough leaves for the tree to be useful.
MIN_LEAVES = 8
WAVE_GROWTH_FACTOR = 8
TILE_KEY_COLUMNS = ["shard", "block"]


def _write_indexed_vectors(
    ws: Workspace, df: DataFrame, element_type: str
) -> WriteResult:
    vector = F.col("embedding").cast(f"array<{element_type}>")
    valid_df = df.filter(is_finite_vector(vector)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
    )
    return ws.write(valid_df, width=F.greatest(F.max(F.size("vector")), F.lit(1)))


def _iter_shard_waves(num_shards: int, largest: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        wave = range(
            start, min(num_shards, start + largest, max(1, start * WAVE_GROWTH_FACTOR))
        )
        yield wave
        start = wave.stop


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Choose the dtype for scoring, falling back to int64 for large integer scores.

    Doubles are preferred: they multiply much faster and represent integers exactly up to 2^53.
    """
    max_norms = (
        np.linalg.norm(matrix.astype(float), axis=1).max()
        for matrix in (queries, vectors)
    )
    if vectors.dtype == float or (score_bound := math.prod(max_norms)) < 2.0**52:
        return np.float64
    if score_bound >= 2.0**63 * (1 - 1e-9):
        raise OverflowError(
            "the inner products of these integer vectors may not fit in a long"
        )
    return np.int64


def _search_tile(
    block: pa.Table,
    shard: pa.Table,
    *,
    k: int,
    width: int,
    leaf_size: int,
    schema: pa.Schema,
) -> pa.Table:
    if not (len(block) and len(shard)):
        return schema.empty_table()
    (block,), (shard,) = (
        t.combine_chunks().to_batches() for t in (block, shard.sort_by("vec_id"))
    )
    queries = to_padded_matrix(block["vector"], width)
    vectors = to_padded_matrix(shard["vector"], width)
    dtype = _select_exact_dtype(queries, vectors)

    candidate_ids = shard["vec_id"].drop_null().to_numpy()
    query_ids = block["vec_id"].fill_null(0).to_numpy()
    excluded_ranges = np.array(
        [np.searchsorted(candidate_ids, query_ids, side) for side in ("left", "right")]
    )
    excluded_ranges *= block["vec_id"].is_valid().to_numpy(zero_copy_only=False)
    thresholds = block["floor"].fill_null(
        -np.inf if vectors.dtype == float else -SENTINEL_ROW
    )
    top_k = TopKResults(
        thresholds.to_numpy().astype(dtype), min(k, len(shard)), excluded_ranges
    )
    BallTree(vectors.astype(dtype), leaf_size).search(queries.astype(dtype), top_k)

    query_indices, result_indices = np.nonzero(top_k.rows != SENTINEL_ROW)
    matches = dict(
        row=block["row"].take(query_indices),
        query_id=block["vec_id"].take(query_indices),
        vec_id=shard["vec_id"].take(top_k.rows[query_indices, result_indices]),
        score=top_k.scores[query_indices, result_indices].astype(vectors.dtype),
    )
    return pa.Table.from_batches([to_record_batch(matches, schema)])


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("row"), num_partitions).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values.start), F.lit(values.stop - 1)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_bytes: int = TILE_BYTES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Candidates with the query's own id
    are excluded. If both embeddings are integer arrays, the score is an exact long and vectors that
    could overflow it raise an error; otherwise it is a double. Ties are broken by ascending id,
    with nulls last.

    Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors are
    zero-padded. If there are fewer than ``k`` candidates, all are returned; an empty input gives no
    rows. Neither input is deduplicated. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dtype = (
        "long"
        if infer_element_type(queries) == infer_element_type(candidates) == "long"
        else "double"
    )
    result_schema = f"row long, query_id long, vec_id long, score {dtype}"
    score_window = Window.partitionBy("row").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id")
    )
    rank = F.row_number().over(score_window)
    with workspace(queries.sparkSession) as ws:
        query_table, candidate_table = (
            _write_indexed_vectors(ws, df, dtype) for df in (queries, candidates)
        )
        width = max(query_table.metrics["width"], candidate_table.metrics["width"])
        num_blocks = math.ceil(query_table.count * 8 * (width + 2 * k) / tile_bytes)
        num_cores = ws.spark.sparkContext.defaultParallelism
        min_shards = min(num_cores, candidate_table.count / (MIN_LEAVES * leaf_size))
        num_shards = (
            math.ceil(max(candidate_table.count * 8 * width / tile_bytes, min_shards))
            if num_blocks
            else 0
        )
        search_kwargs = dict(
            k=k, width=width, leaf_size=leaf_size, schema=arrow_schema(result_schema)
        )

        top_k_df = create_empty_df(ws.spark, f"{result_schema}, rank int")
        for wave in _iter_shard_waves(
            num_shards,
            largest=math.ceil(max(num_shards, num_cores) / max(num_blocks, 1)),
        ):
            top_k_df = ws.advance(top_k_df) if wave.start else top_k_df
            thresholds = top_k_df.filter(F.col("rank") == k).select(
                "row", F.col("score").alias("floor")
            )
            blocks_df = query_table.rows.join(thresholds, "row", "left").withColumn(
                "block", _hash_partition_id(num_blocks)
            )
            shards_df = candidate_table.rows.withColumn(
                "shard", _hash_partition_id(num_shards)
            )
            shards_df = shards_df.filter(
                F.col("shard").between(wave.start, wave.stop - 1)
            )
            matches_df = (
                blocks_df.withColumn("shard", _explode_range(wave))
                .groupBy(*TILE_KEY_COLUMNS)
                .cogroup(
                    shards_df.withColumn(
                        "block", _explode_range(range(num_blocks))
                    ).groupBy(*TILE_KEY_COLUMNS)
                )
                .applyInArrow(partial(_search_tile, **search_kwargs), result_schema)
            )
            ranked_df = top_k_df.drop("rank").union(matches_df).withColumn("rank", rank)
            top_k_df = ranked_df.filter(F.col("rank") <= k)
        return materialize(top_k_df.select("query_id", "rank", "vec_id", "score"))
