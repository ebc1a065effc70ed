"""Exact top-k inner product search using the no-random-access algorithm (Fagin et al., 2001).

Each dimension has a list of candidate values sorted by descending magnitude, which supports query
weights of either sign. The lists are only scanned sequentially. Scanned values give each candidate
a partial score, and the magnitudes at the scan depth give lower and upper bounds on the remainder.
A query stops early once no other candidate's upper bound reaches the lower bounds of its top k.
Exact scores are then computed for those k only, from the unscanned part of the lists.

Candidates and queries are hash-partitioned into shards. Each task processes one tile (a query shard
and a candidate shard), holds a bounded number of values and emits k rows per query. Queries scan
the lists in lockstep, so each scan round is a matrix product.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.execution import collect_summary, compute_num_tasks
from gradeloom.functions.arrays import all_finite

TILE_VALUES = 4 << 20
# Build a shard's lists one segment at a time so that a query group's bounds fit in the CPU cache.
_SEGMENT_ROWS = 2_048
_GROUP_QUERIES = 128


class ScanRound(NamedTuple):
    """One round's slice of the sorted lists, indexed by candidate and dimension.

    ``values`` holds the entries scanned in this round, and 0 elsewhere. ``margins`` holds upper
    bounds on the magnitudes of entries not yet scanned, and 0 elsewhere.
    """

    values: np.ndarray
    margins: np.ndarray


class TopCandidates(NamedTuple):
    """Exact ``scores`` of the top (``queries``, ``rows``) pairs resolved after ``rounds``."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    rounds: int


def build_scan_rounds(vectors: np.ndarray) -> list[ScanRound]:
    """Sort each dimension and scan half of the remainder per round until only zeros are left."""
    num_rows, width = vectors.shape
    order = np.argsort(-abs(vectors), axis=0, kind="stable")
    sorted_values = np.vstack(
        [np.take_along_axis(vectors, order, 0), np.zeros_like(vectors[:1])]
    )
    scan_rounds = []
    is_unread = np.ones(vectors.shape, bool)
    depth = 0
    while not scan_rounds or sorted_values[depth].any():
        scan_range = slice(depth, depth := (depth + num_rows + 1) // 2)
        indices = (order[scan_range], np.arange(width))
        values = np.zeros_like(vectors)
        values[indices], is_unread[indices] = sorted_values[scan_range], False
        scan_rounds.append(ScanRound(values, is_unread * abs(sorted_values[depth])))
    return scan_rounds


def find_top_candidates(
    scan_rounds: list[ScanRound],
    weights: np.ndarray,
    top_scores: np.ndarray,
    is_excluded: np.ndarray,
) -> Iterator[TopCandidates]:
    """Yield the candidates that enter each query's top k as soon as the query can stop scanning.

    ``top_scores`` holds each query's k best scores so far, descending and padded with -inf. They
    belong to smaller ids, so they win ties. ``is_excluded`` masks out query-candidate pairs.
    """
    k = top_scores.shape[1]
    queries, rows = (np.arange(size) for size in is_excluded.shape)
    partial_scores = np.zeros(is_excluded.shape, weights.dtype)
    partial_scores[is_excluded] = -math.inf
    for num_rounds, (values, margins) in enumerate(scan_rounds, start=1):
        partial_scores += weights @ values[rows].T
        max_error = abs(weights) @ margins[rows].T
        lower = np.hstack([top_scores, partial_scores - max_error])
        upper = partial_scores + max_error
        lower.partition(-k)
        threshold = lower[:, [-k]]
        is_viable = (upper >= threshold) & (upper > top_scores[:, -1:])
        num_viable = is_viable.sum(axis=1) + (top_scores >= threshold).sum(axis=1)
        is_active = (num_viable > k) & (num_rounds < len(scan_rounds))

        query_idx, row_idx = np.nonzero(is_viable & ~is_active[:, None])
        unread_values = sum(
            scan.values[rows[row_idx]] for scan in scan_rounds[num_rounds:]
        )
        scores = partial_scores[query_idx, row_idx] + (
            weights[query_idx] * unread_values
        ).sum(axis=1)
        yield TopCandidates(queries[query_idx], rows[row_idx], scores, num_rounds)

        if not is_active.any():
            return
        keep_mask = is_viable[is_active].any(axis=0)
        queries = queries[is_active]
        weights = weights[is_active]
        top_scores = top_scores[is_active]
        rows, partial_scores = rows[keep_mask], partial_scores[is_active].compress(
            keep_mask, axis=1
        )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    results: list[TopCandidates],
    candidate_ids: np.ndarray,
) -> None:
    """Merge ``results`` for ``candidate_ids`` into each query's ``scores`` and ``ids`` in place."""
    num_queries, k = scores.shape
    queries = np.concatenate(
        [np.arange(num_queries).repeat(k), *(result.queries for result in results)]
    )
    all_scores = np.concatenate(
        [scores.ravel(), *(result.scores for result in results)]
    )
    all_ids = np.concatenate(
        [ids.ravel(), *(candidate_ids[result.rows] for result in results)]
    )
    # Tied scores are already ordered by id, and stable sorts preserve that order.
    order = np.argsort(-all_scores, kind="stable")
    order = order[np.argsort(queries[order], kind="stable")]
    top_idx = order[
        np.searchsorted(queries[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    scores[:], ids[:] = all_scores[top_idx], all_ids[top_idx]


def _deduplicate_by_id(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct ids and the lexicographically smallest zero-padded vector of each."""
    vectors = rows["vector"].combine_chunks()
    table = np.zeros((len(rows), 1 + width), np.int64)
    table[:, 0] = rows["id"].to_numpy()
    is_present = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    table[:, 1:][is_present] = vectors.flatten().to_numpy()
    table = np.unique(table, axis=0)
    ids, first_idx = np.unique(table[:, 0], return_index=True)
    return ids, table[first_idx, 1:]


def _select_exact_dtype(weights: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every integer partial score and bound exactly."""
    score_bound = (
        abs(weights.astype(float)) @ abs(vectors.astype(float)).max(axis=0)
    ).max()
    return (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )


def _search_tile(
    batches: Iterator[pa.RecordBatch], k: int, width: int, exclude_own: bool
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    tile = pa.Table.from_batches(batches)
    query_ids, weights = _deduplicate_by_id(tile.filter(tile["is_query"]), width)
    candidate_ids, vectors = _deduplicate_by_id(
        tile.filter(pc.invert(tile["is_query"])), width
    )
    if not len(query_ids) or not len(candidate_ids):
        return
    dtype = _select_exact_dtype(weights, vectors)
    k = min(k, len(candidate_ids))
    scores = np.full((len(query_ids), k), -math.inf, dtype)
    ids = np.zeros(scores.shape, np.int64)
    weights = weights.astype(dtype)
    for segment_start in range(0, len(vectors), _SEGMENT_ROWS):
        segment = slice(segment_start, segment_start + _SEGMENT_ROWS)
        segment_ids = candidate_ids[segment]
        scan_rounds = build_scan_rounds(vectors[segment].astype(dtype))
        for group_start in range(0, len(weights), _GROUP_QUERIES):
            group = slice(group_start, group_start + _GROUP_QUERIES)
            is_excluded = (query_ids[group, None] == segment_ids) & exclude_own
            results = list(
                find_top_candidates(
                    scan_rounds, weights[group], scores[group], is_excluded
                )
            )
            _merge_top_k(scores[group], ids[group], results, segment_ids)
    query_idx, ranks = np.nonzero(scores > -math.inf)
    columns = [
        query_ids[query_idx],
        ids[query_idx, ranks],
        scores[query_idx, ranks].astype(np.int64),
    ]
    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    quantized = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    return F.when(all_finite(embedding), quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's exact top ``k`` by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller ``vec_id``. With fewer than ``k`` candidates all are returned, so an empty table
    gives no rows. ``exclude_own`` excludes the candidate with the query's own id. Rows with a null
    id, vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded, and a top-k score that overflows 64 bits is an
    error. ``tile_values`` limits the size of each side of a task and never affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
        typed = df.selectExpr(
            "bigint(vec_id) AS id", "CAST(vector AS array<long>) AS vector"
        )
        is_valid = "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        return typed.filter(is_valid).withColumn("is_query", F.lit(is_query))

    vectors = select_valid_vectors(queries, True).unionByName(
        select_valid_vectors(candidates, False)
    )
    stats = collect_summary(
        vectors.groupBy("is_query").agg(F.count("*"), F.max(F.size("vector")))
    )
    counts = {is_query: count for is_query, count, _ in stats}
    width = min((max_length for *_, max_length in stats), default=0)
    max_shard_rows = max(1, tile_values // max(width, k))
    query_shards = max(1, math.ceil(counts.get(True, 0) / max_shard_rows))
    candidate_shards = compute_num_tasks(
        vectors.sparkSession, counts.get(False, 0), _SEGMENT_ROWS // 2, max_shard_rows
    )

    query_tiles = f"transform(sequence(0, {candidate_shards - 1}), shard -> shard * {query_shards} + draw % {query_shards})"
    candidate_tiles = f"transform(sequence(0, {query_shards - 1}), lane -> draw % {candidate_shards} * {query_shards} + lane)"
    replicated = vectors.withColumn(
        "draw", F.shiftrightunsigned(F.hash("id"), 1)
    ).select(
        "id",
        "is_query",
        F.slice("vector", 1, width).alias("vector"),
        F.expr(f"explode(if(is_query, {query_tiles}, {candidate_tiles})) AS tile"),
    )
    tile_results = replicated.repartitionById(
        candidate_shards * query_shards, "tile"
    ).mapInArrow(
        partial(_search_tile, k=k, width=width, exclude_own=exclude_own),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = tile_results.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
