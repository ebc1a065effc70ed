import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm import jobs, top_k
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples
from tests.support import load

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, candidates, k, exclude_own=True):
    def index_valid_vectors(rows):
        non_null_rows = [row for row in rows if None not in row and None not in row[1]]
        return dict(sorted(non_null_rows, reverse=True))

    for query_id, query in index_valid_vectors(queries).items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in index_valid_vectors(candidates).items()
            if vec_id != query_id or not exclude_own
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def assert_matches_brute_force(
    spark, queries, candidates, k, exclude_own=True, **options
):
    input_dfs = (table(spark, rows, SCHEMA) for rows in (queries, candidates))
    neighbors_df = top_k.top_k(*input_dfs, k, exclude_own, **options)
    assert collect_sorted_tuples(neighbors_df, "*") == sort_rows(
        brute_force(queries, candidates, k, exclude_own)
    )


def run_top_k_aggregate(vectors, weights, k):
    vectors = np.array(vectors, np.float32)
    weights = np.array([weights], np.float32)
    scan_rounds = top_k.build_scan_rounds(vectors)
    initial_state = np.full((1, k), -math.inf, np.float32), np.zeros(
        (1, len(vectors)), bool
    )
    return list(top_k.find_top_candidates(scan_rounds, weights, *initial_state))[
        -1
    ], len(scan_rounds)


_VECTORS = st.lists(st.integers(-4, 4), min_size=3, max_size=3)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(_VECTORS, min_size=1, max_size=40), _VECTORS, st.integers(1, 5))
def test_early_termination_retains_top_k_with_exact_scores(vectors, weights, k):
    result, _ = run_top_k_aggregate(vectors, weights, k)
    scores = np.array(vectors) @ weights
    assert set(np.argsort(-scores, kind="stable")[:k]) <= set(result.rows)
    assert np.array_equal(result.scores, scores[result.rows])


def test_scan_terminates_early_with_dominant_candidates():
    vectors = np.random.default_rng(0).integers(-9, 10, (1_000, 8))
    vectors[[17, 400], :4] = [90, -90, 90, -90]
    result, n_rounds = run_top_k_aggregate(vectors, [5, -5, 5, -5, 1, 1, 1, 1], 2)
    assert (result.rows.tolist(), result.rounds) == ([17, 400], 1)
    assert n_rounds > 3


def test_duplicate_vectors_across_many_segments_match_brute_force(spark):
    rng = random.Random(0)
    vectors = ([rng.randint(-3, 3) for _ in range(5)] for _ in range(30_000))
    rows = [
        (i, vector if i % 3 else [3, 3, -3, 1, 0]) for i, vector in enumerate(vectors)
    ]
    assert_matches_brute_force(spark, [*rows[:12], (-1, [0] * 5)], rows, 7)


@pytest.mark.parametrize("magnitude", [10, 10**6, 10**9])
def test_small_tiles_and_large_values_match_brute_force(spark, magnitude):
    rng = random.Random(1)
    rows = [
        (i, [magnitude - rng.randrange(12) for _ in range(4)]) for i in range(-60, 60)
    ]
    assert_matches_brute_force(
        spark, rows[::2], rows, 4, exclude_own=magnitude > 10, tile_values=120
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [9, 9]),
        (1, [-1, 5]),
        (2, None),
        (3, [1, None]),
    ]
    rows += [(None, [7, 7]), (4, []), (5, [3]), (6, [1] * 50_000), (1 << 62, [0, 0])]
    assert_matches_brute_force(spark, rows, rows, 20)


@pytest.mark.parametrize(("queries", "candidates"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, queries, candidates):
    assert_matches_brute_force(spark, [(1, [1])] * queries, [(1, [1])] * candidates, 3)


def test_medium_dataset_matches_brute_force(spark, medium_dir, tmp_path):
    rows = [(row["vec_id"], row["embedding"]) for row in load(medium_dir, "embeddings")]
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    invalid_rows = [
        (-50, None),
        (-100, [9.0, math.nan]),
        (-1, [math.inf] * 64),
        (-2, [9.0, None]),
    ]
    embeddings_df = table(
        spark, rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    neighbors_df = jobs.find_nearest_neighbors(spark, str(tmp_path))
    assert neighbors_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in neighbors_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    queries = [row for row in quantized_rows if row[0] % 50 == 0]
    assert collect_sorted_tuples(neighbors_df, "*") == sort_rows(
        brute_force(queries, quantized_rows, 5)
    )
