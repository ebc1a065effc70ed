"""All chat turns in this module are synthetic test data."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gradeloom.llm import jobs, prefix_trie
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = "n_convs", "n_children", "n_leaves", "saved_tokens"
COLUMNS = "conv_id", "depth", "parent_conv_id", *COUNT_COLUMNS, "ends_sha256"


def group_conversations(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    turns_by_conv.pop(None, None)
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations):
    """Yield the expected ``COLUMNS`` values for each trie node by enumerating all prefixes."""
    ids_by_prefix = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    for node, ids in ids_by_prefix.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not child_counts[node]
            saved_tokens[ancestor] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    for node, ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), child_counts[node], leaf_counts[node], saved_tokens[node]
        yield ids[0], len(node), parent_id, *counts, hashlib.sha256(
            ending_ids.encode()
        ).hexdigest()


def generate_branching_rows(n_convs, seed=0):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            rng.choice(["user"] * 5 + ["tool"]),
            rng.choice(["hi", "né😀", ""]),
        )
        for conv_id in rng.sample(range(-n_convs, 5 * n_convs), n_convs)
        for turn in range(rng.randint(1, 6))
    ]


def edge_case_turns():
    rows = [
        (1, None, None, None),
        (1, 0, "user", "a"),
        (2, 5, "", ""),
        (2, 9, "user", "a"),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, -1, "us", "era"),
    ]
    rows += [
        (4, 0, "use", "ra"),
        (None, 0, "user", "a"),
        (1 << 62, 0, "user", "x" * 200_000),
    ]
    return rows + [
        (conv_id, n, "user", str(n)) for conv_id in (5, 6) for n in range(60 * conv_id)
    ]


def build_paths(spark, rows):
    return prefix_trie.build_conversation_paths(table(spark, rows, SCHEMA))


@pytest.mark.parametrize("shard_turns", [60, 1_000_000])
def test_nodes_match_brute_force_across_shard_sizes(spark, shard_turns):
    rows = generate_branching_rows(400)
    nodes_df = jobs.compute_trie_nodes(build_paths(spark, rows), shard_turns)
    assert collect_sorted_tuples(nodes_df, *COLUMNS) == sort_rows(
        brute_force(group_conversations(rows))
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("rows", [edge_case_turns(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    nodes_df = jobs.compute_trie_nodes(build_paths(spark, rows), shard_turns=100)
    assert collect_sorted_tuples(nodes_df, *COLUMNS) == sort_rows(
        brute_force(group_conversations(rows))
    )


@pytest.mark.parametrize("max_nodes", [0, 40])
def test_handles_truncated_shard_boundaries_and_empty_conversations(spark, max_nodes):
    rows = generate_branching_rows(400, seed=1)
    masked_path = F.expr(
        "CASE WHEN conv_id % 4 != 0 THEN path WHEN conv_id % 8 = 0 THEN array() END"
    )
    paths_df = build_paths(spark, rows).withColumn("path", masked_path)
    nodes_df, _ = prefix_trie.build_trie(
        paths_df, shard_turns=100, max_skeleton_nodes=max_nodes
    )
    conversations = {
        i: turns if i % 4 else () for i, turns in group_conversations(rows).items()
    }
    assert collect_sorted_tuples(nodes_df, *COLUMNS[:-1]) == sort_rows(
        row[:-1] for row in brute_force(conversations)
    )


def test_large_duplicate_group_is_split_across_shards(spark):
    rows = [
        (conv_id, turn, "user", "again")
        for conv_id in range(12_000)
        for turn in range(2)
    ]
    paths_df = build_paths(spark, rows)
    _, endings_df = prefix_trie.build_trie(paths_df, shard_turns=3_000)
    id_chunks = sorted(
        chunk for (chunk,) in collect_sorted_tuples(endings_df, "members")
    )
    assert max(map(len, id_chunks)) < 2_000
    assert [conv_id for chunk in id_chunks for conv_id in chunk] == list(range(12_000))
    nodes_df = jobs.compute_trie_nodes(paths_df, shard_turns=3_000)
    assert collect_sorted_tuples(nodes_df, *COLUMNS) == sort_rows(
        brute_force(group_conversations(rows))
    )


@pytest.mark.parametrize(
    "max_turns, leg_turns, shard_turns", [(3, 2, 80), (100, 1, 1_000_000)]
)
def test_nodes_match_brute_force_across_segment_sizes(
    spark, max_turns, leg_turns, shard_turns
):
    rows = [
        (conv_id + 1_000, *rest) for conv_id, *rest in generate_branching_rows(300, 2)
    ] + edge_case_turns()
    paths_df = prefix_trie.build_conversation_paths(
        table(spark, rows, SCHEMA), max_turns=max_turns
    )
    nodes_df = jobs.compute_trie_nodes(paths_df, shard_turns, leg_turns)
    assert collect_sorted_tuples(nodes_df, *COLUMNS) == sort_rows(
        brute_force(group_conversations(rows))
    )
    assert nodes_df.agg(F.sum("n_ends")).first()[0] == len(group_conversations(rows))


def test_skewed_conversation_is_split_into_segments(spark):
    n_turns = 30_000
    n_shared = 2 * prefix_trie.SEGMENT_TURNS
    rows = [(9, None, "user", "again")] * n_turns + [
        (4, n, "user", "again") for n in range(n_shared)
    ]
    paths_df = build_paths(spark, rows)
    assert paths_df.agg(F.max(F.size("path"))).first()[0] <= prefix_trie.SEGMENT_TURNS

    def build_expected_node(depth):
        conv_id, parent_id = (
            4 if level <= n_shared else 9 for level in (depth, depth - 1)
        )
        saved_tokens = 5 * max(0, n_shared - max(1, depth) + 1)
        counts = 1 + (depth <= n_shared), int(depth < n_turns), 1, saved_tokens
        return conv_id, depth, parent_id if depth else None, *counts

    nodes_df, endings_df = prefix_trie.build_trie(paths_df)
    assert collect_sorted_tuples(nodes_df, *COLUMNS[:-1]) == sort_rows(
        map(build_expected_node, range(n_turns + 1))
    )
    assert collect_sorted_tuples(endings_df, "*") == [
        (4, n_shared, [4]),
        (9, n_turns, [9]),
    ]


def test_joins_turn_text_and_supports_custom_size_expression(spark):
    rows = [(1, 0, "user", "a b c"), (2, 0, "user", "a b c"), (2, 1, None, "d")]
    turns_df = table(spark, rows, SCHEMA)
    paths_df = prefix_trie.build_conversation_paths(
        turns_df, F.size(F.split("text", " "))
    )
    enriched_df = prefix_trie.with_last_turn(
        prefix_trie.build_trie(paths_df).nodes, turns_df
    )
    assert collect_sorted_tuples(
        enriched_df, "depth", "role", "text", "saved_tokens"
    ) == [
        (0, None, None, 3),
        (1, "user", "a b c", 3),
        (2, "", "d", 0),
    ]
