import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gradeloom.execution import create_local_df
from gradeloom.llm import jobs, simhash
from gradeloom.llm.components import connected_components
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
    table,
    collect_sorted_tuples,
)
from tests.support import load


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    unsigned = sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    return unsigned - (unsigned >> 63 << 64)


def components_of(fingerprints):
    """Find connected components by brute force, linking fingerprints within Hamming distance 3."""
    unvisited = np.unique(np.array(fingerprints, np.int64))
    components = set()
    while len(unvisited):
        members, unvisited = [unvisited[0]], unvisited[1:]
        for member in members:
            is_neighbor = np.bitwise_count((unvisited ^ member).view(np.uint64)) <= 3
            members += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
        components.add(frozenset(map(int, members)))
    return components


def group_by_label(labels_df):
    groups = {}
    for node, label in labels_df.collect():
        groups.setdefault(label, set()).add(node)
    return set(map(frozenset, groups.values()))


@pytest.fixture(scope="module")
def drifting():
    """Return ``(row, fingerprint, component)`` tuples for edge cases and a near-duplicate chain."""
    words = split_words(generate_text(9, 600))
    rows = edge_case_rows() + [
        (900 - step, " ".join(words[3 * step :]), "web") for step in range(40)
    ]
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    component_by_hash = {
        member: group for group in components_of(fingerprints) for member in group
    }
    assert max(map(len, component_by_hash.values())) > 3
    return [
        (row, fingerprint, component_by_hash[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def min_group_id(labeled_rows, group):
    ids = [
        row[0]
        for row, _, component in labeled_rows
        if component == group and row[0] is not None
    ]
    return min(ids, default=None)


@pytest.mark.parametrize("fixed", [0, (1 << 50) - 1, (1 << 60) - 1])
def test_masks_extend_fixed_bits_and_tolerate_any_three_bit_flips(fixed):
    masks = simhash.covering_masks(fixed, 3)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(mask > fixed == mask & fixed for mask in masks)
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )


def test_near_duplicate_groups_match_brute_force(spark, drifting):
    groups_df = simhash.assign_near_duplicate_groups(
        table(spark, [row for row, _, _ in drifting])
    )
    expected = [
        (row[0], fingerprint, min_group_id(drifting, group))
        for row, fingerprint, group in drifting
    ]
    assert collect_sorted_tuples(groups_df, "*") == sort_rows(expected)


def test_medium_dataset_matches_brute_force(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in load(medium_dir, "documents")
    }
    min_doc_ids = {}
    for group in components_of(list(fingerprints.values())):
        min_doc_ids |= dict.fromkeys(
            group, min(i for i, value in fingerprints.items() if value in group)
        )
    expected = [
        (i, f"{value % 2**64:016x}", min_doc_ids[value])
        for i, value in fingerprints.items()
    ]
    assert collect_sorted_tuples(
        jobs.find_near_duplicates(spark, medium_dir), "*"
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, drifting):
    docs_df = table(spark, [row for row, _, _ in drifting])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    group_by_row = {row: group for row, _, group in drifting}
    actual = [
        (row[0], min(group_by_row[row]))
        for row in collect_sorted_tuples(deduped_df, "doc_id", "text", "source")
    ]
    expected = [
        (min_group_id(drifting, group), min(group))
        for group in set(group_by_row.values())
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    fingerprints = {
        -7 ^ sum(1 << bit for bit in rng.sample(range(40), 5)) for _ in range(1_200)
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    labels_df = connected_components(
        simhash.find_hamming_edges(fingerprints_df, radius=3, max_bucket=8)
    )
    assert group_by_label(labels_df) == {
        group for group in components_of(list(fingerprints)) if len(group) > 1
    }


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(100)] + [
        (-1, -leaf) for leaf in range(2, 500)
    ]
    labels_df = connected_components(create_local_df(spark, edges, "a long, b long"))
    assert group_by_label(labels_df) == {
        frozenset(range(101)),
        frozenset(range(-499, 0)),
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash.assign_near_duplicate_groups(table(spark, [])).collect() == []
