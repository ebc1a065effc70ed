import heapq
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm import jobs, sharding
from tests.llm.corpus import sort_rows, edge_case_rows, table, collect_sorted_tuples
from tests.support import load


def greedy_shard_loads(sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 200), max_size=8),
    st.integers(1, 9),
)
def test_batch_assignment_matches_greedy_assignment(histogram, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    loads = Counter()
    for size, count in sorted(histogram.items(), reverse=True):
        loads += {
            shard: size * n
            for shard, n in sharding.assign_to_least_loaded(heap, size, count).items()
        }
    assert loads == greedy_shard_loads(Counter(histogram).elements(), n_shards)


def test_manifest_matches_greedy_assignment_regardless_of_query_plan(spark, request):
    tied_rows = [(1_000 + i, f"{i:06}" * (500 + i % 3), "web") for i in range(600)]
    rows = (
        edge_case_rows()
        + tied_rows
        + [(2_000 + i, "a copy " * 40, "web") for i in range(300)]
    )
    manifest = collect_sorted_tuples(
        sharding.build_shard_manifest(table(spark, rows), 8), "*"
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert sort_rows(row[:3] for row in manifest) == sort_rows(expected)
    loads = Counter()
    group_sizes = Counter()
    shards_by_checksum = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for _, size, checksum, shard, slot in manifest:
        loads[shard] += size
        group_sizes[checksum] += size
        shards_by_checksum[checksum].add(shard)
        slots_by_shard[shard].append(slot)
    assert loads == greedy_shard_loads(group_sizes.values(), 8)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    request.getfixturevalue("no_broadcast")
    assert (
        collect_sorted_tuples(
            sharding.build_shard_manifest(table(spark, rows[::-1]), 8), "*"
        )
        == manifest
    )


def test_medium_dataset_matches_greedy_assignment(spark, medium_dir):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in load(medium_dir, "documents")
    }
    result_df = jobs.compute_shard_assignments(spark, medium_dir)
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts.items()
    ]
    assert collect_sorted_tuples(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    group_sizes = [
        (len(text) + 1) * count for text, count in Counter(texts.values()).items()
    ]
    assert dict(
        collect_sorted_tuples(result_df.groupBy("shard").sum("size"), "*")
    ) == greedy_shard_loads(group_sizes, 8)


@pytest.mark.usefixtures("no_broadcast")
def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharding.write_shards(table(spark, edge_case_rows()), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, "doc_id", "text", "source") == sort_rows(
        edge_case_rows()
    )
    assert set(collect_sorted_tuples(written_df, "shard", "group")) == {
        (shard, "mine") for shard in range(3)
    }


def test_empty_input_returns_no_rows(spark):
    assert sharding.build_shard_manifest(table(spark, []), 8).collect() == []
