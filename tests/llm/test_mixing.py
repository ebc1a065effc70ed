from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm import jobs, mixing
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    split_words,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_records


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), max_size=7),
    st.integers(0, 200),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, seats):
    quotients = sorted(
        (-Fraction(votes, 2 * seat_index + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seat_index in range(cap * bool(votes))
    )
    expected = Counter(party for _, party in quotients[:seats])
    votes = [party[0] for party in parties]
    caps = [party[1] for party in parties]
    assert mixing.allocate_sainte_lague(votes, caps, seats) == [
        expected[party] for party in range(len(parties))
    ]


def test_excess_over_cap_is_fully_redistributed():
    assert mixing.allocate_capped_targets(
        [5, 2, 1, 0], [20, 50, 999, 9], Fraction(120)
    ) == [20, 50, 50, 0]


def test_plan_meets_source_targets_on_edge_case_rows(spark):
    docs = table(spark, edge_case_rows())
    config = jobs.default_mix_config(docs)
    assert config.weights == {"": 5, "Web": 2, "books": 1, "web": 5, None: 2}
    plan = collect_records(mixing.plan_mix(docs, config, mixing.word_count()))
    assert len(plan) == len(edge_case_rows())
    source_sizes, sampled_words = Counter(), Counter()
    for row in plan:
        assert 0 <= row["taken"] <= 2 * row["size"] == 2 * len(split_words(row["text"]))
        source_sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in plan}
    assert {row["source"]: row["source_size"] for row in plan} == source_sizes
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    assert sampled_words == pytest.approx(targets, abs=20)


def test_shards_contain_whole_blocks_with_equal_source_proportions(spark, request):
    rows = [
        (doc_id, generate_text(doc_id, 40), "ab"[doc_id % 4 > 0])
        for doc_id in range(2_000)
    ]
    config = mixing.MixConfig({"a": 3, "b": 1}, share=0.5, shards=4, block_words=10)

    def collect_plan(config):
        plan_df = mixing.plan_mix(table(spark, rows), config, mixing.word_count())
        return collect_sorted_tuples(plan_df, "doc_id", "source", "excerpts")

    word_counts = Counter()
    for _, source, excerpts in (baseline := collect_plan(config)):
        for excerpt in excerpts:
            word_counts[excerpt["shard"], source] += excerpt["end"] - excerpt["start"]
    assert word_counts == {
        (s, name): n for s in range(4) for name, n in (("a", 7_500), ("b", 2_500))
    }
    assert collect_plan(replace(config, seed=1)) != baseline
    request.getfixturevalue("no_broadcast")
    assert collect_plan(config) == baseline


def test_small_source_meets_target_when_source_sizes_are_skewed(spark):
    docs = spark.range(5_020).selectExpr(
        "id AS doc_id",
        "if(id < 20, 'a', 'b') AS source",
        "repeat('word ', if(id < 20, 50, 1000)) AS text",
    )
    config = jobs.default_mix_config(docs)
    plan_df = mixing.plan_mix(docs, config, mixing.word_count()).filter("source = 'a'")
    target, sampled_words = plan_df.selectExpr("max(target)", "sum(taken)").first()
    assert target == 2_000 and sampled_words == pytest.approx(target, rel=0.01)
    assert mixing.mix_documents(docs, config).filter("source = 'a'").count() == 40


def test_mix_documents_downsamples_and_upsamples_whole_documents(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30), "abc"[doc_id % 3]) for doc_id in range(90)
    ]
    docs = table(spark, rows)
    mixed_df = mixing.mix_documents(
        docs, mixing.MixConfig({"a": 5, "b": 1}, share=2 / 3)
    )
    assert mixed_df.columns == docs.columns
    actual = collect_sorted_tuples(mixed_df, "doc_id", "text", "source")
    assert set(actual) <= set(rows)
    assert Counter(row[2] for row in actual) == pytest.approx({"a": 50, "b": 10}, abs=1)


@pytest.mark.parametrize(("share", "seed"), [(0.05, 1), (0.6, 2), (1.5, 3)])
def test_mix_documents_matches_rounded_plan(spark, share, seed):
    # Use sources of 1 to 30 documents so a sampled range can start and end within one document.
    rows = [
        (
            100 * n_docs + n,
            generate_text(n, (7 * n + n_docs) % 40),
            str(n_docs) if n_docs > 1 else None,
        )
        for n_docs in range(1, 31)
        for n in range(n_docs)
    ]
    docs = table(spark, rows)
    config = replace(jobs.default_mix_config(docs), share=share, seed=seed)
    plan = collect_sorted_tuples(
        mixing.plan_mix(docs, config, mixing.word_count()), "doc_id", "taken", "size"
    )
    expected = Counter(
        {(i,): (2 * taken + size) // (2 * size) for i, taken, size in plan if size}
    )
    assert (
        Counter(collect_sorted_tuples(mixing.mix_documents(docs, config), "doc_id"))
        == expected
    )


def test_duplicate_rows_are_rounded_together_without_shuffling_text(spark, tmp_path):
    rows = [(1, "a b", "web")] * 50 + [
        (None, "c", None),
        (2, None, "web"),
        (3, " ", "blank"),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    mixed_df = mixing.mix_documents(
        docs, mixing.MixConfig({"web": 1, None: 1, "blank": 1}, share=0.7)
    )
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id")) == {(1,): 50, (None,): 2}
    assert (
        "partitioning" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web")]])
def test_plan_samples_nothing_from_empty_table_or_null_text(spark, rows):
    plan_df = mixing.plan_mix(
        table(spark, rows), mixing.MixConfig({"web": 1}), mixing.word_count()
    )
    assert collect_sorted_tuples(plan_df, "target", "taken") == [(0.0, 0)] * len(rows)
