import hashlib
import random

import pytest

from gradeloom.llm import jobs, substrings
from tests.llm.corpus import (
    sort_rows,
    make_document_rows,
    edge_case_rows,
    split_words,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, load


def brute_force(rows, length):
    """Yield the expected ``(doc_id, n_words, n_removed, kept_words)`` by enumerating all n-grams."""
    docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    min_doc_ids = {}
    for doc_id, words in docs:
        for start in range((len(words) - length + 1) * (doc_id is not None)):
            ngram = tuple(words[start : start + length])
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, words in docs:
        starts = range((len(words) - length + 1) * (doc_id is not None))
        duplicate_starts = [
            i for i in starts if min_doc_ids[tuple(words[i : i + length])] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(length)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, length=13, seed_words=5):
    deduped_df = substrings.remove_duplicate_substrings(
        table(spark, rows), length, seed_words
    )
    actual = collect_sorted_tuples(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert sort_rows((*row[:3], split_words(row[3])) for row in actual) == sort_rows(
        brute_force(rows, length)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("alphabet", "length", "seed_words"), [("ab", 13, 5), ("abcde", 6, 2)]
)
def test_matches_brute_force_with_frequent_anchor_collisions(
    spark, alphabet, length, seed_words
):
    rng = random.Random(0)
    texts = (" ".join(rng.choices(alphabet, k=rng.randrange(120))) for _ in range(150))
    assert_matches_brute_force(
        spark, [(rng.randrange(130), text, None) for text in texts], length, seed_words
    )


def test_removes_maximal_spans_and_preserves_whitespace(spark):
    texts = ["a b c d e f", "x\n\ta  b\nc d e y\nz b c q", "p q r p q r"]
    deduped_df = substrings.remove_duplicate_substrings(
        table(spark, make_document_rows(texts)), min_words=3, seed_words=2
    )
    rows_by_id = collect_by_key(deduped_df, "doc_id")
    assert [rows_by_id[doc_id]["text"] for doc_id in range(3)] == [
        texts[0],
        "x\n\ty\nz b c q",
        texts[2],
    ]
    assert (rows_by_id[1]["removed"], rows_by_id[1]["spans"]) == (
        [{"start": 1, "end": 6}],
        "mine",
    )


def test_medium_dataset_matches_brute_force(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load(medium_dir, "documents")]
    expected = (
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in brute_force(rows, 13)
    )
    assert collect_sorted_tuples(
        jobs.deduplicate_passages(spark, medium_dir), "*"
    ) == sort_rows(expected)
