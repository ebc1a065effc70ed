import hashlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gradeloom.execution import create_local_df
from gradeloom.llm import jobs, pieces
from gradeloom.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    sort_rows,
    make_document_rows,
    edge_case_rows,
    table,
    collect_sorted_tuples,
)
from tests.support import load

MODEL = resolve_tokenizer_path(jobs.PIECE_MODEL)
FRAGMENTS = [
    *"aeinrst.=-\n\t0é漢😀▁",
    " ",
    "  ",
    "       ",
    "the",
    "ing",
    "tion",
    "aaaa",
    "=====",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return pieces.PrefixTableEncoder(Path(MODEL).read_bytes())


@settings(max_examples=1_000, deadline=None, database=None)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_prefix_table_encoder_matches_sentencepiece(library, encoder, text):
    assert encoder.encode(library.normalize(text)) == library.encode(text)


def test_all_pieces_and_whitespace_ties_match_sentencepiece(library, encoder):
    texts = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    for text in texts + [f"a{' ' * count}b" for count in range(80)]:
        assert encoder.encode(library.normalize(text)) == library.encode(text)


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    rows = edge_case_rows() + make_document_rows(
        [" " * 35 + "a" + " " * 20, " ", "▁▁ x"]
    )
    encoded_df = pieces.encode_pieces(table(spark, rows), MODEL)
    ids_per_row = [library.encode(text or "") for _, text, _ in rows]
    expected = [
        (row[0], ids, library.decode(ids), "mine")
        for row, ids in zip(rows, ids_per_row)
    ]
    actual = collect_sorted_tuples(
        pieces.decode_pieces(encoded_df, MODEL), "doc_id", "ids", "decoded", "row"
    )
    assert actual == sort_rows(expected)


def test_handles_null_ids_and_empty_input(spark):
    assert (
        pieces.encode_pieces(table(spark, []), MODEL, round_trip=True).collect() == []
    )
    decoded_df = pieces.decode_pieces(
        create_local_df(spark, [(None,)], "ids array<int>"), MODEL
    )
    assert collect_sorted_tuples(decoded_df, "decoded") == [("",)]


def test_medium_dataset_digests_match_sentencepiece(spark, medium_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    actual = collect_sorted_tuples(jobs.compute_piece_digests(spark, medium_dir), "*")
    assert actual == sort_rows(map(build_expected_row, load(medium_dir, "documents")))
