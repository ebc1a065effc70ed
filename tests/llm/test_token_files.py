import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradeloom.llm import jobs, token_files
from gradeloom.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from gradeloom.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import sort_rows, edge_case_rows, table, collect_sorted_tuples
from tests.support import load


@settings(max_examples=30, deadline=None, database=None)
@given(
    st.sampled_from([1, 2, 50_257, MAX_VOCABULARY]),
    st.sampled_from([0, 1, 499, 500, 501, 40_000]),
    st.floats(1.05, 6),
)
def test_blocks_round_trip(vocab_size, n_tokens, skew):
    ids = -np.random.default_rng(n_tokens).zipf(skew, n_tokens) % vocab_size
    assert np.array_equal(decode_block(encode_block(ids, vocab_size)), ids)


def test_compression_rate_for_each_context_order():
    def bits_per_token(ids):
        return 8 * len(encode_block(np.array(ids), 1_000)) / len(ids)

    rng = np.random.default_rng(0)
    second_order_ids = [1, 1]
    while len(second_order_ids) < 100_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 31)
    assert 5 < bits_per_token(rng.integers(32, size=100_000)) < 5.5
    assert bits_per_token(np.arange(100_000) % 997) < 0.6
    assert len(set(second_order_ids)) >= 30
    assert bits_per_token(second_order_ids) < 0.6


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(900), 1_000)
    # Intentionally corrupt blocks: empty, truncated and bit-flipped.
    for corrupt_block in (
        b"",
        block[:-5],
        block[:60] + bytes([block[60] ^ 1]) + block[61:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([1_000]), 1_000)


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_files_match_reference_tokenizer_in_document_order(spark, tmp_path, name):
    rng = random.Random(0)
    fragments = [
        *"  \n\t.,!'s7é\u00a0\u2003\x1f漢",
        "the",
        "'ll",
        "<|endoftext|>",
        " a",
    ]
    fuzzed_texts = ("".join(rng.choices(fragments, k=30)) for _ in range(1_500))
    rows = edge_case_rows() + [
        (rng.randrange(1 << 40), text, None) for text in fuzzed_texts
    ]
    path = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(name)
    token_files.write_tokens(
        table(spark, rows), path, tokenizer_path, 5, 30_000, 150_000
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text, _ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 5]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert collect_sorted_tuples(
        token_files.read_tokens(spark, path), "*"
    ) == sort_rows(expected)
    n_blocks, n_parts = (
        spark.read.parquet(path).selectExpr("count(*)", "count(DISTINCT part)").first()
    )
    assert n_blocks > n_parts > 1


def test_medium_dataset_checksums_match_reference_tokenizer(spark, medium_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for doc in sorted(load(medium_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert collect_sorted_tuples(
        jobs.token_stream(spark, medium_dir), "*"
    ) == sort_rows(expected)


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(
        table(spark, []), path, resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    )
    assert token_files.read_tokens(spark, path).collect() == []
