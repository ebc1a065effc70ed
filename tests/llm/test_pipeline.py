import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradeloom.execution import create_local_df
from gradeloom.llm import jobs, pieces
from gradeloom.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import edge_case_rows, generate_text, table, collect_sorted_tuples


def run(spark, data_dir, rows, labels):
    """Run the pipeline and return the input DataFrame followed by each stage's output."""
    docs_df = table(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return docs_df, *(
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pipeline_applies_every_stage(spark, tmp_path, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    clean_rows = [
        (1_000 + n, generate_text(100 + n, 80 + n), "web" if n % 4 else "books")
        for n in range(120)
    ]
    low_quality_rows = [
        (2_000 + n, generate_text(n, 90 + n).replace(" ", "### "), "web")
        for n in range(8)
    ]
    # The email address is synthetic.
    pii_row = (
        3_000,
        f"{generate_text(50, 200)} ann@example.com {generate_text(51, 200)}",
        "books",
    )
    duplicate_row = (3_001, clean_rows[5][1].capitalize(), "web")
    labels = [(row[0], 1) for row in clean_rows[:90]] + [
        (row[0], 0) for row in low_quality_rows[:5]
    ]
    rows = edge_case_rows() + clean_rows + low_quality_rows + [pii_row, duplicate_row]
    docs_df, filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = run(
        spark, tmp_path, rows, labels
    )

    def collect_doc_ids(df):
        return [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                df.filter("doc_id >= 1000"), "doc_id"
            )
        ]

    assert all(
        df.dtypes == docs_df.dtypes
        for df in (filtered_df, deduped_df, redacted_df, mixed_df)
    )
    assert collect_doc_ids(filtered_df) == [
        row[0] for row in [*clean_rows, pii_row, duplicate_row]
    ]
    assert (
        collect_doc_ids(deduped_df)
        == collect_doc_ids(redacted_df)
        == [row[0] for row in [*clean_rows, pii_row]]
    )
    deduped_df, redacted_df, mixed_df = (
        df.drop("tags") for df in (deduped_df, redacted_df, mixed_df)
    )
    expected = pii_row[1].replace("ann@example.com", "[EMAIL]")
    assert collect_sorted_tuples(
        redacted_df.exceptAll(deduped_df), "text", "n_chars"
    ) == [(expected, len(expected))]
    assert mixed_df.subtract(redacted_df).isEmpty()
    assert mixed_df.count() > redacted_df.count()
    decoded_df = pieces.decode_pieces(
        encoded_df, resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    assert collect_sorted_tuples(
        decoded_df, "doc_id", "decoded"
    ) == collect_sorted_tuples(mixed_df, "doc_id", "text")


@pytest.mark.parametrize("rows", [[], [(None, None, None)]], ids=["empty", "nulls"])
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, rows):
    assert run(spark, tmp_path, rows, [])[-1].isEmpty()
