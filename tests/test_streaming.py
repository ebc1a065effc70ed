"""Test that streaming jobs match batch results regardless of micro-batching and restarts."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from gradeloom import definitions
from gradeloom.functions.scores import TUNED_THRESHOLDS_TV
from gradeloom.plans.features import frontmatter_flags
from gradeloom.reporting import read_report
from gradeloom.sources.versions import VersionedTable
from gradeloom.streaming import papers, predictions, sinks
from tests import brute_force
from tests.sample_data import write_tables
from tests.support import (
    assert_same_rows,
    copy_live_folders,
    collect_by_key,
    load,
    run_sql,
)


def run_with_crash_and_restart(spark, monkeypatch, folder, job, table_name, rows):
    """Stream shuffled rows from four files, injecting a mid-batch crash and then restarting."""
    monkeypatch.setattr(sinks, "LAYERS_PER_MERGE", 2)
    rows = random.Random(1).sample(rows, len(rows))
    run = partial(job, spark, str(folder), str(folder / "out"), files_per_batch=1)
    original_write = VersionedTable.write

    def write_then_crash(*args, **details):
        original_write(*args, **details)
        assert details["batch"] == 0

    for part in range(3):
        write_tables(folder, **{table_name: rows[part::4]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "write", write_then_crash)
        run()
    run()
    write_tables(folder, **{table_name: rows[3::4]})
    return run()


@pytest.mark.parametrize(
    "name", ["stream_average_scores", "stream_fold_kappa", "stream_daily_grade_mix"]
)
def test_prediction_streams_match_sql_after_restart(
    spark, odd_dir, monkeypatch, tmp_path, name
):
    write_tables(tmp_path, papers=load(odd_dir, "papers"))
    job = getattr(predictions, name)
    log = load(odd_dir, "fold_scores")
    actual_df = run_with_crash_and_restart(
        spark, monkeypatch, tmp_path, job, "fold_scores", log
    )
    assert_same_rows(actual_df, run_sql(odd_dir, definitions.sql(name))[1])
    assert "RocksDB" in (tmp_path / f"out/progress/{name}/offsets/0").read_text()


def test_upserts_compact_only_same_level_layers_and_resume_from_live_folders(
    spark, tmp_path
):
    def upsert_batches(versioned_table, batch_ids):
        table = sinks.UpsertTable(versioned_table, "id bigint, value int", ["id"])
        for batch_id in batch_ids:
            batch_df = spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
                "id", f"{batch_id} AS value"
            )
            table.upsert(batch_df, batch_id)
        return table

    original = VersionedTable(spark, f"{tmp_path}/first")
    upsert_batches(original, range(18))
    resumed = copy_live_folders(original, tmp_path / "resumed")
    table = upsert_batches(resumed, range(17, 21))
    assert [layer["details"]["level"] for layer in resumed.latest().layers] == [0, 1, 2]
    assert collect_by_key(resumed.read(), "id", value="value") == {
        id_: min(id_, 20) for id_ in range(22)
    }
    assert collect_by_key(table.read(20), "id", value="value") == {
        id_: min(id_, 19) for id_ in range(21)
    }


@pytest.mark.parametrize("name", ["stream_average_scores", "stream_fold_kappa"])
def test_micro_batch_upserts_only_its_own_keys(spark, tmp_path, name):
    training = [
        {"id": i, "split": "train", "label": 1 + i % 5, "fold": 0} for i in range(100)
    ]
    data_dir = write_tables(tmp_path, papers=training)
    output_dir = f"{tmp_path}/out"
    for batch_id, log_id in enumerate([20, 30, 10, 40]):
        scores = {
            i: None if i % 7 == batch_id else 1.0 + i * batch_id % 5 for i in range(30)
        }
        attempts = [
            {"log_id": 100 * log_id + i, "id": 20 * batch_id + i, "score": score}
            | {"model": "m", "replicate": 0, "fold": 0}
            for i, score in scores.items()
        ]
        write_tables(tmp_path, fold_scores=attempts)
    original_conf = spark.conf.getAll
    actual_df = getattr(predictions, name)(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert_same_rows(actual_df, run_sql(data_dir, definitions.sql(name))[1])
    batches = read_report(spark, output_dir, name)["batches"]
    assert [(batch["rows"], batch["keys_touched"]) for batch in batches] == [
        (30, 30)
    ] * 4
    assert batches[-1]["keys_held"] == 90 and spark.conf.getAll == original_conf


def test_daily_aggregation_uses_utc_regardless_of_session_time_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        actual_df = predictions.stream_daily_grade_mix(spark, odd_dir)
        assert_same_rows(
            actual_df, run_sql(odd_dir, definitions.sql("stream_daily_grade_mix"))[1]
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_embedding_stream_matches_brute_force_after_restart(
    spark, odd_dir, monkeypatch, tmp_path
):
    write_tables(tmp_path, encoder_tokens=load(odd_dir, "encoder_tokens"))
    rows = load(odd_dir, "papers")
    embed = brute_force.token_encoder(odd_dir, "elm")
    vocabulary = {
        row["token"]
        for row in load(odd_dir, "encoder_tokens")
        if row["encoder"] == "elm"
    }
    embeddings_df = run_with_crash_and_restart(
        spark, monkeypatch, tmp_path, papers.stream_embed_papers, "papers", rows
    )
    actual = collect_by_key(embeddings_df, "id")
    table = VersionedTable(spark, f"{tmp_path}/out/streamed_embeddings")
    assert len(actual) == len(rows) == table.read().count()
    assert len(table.all_layers(table.latest())) == 4 and not table.latest().kept
    assert (
        embeddings_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert copy_live_folders(table, tmp_path / "live").read().count() == len(rows)
    for paper in rows:
        text, row = (
            f"{paper['title'] or ''}. {paper['abstract'] or ''}",
            actual[paper["id"]],
        )
        assert row["embedding"] == pytest.approx(embed(text, "mean", 384), abs=1e-6)
        assert row["n_tokens"] == sum(
            word in vocabulary for word in brute_force.words(text)[:384]
        )


def test_late_arriving_papers_are_graded_by_saved_model(spark, odd_dir, tmp_path):
    training, test = brute_force.split_papers_with_vectors(odd_dir, "birch_title")
    late_ids = {paper["id"] for paper in training[:50] + test[:20]}
    vectors = load(odd_dir, "paper_vectors")
    run = partial(
        papers.stream_grade_new_papers, spark, str(tmp_path), str(tmp_path / "out")
    )
    initial_vectors = [row for row in vectors if row["id"] not in late_ids]
    write_tables(
        tmp_path, papers=load(odd_dir, "papers"), paper_vectors=initial_vectors
    )
    assert run().count() == len(test) - 20
    write_tables(tmp_path, paper_vectors=vectors)
    actual = collect_by_key(run(), "id")

    fit = brute_force.with_standardisation(partial(brute_force.ridge, alpha=10))
    scores = brute_force.cross_fit(training[50:], test, fit)
    is_frontmatter = collect_by_key(
        frontmatter_flags(spark, odd_dir), "id", value="is_frontmatter"
    )
    assert actual.keys() == {paper["id"] for paper in test}
    for id_, row in actual.items():
        assert row["score"] == pytest.approx(scores[id_])
        assert row["label"] == (
            1
            if is_frontmatter[id_]
            else brute_force.cut_labels(scores[id_], TUNED_THRESHOLDS_TV)
        )
