import xxhash
from pyspark.sql import functions as F

from gradeloom.llm import sketches
from tests.llm.corpus import edge_case_rows, split_words, table
from tests.support import collect_records

VERSIONS_SCHEMA = "text string, new_text string"


def hash_lines(text):
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        int.from_bytes(xxhash.xxh64_digest(line, 42), signed=True) for line in lines
    }


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def test_peeling_recovers_exact_paragraph_diff(spark):
    texts = [text for _, text, _ in edge_case_rows()]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts), ("a\nb\na", "b\n\na")]
    pairs += [
        (make_paragraphs(0, 2 * count), make_paragraphs(count, 3 * count))
        for count in range(1, 40)
    ]
    diff_rows = collect_records(
        sketches.compare_versions(table(spark, pairs, VERSIONS_SCHEMA))
    )
    assert len(diff_rows) == len(pairs)
    for row in diff_rows:
        old = hash_lines(row["text"])
        new = hash_lines(row["new_text"])
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        assert row["likeness"] == (len(old & new) / len(old | new) if old | new else 1)
        assert (row["fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert row["row"] == "mine"


def test_sketch_width_scales_with_diff_size_not_document_length(spark):
    pairs = [
        (make_paragraphs(0, 20_000), make_paragraphs(shift, 20_000 + shift))
        for shift in (2, 1_500)
    ]
    diff_df = sketches.compare_versions(table(spark, pairs, VERSIONS_SCHEMA))
    assert sorted(diff_df.select(F.size("added"), "width").collect()) == [
        (2, 8),
        (1_500, 2_048),
    ]


def test_stored_fingerprint_diff_decodes_only_within_capacity(spark):
    pairs = [(make_paragraphs(0, 300), make_paragraphs(0, stop)) for stop in (303, 600)]
    fingerprints = (sketches.fingerprint(F.col(name)) for name in ("new_text", "text"))
    diff_sketch = sketches.subtract(*map(sketches.from_fingerprint, fingerprints))
    decoded_df = table(spark, pairs, VERSIONS_SCHEMA).select(
        "new_text", sketches.peel_sketch(diff_sketch)
    )
    small_diff, large_diff = (dict(decoded_df.collect())[text] for _, text in pairs)
    assert {(entry["count"], entry.digest) for entry in small_diff} == {
        (1, digest) for digest in hash_lines(make_paragraphs(300, 303))
    }
    assert large_diff is None


def test_empty_input_returns_no_rows(spark):
    assert sketches.compare_versions(table(spark, [], VERSIONS_SCHEMA)).collect() == []
