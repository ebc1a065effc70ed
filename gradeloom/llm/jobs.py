"""Jobs that run the corpus operators with production settings on the tables in a data directory.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``quality``;
``embeddings`` has ``vec_id`` and ``embedding``. Each job returns compact rows, with digests in
place of texts and IDs, so that two runs over a corpus can be compared.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import cycle, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import collect_summary, materialize, get_shared_dir
from gradeloom.llm import (
    alignment,
    mixing,
    pieces,
    pii,
    prefix_trie,
    quality,
    sharding,
    simhash,
    sketches,
    substrings,
    token_files,
    top_k,
    urls,
)
from gradeloom.llm.batches import limit_text_batches
from gradeloom.llm.columns import words
from gradeloom.llm.legs import SEGMENT_TURNS
from gradeloom.llm.pii_candidates import STRICT_PATTERNS
from gradeloom.llm.scratch import scratch_tables
from gradeloom.llm.word_cache import resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)
_DIGESTS_PER_BATCH = 10_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` at the start of a job, without enforcing a schema.

    Also configures the session's Arrow batch size via ``limit_text_batches``.
    """
    limit_text_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_mix_config(docs: DataFrame) -> mixing.MixConfig:
    """Build a mix config targeting 150% of the total word count, with at most two passes per source.

    Sources are sorted by name and assigned the weights 5, 2, 1 in round-robin order.
    """
    names = [
        name
        for (name,) in collect_summary(docs.selectExpr("string(source)").distinct())
    ]
    sorted_names = sorted(names, key=lambda name: (name is None, name))
    return mixing.MixConfig(
        dict(zip(sorted_names, cycle(SOURCE_WEIGHTS))), 1.5, 2, SHARDS
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document rule statistics, anomaly score and verdict, calibrated on ``labels``."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(docs, model).drop("text")


def compute_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.encode_pieces(docs, model_path, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def compute_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts.

    ``law`` is the balancing metric. Adding a shard would reassign rows, so ``grown_shard`` is null.
    """
    return sharding.build_shard_manifest(
        read_corpus_table(spark, data_dir), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def compute_edit_similarity(versions: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compare ``text`` with ``edited`` and ``next_text``.

    A width greater than the fingerprint width means that the difference exceeded the fingerprints'
    capacity and was recovered from wider sketches.
    """
    with_next_similarity = sketches.compare_versions(
        versions, new="next_text"
    ).withColumnsRenamed({"likeness": "near_next", "width": "next_width"})
    return sketches.compare_versions(with_next_similarity, new="edited").selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_chars",
        "sha2(edited, 256) AS edited_sha256",
        "fingerprint",
        "new_fingerprint AS edited_fingerprint",
        "likeness AS near_edited",
        "near_next",
        "width AS edited_width",
        "next_width",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word ranges and their shards under ``default_mix_config``."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    return mixing.plan_mix(sizes, default_mix_config(sizes), F.col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.to_json("excerpts").alias("excerpts"),
    )


def _format_spans(spans_column: str) -> Column:
    parts = F.expr(
        f"transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end))"
    )
    return F.array_join(parts, ",")


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict pattern matches."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    counts = (
        F.expr(
            f"bigint(size(filter(strict_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in STRICT_PATTERNS
    )
    return pii.find_pii(docs, pii.default_detector(spark)).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans("strict_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document; return word counts and a text digest."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    text_digest = F.sha2(F.array_join(words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = substrings.remove_duplicate_substrings(docs, min_words=13)
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def evaluate_url_filters(pages: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Return each page's verdict from its longest matching rule, falling back to the blocklist."""
    verdicts = urls.evaluate_urls(
        pages.select("page_id", "url"), URL_RULES, urls.BlockList(blocked_urls)
    )
    return verdicts.drop("url")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of 3-word shingles and group within Hamming distance 3."""
    docs = read_corpus_table(spark, data_dir)
    groups = simhash.assign_near_duplicate_groups(docs, shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return a summary per document.

    ``output_dir`` defaults to a new directory under the cluster's shared directory.
    """
    path = (
        output_dir
        or f"{get_shared_dir(spark)}/gradeloom/token_stream-{uuid.uuid4().hex}"
    )
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_corpus_table(spark, data_dir), path, tokenizer_path, end_id=0
    )
    return token_files.read_tokens(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def find_nearest_neighbors(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the ``k`` nearest other embeddings for each ``vec_id`` divisible by ``query_every``.

    Components are quantized to multiples of 1 / ``scale``, so scores are exact integers.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding"), scale).alias("vector")
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def _hash_id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's sorted ID runs incrementally, without holding the full list in memory."""

    def iter_digests() -> Iterator[dict]:
        runs = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), node_runs in groupby(runs, key=lambda run: run[:2]):
            digest = hashlib.sha256()
            for i, (*_, ids_csv) in enumerate(node_runs):
                digest.update(f",{ids_csv}".encode() if i else ids_csv.encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    rows = iter_digests()
    while batch := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def compute_trie_nodes(
    paths: DataFrame,
    shard_turns: int = prefix_trie.SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build a trie from ``build_conversation_paths`` output and hash the IDs ending at each node."""
    nodes, terminal_ids = prefix_trie.build_trie(
        paths, shard_turns, leg_turns=segment_turns
    )
    node_keys = ["conv_id", "depth"]
    digests = (
        terminal_ids.repartition(*node_keys)
        .sortWithinPartitions(*node_keys, F.col("members")[0])
        .selectExpr(
            *node_keys, "array_join(CAST(members AS array<string>), ',') AS listed"
        )
        .mapInArrow(_hash_id_runs, "conv_id long, depth long, ends_sha256 string")
    )
    return nodes.join(digests, node_keys, "left").select(
        *nodes.drop("n_ends", "turn_key").columns,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "n_ends",
    )


def compute_token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score the pairs by frequency.

    The alignments are persisted and reused for both counting and scoring token pairs, so the
    corpus is tokenized only once.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    with scratch_tables(spark) as store:
        aligned = store(alignment.align_tokens(docs, *paths).drop("text"))
        pair_counts = materialize(alignment.count_token_pairs(aligned))
        digest = F.sha2(alignment.format_alignment_groups(), 256)
        with_digest = aligned.withColumn(
            "digest", F.when(F.col("n_links") > 0, digest).otherwise("")
        )
        return alignment.score_links(with_digest, pair_counts).selectExpr(
            "doc_id",
            *alignment.SIZE_COLUMNS,
            "n_best",
            "count_sum",
            "digest AS groups_sha256",
        )
