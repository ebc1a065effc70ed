"""Detect and redact PII and credentials using gradient boosting on candidate spans.

Well-formed addresses and numbers are always selected. In addition, high-recall patterns generate
overlapping candidate spans, boosted trees score each by its format and context, and a calibrated
threshold per PII kind filters them. The trees are compiled to a column expression, so a corpus is
redacted in one pass inside the JVM, without a shuffle.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import materialize
from gradeloom.functions.arrays import bind_once
from gradeloom.llm.columns import pack_row, prefix_scan, text_or_empty, unpack_row
from gradeloom.llm.pii_candidates import PII_KINDS, candidate_spans, strict_spans
from gradeloom.llm.pii_examples import generate_examples
from gradeloom.llm.thresholds import calibrate_thresholds

_HOLDOUT_MODULUS = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class PiiDetector:
    """A SQL probability expression over ``features``, and a threshold per kind in ``PII_KINDS``."""

    probability: str
    thresholds: tuple[float, ...]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a subtree from MLlib's debug string lines to nested CASE expressions."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split()[1])!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"CASE WHEN features[{feature}] <= {threshold}D THEN {left_sql} ELSE {right_sql} END"


def _probability_sql(model: GBTClassificationModel) -> str:
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    margin = " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def fit_detector(
    examples: DataFrame,
    max_fit_rows: int = 50_000,
    num_trees: int = 16,
    max_depth: int = 5,
    false_positive_cost: float = 1.0,
    seed: int = 42,
) -> PiiDetector:
    """Train a detector on ``text`` labelled with ``spans``, an array of ``(kind, start, end)``.

    A quarter of the texts is held out. The trees are fitted to a seeded sample of at most
    ``max_fit_rows`` remaining candidates. Thresholds are calibrated on all holdout candidates, with
    a false negative costing 1. A kind with no positive holdout spans is never selected. If the
    sample lacks either class, including when there are no examples, the detector selects nothing.
    """
    exploded = examples.select(
        "text", "spans", F.inline(candidate_spans(text_or_empty()))
    )
    is_positive = F.exists(
        "spans",
        lambda span: (span["start"] == F.col("start"))
        & (span["end"] == F.col("end"))
        & (span["kind"] == F.lit(list(PII_KINDS))[F.col("rank")]),
    )
    candidates = materialize(
        exploded.select(
            F.xxhash64(F.lit(seed), "text").alias("draw"),
            F.lit(list(PII_KINDS))[F.col("rank")].alias("kind"),
            F.coalesce(is_positive, F.lit(False)).alias("is_positive"),
            "features",
        )
    )
    is_holdout = F.col("draw") % _HOLDOUT_MODULUS == 0
    sample_df = (
        candidates.filter(~is_holdout).orderBy("draw", "features").limit(max_fit_rows)
    )
    train_df = materialize(sample_df).select(
        array_to_vector("features").alias("features"),
        F.expr("double(is_positive) AS label"),
    )
    if train_df.select("label").distinct().count() < 2:
        return PiiDetector("0D", (math.inf,) * len(PII_KINDS))
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=seed,
    )
    probability = _probability_sql(classifier.fit(train_df))
    holdout_df = candidates.filter(is_holdout).withColumn("score", F.expr(probability))
    thresholds = calibrate_thresholds(holdout_df, false_positive_cost)
    return PiiDetector(
        probability, tuple(thresholds.get(kind, math.inf) for kind in PII_KINDS)
    )


@cache
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on synthetic examples, cached per session."""
    return fit_detector(generate_examples(spark))


def _drop_nested_spans(strict: Column, selected: Column) -> Column:
    """Return all strict spans, plus the selected spans not contained in another span."""

    def with_sort_keys(spans: Column, is_optional: bool) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                F.lit(is_optional).alias("is_optional"),
                span.alias("span"),
            ),
        )

    def drop_nested(entries: Column, max_ends: Column) -> Column:
        def should_keep(entry: Column, i: Column) -> Column:
            is_outermost = F.when(i == 0, True).otherwise(
                entry["span"]["end"] > max_ends[i - 1]
            )
            return is_outermost | ~entry["is_optional"]

        return F.filter(entries, should_keep)["span"]

    return bind_once(
        F.sort_array(
            F.concat(with_sort_keys(strict, False), with_sort_keys(selected, True))
        ),
        lambda entries: bind_once(
            prefix_scan(entries["span"]["end"], F.greatest),
            lambda ends: drop_nested(entries, ends),
        ),
    )


def _with_kind_names(spans: Column) -> Column:
    def resolve_kind(span: Column) -> Column:
        kind = F.lit(list(PII_KINDS))[span["rank"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return F.transform(F.sort_array(spans), resolve_kind)


def _with_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    text = text_or_empty()
    df = pack_row(docs, strict=strict_spans(text), candidates=candidate_spans(text))
    scores = F.expr(
        f"transform(candidates.features, features -> {detector.probability})"
    )
    thresholds = F.lit(list(detector.thresholds))
    selected = F.zip_with(
        "candidates",
        scores,
        lambda span, score: F.when(
            score >= thresholds[span["rank"]], span.dropFields("features")
        ),
    )
    spans = _drop_nested_spans(F.col("strict"), F.array_compact(selected))
    return df.withColumns(
        {
            "strict_spans": _with_kind_names(F.col("strict")),
            "spans": _with_kind_names(spans),
        }
    )


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``strict_spans`` (well-formed values) and ``spans`` (those plus the detector's matches).

    Both are arrays of ``(kind, start, end)`` with code point offsets, end exclusive, sorted by
    start and then in ``PII_KINDS`` order. They are empty for null or empty text.
    """
    return unpack_row(_with_spans(docs, detector), "strict_spans", "spans")


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with a placeholder for its first span's kind."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Unlike UTF-8, UTF-32 can be sliced at a code point without scanning up to it.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

        def redact_through_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            replaced = F.concat(slice_text(max_ends[i], span["start"]), placeholder)
            return F.when(span["start"] >= max_ends[i], replaced)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, redact_through_span), ""), suffix
        )

    max_ends_expr = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
    redacted = bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(max_ends_expr, lambda ends: redact(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace the spans ``find_pii`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Null text and text with no detected spans are left unchanged.
    """
    text = _redact_spans(F.col("row.text").cast("string"), F.col("spans"))
    return unpack_row(_with_spans(docs, detector).withColumn("text", text), "text")
