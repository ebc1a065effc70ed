"""Experiments that inform the model design: text model ablation and label rule mining."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.execution import (
    collect_summary,
    run_in_parallel,
    create_local_df,
    materialize,
    union_all,
)
from gradeloom.functions.arrays import with_optimizer_barrier, array_argmax
from gradeloom.functions.frontmatter import is_frontmatter
from gradeloom.functions.scores import is_finite
from gradeloom.functions.splits import is_graded, is_test, is_train
from gradeloom.functions.text import word_ngrams
from gradeloom.operators.cuts import CUT_COLUMNS, grid_search_cuts
from gradeloom.operators.encoders import Encoder
from gradeloom.operators.kappa import kappa_sort_key
from gradeloom.operators.ridge import cross_fit_ridge
from gradeloom.operators.selection import select_modelling_papers
from gradeloom.operators.vector_models import cross_fit_logistic
from gradeloom.plans.base_models import EMBEDDING_ALPHA, EMBEDDING_LOGISTIC
from gradeloom.plans.embeddings import ENCODERS, find_encoder
from gradeloom.plans.regressors import VARIANTS, regressor_inputs, regressor_name
from gradeloom.reporting import JobRun
from gradeloom.sources.tables import read_table

HEADS = {
    "regression": partial(cross_fit_ridge, alpha=EMBEDDING_ALPHA, keys=["tag"]),
    "classification": partial(cross_fit_logistic, head=EMBEDDING_LOGISTIC),
}
BASELINE_VARIANT = "title"
_COMPARISON_SCHEMA = (
    "encoder string, variant string, head string, n_papers bigint, rmse double, kappa double, "
    "gain double"
)


def _held_out_scores(
    train_papers: DataFrame, encoders: Mapping[str, Encoder]
) -> DataFrame:
    """Return out-of-fold scores as ``(tag, head, id, score, label)``.

    Candidates with the same head are trained in the same passes over the data.
    """
    variant_inputs = (
        regressor_inputs(train_papers, encoders, variant) for variant in VARIANTS
    )
    embedded = materialize(union_all(variant_inputs).withColumnRenamed("model", "tag"))
    head_scores = run_in_parallel(
        train_papers.sparkSession, (partial(fit, embedded) for fit in HEADS.values())
    )
    scores = union_all(
        df.withColumn("head", F.lit(head)) for head, df in zip(HEADS, head_scores)
    )
    return materialize(
        scores.filter(is_finite()).join(train_papers.select("id", "label"), "id")
    )


def ablate_text_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoders: Sequence[str] = ENCODERS,
    own_encoders: Mapping[str, Encoder] | None = None,
) -> DataFrame:
    """Compare every encoder, text variant and head by out-of-fold RMSE and tuned kappa.

    ``gain`` is the change in kappa from adding venue and abstract to the title-only baseline.
    Custom encoders in ``own_encoders`` are included. The comparison is saved, and the best
    candidate is reported with its cut points. Metrics are null where there are too few training
    papers to fit a model.
    """
    names = list(dict.fromkeys([*encoders, *(own_encoders or ())]))
    load_encoder = partial(find_encoder, spark, data_dir, own=own_encoders)
    loaded_encoders = run_in_parallel(
        spark, (partial(load_encoder, name) for name in names)
    )
    train_papers = select_modelling_papers(
        read_table(spark, data_dir, "papers")
    ).filter("half = 'oof'")
    scores = _held_out_scores(train_papers, dict(zip(names, loaded_encoders)))
    keys = ["tag", "head"]
    mse_rows, search_results, n_papers = run_in_parallel(
        spark,
        [
            lambda: collect_summary(
                scores.groupBy(keys).agg(F.expr("avg(pow(score - label, 2))"))
            ),
            lambda: collect_summary(grid_search_cuts(scores, keys)),
            train_papers.count,
        ],
    )
    rmse = {(tag, head): mse**0.5 for tag, head, mse in mse_rows}
    kappa = {(row.tag, row["head"]): row.kappa for row in search_results}
    cuts = {
        (row.tag, row["head"]): [row[cut] for cut in CUT_COLUMNS]
        for row in search_results
    }

    def summarize_candidate(encoder: str, variant: str, head: str) -> dict:
        key, baseline_key = (
            (regressor_name(encoder, v), head) for v in (variant, BASELINE_VARIANT)
        )
        variant_kappa = kappa.get(key)
        baseline_kappa = kappa.get(baseline_key)
        return {
            "encoder": encoder,
            "variant": variant,
            "head": head,
            "n_papers": n_papers,
            "rmse": rmse.get(key),
            "kappa": variant_kappa,
            "gain": (
                None
                if None in (variant_kappa, baseline_kappa)
                else variant_kappa - baseline_kappa
            ),
        }

    candidates = [
        summarize_candidate(*config) for config in product(names, VARIANTS, HEADS)
    ]
    best = min(candidates, key=lambda candidate: kappa_sort_key(candidate["kappa"]))
    best_cuts = cuts.get(
        (regressor_name(best["encoder"], best["variant"]), best["head"])
    )
    comparison = create_local_df(
        spark, (tuple(row.values()) for row in candidates), _COMPARISON_SCHEMA
    )
    with JobRun(spark, "ablate_text_models", output_dir) as run:
        run.report(best=best | {"cuts": best_cuts})
        table = run.table("text_model_comparison")
        return table.read(table.write(comparison))


def _extract_patterns(max_ngram: int) -> Column:
    """Build a map column from pattern kind to the paper's distinct patterns of that kind."""
    patterns_by_kind = {
        "phrase": word_ngrams("title", 1, max_ngram),
        "author": F.transform(F.split("authors", ","), lambda name: F.trim(name)),
        "doi_prefix": F.regexp_extract_all("doi", F.lit(r"\A(10\.[^/]*)/")),
    }
    distinct = (
        F.array_distinct(F.array_remove(values, ""))
        for values in patterns_by_kind.values()
    )
    return F.map_from_arrays(F.lit(list(patterns_by_kind)), F.array(*distinct))


def pattern_statistics(
    papers: DataFrame, min_papers: int, max_ngram: int = 3
) -> DataFrame:
    """Compute label statistics for patterns that occur in at least ``min_papers`` graded papers.

    A single aggregation counts all labels and both splits, so even a pattern that occurs in every
    title shuffles only one row per task.
    """
    # Encode each paper as one small integer: its label (train), 0 (test) or -1 (test front matter).
    role = F.when(is_train(), F.col("label")).otherwise(-is_frontmatter().cast("int"))
    occurrences = (
        papers.filter(is_graded() | is_test())
        .withColumn("role", with_optimizer_barrier(role))
        .select(
            "role", F.explode(_extract_patterns(max_ngram)).alias("kind", "patterns")
        )
        .select("role", "kind", F.explode("patterns").alias("pattern"))
    )
    pattern_counts = occurrences.groupBy("kind", "pattern").agg(
        F.expr("count_if(role > 0) AS n_train"),
        F.array(*(F.expr(f"count_if(role = {label})") for label in LABELS)).alias(
            "by_label"
        ),
        F.expr("count_if(role <= 0) AS n_test"),
        F.expr("count_if(role = 0) AS n_new"),
    )
    return pattern_counts.filter(F.col("n_train") >= max(1, min_papers)).select(
        *("kind", "pattern", "n_train"),
        array_argmax(F.col("by_label")).alias("label"),
        F.expr("array_max(by_label) / n_train AS rule_precision"),
        F.expr("array_max(by_label) = n_train AS is_rule"),
        *("n_test", "n_new"),
    )


def mine_label_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_papers: int = 10,
) -> DataFrame:
    """Mine title n-grams, authors and DOI prefixes for patterns that determine a paper's grade.

    ``label`` is the most frequent label among a pattern's graded papers (the lowest on ties), and
    ``is_rule`` is true if they all have that label. ``n_new`` counts the matching test papers not
    already covered by the front-matter override. Rules are written to the ``label_rules`` table.
    """
    patterns = materialize(
        pattern_statistics(read_table(spark, data_dir, "papers"), min_papers)
    )
    totals = F.count("*").alias("n_patterns"), F.count_if("is_rule").alias("n_rules")
    with JobRun(spark, "mine_label_rules", output_dir) as run:
        run.table("label_rules").write(patterns.filter("is_rule"))
        run.report(kinds=patterns.groupBy("kind").agg(*totals))
    return patterns
