"""Data profiling and data quality jobs to run on the papers before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.execution import create_local_df, union_all
from gradeloom.functions.frontmatter import is_frontmatter, rule_flag
from gradeloom.functions.metadata import UNKNOWN_VENUE, venue_or_default
from gradeloom.functions.splits import (
    has_valid_label,
    is_fittable,
    is_graded,
    is_test,
    is_train,
)
from gradeloom.functions.text import normalize
from gradeloom.operators import profiling
from gradeloom.operators.calibration import LabelCounts
from gradeloom.sources.tables import read_table


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split: papers, venues, papers from test venues, front matter and label range."""
    return profiling.split_overview(read_table(spark, data_dir, "papers"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every split."""
    missing = profiling.missing_values(read_table(spark, data_dir, "papers"))
    return missing.select(
        "split", "column_name", "n_papers", "n_missing", "missing_percent"
    )


def label_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target label distributions for calibration, with paper counts for empirical ones."""
    counts = LabelCounts.of(read_table(spark, data_dir, "papers"))
    counts_by_target = {"train": counts.train, "tv": counts.tv}
    nulls = [None] * len(LABELS)
    rows = [
        (name, *label_stats)
        for name, shares in counts.targets().items()
        for label_stats in zip(
            LABELS, counts_by_target.get(name, nulls), shares or nulls
        )
    ]
    return create_local_df(
        spark, rows, "target string, label int, n_papers bigint, share double"
    )


def venue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graded paper count, mean grade and test paper count for each venue."""
    venue = venue_or_default(UNKNOWN_VENUE).alias("venue")
    return profiling.category_summary(read_table(spark, data_dir, "papers"), venue)


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect leakage by finding normalised titles and DOIs in both the train and test splits."""
    match_keys = {"title": normalize("title"), "doi": F.col("doi")}
    return profiling.shared_values(read_table(spark, data_dir, "papers"), match_keys)


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the papers and output template, returning one row per check."""
    papers = read_table(spark, data_dir, "papers")
    template = read_table(spark, data_dir, "output_template")
    test_papers = papers.filter(is_test())
    overlap = split_overlap_audit(spark, data_dir)
    violations = {
        "repeated_ids": papers.groupBy("id").count().filter("count > 1"),
        "train_without_label": papers.filter(is_train() & ~has_valid_label()),
        "graded_without_fold": papers.filter(
            is_graded() & ~is_fittable().eqNullSafe(True)
        ),
        "shared_titles": overlap.filter("kind = 'title'"),
        "shared_dois": overlap.filter("kind = 'doi'"),
        "test_not_in_template": test_papers.join(template, "id", "left_anti"),
        "template_not_in_test": template.join(test_papers, "id", "left_anti"),
    }
    counts = union_all(
        df.agg(F.lit(name).alias("check_name"), F.count("*").alias("findings"))
        for name, df in violations.items()
    )
    return counts.withColumn("passed", F.col("findings") == 0)


def frontmatter_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of flagged papers and the precision of each front-matter rule."""
    rules = {"is_frontmatter": is_frontmatter(), "rule_flag": rule_flag() == 1}
    return profiling.rule_precision(read_table(spark, data_dir, "papers"), rules)
