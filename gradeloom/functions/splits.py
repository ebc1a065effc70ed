"""Predicates for the train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.conventions import FOLDS, LABELS


def is_train() -> Column:
    """Check that the paper is in the train split, regardless of its label."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Check that the paper is in a split other than train."""
    return F.col("split") != "train"


def has_valid_label() -> Column:
    """Check that the label is on the grading scale; false for null."""
    return F.col("label").isNotNull() & F.col("label").between(LABELS[0], LABELS[-1])


def is_graded() -> Column:
    """Check that the paper is in the train split and has a valid label."""
    return is_train() & has_valid_label()


def is_fittable() -> Column:
    """Check that the paper is graded and has a valid cross-validation fold."""
    return is_graded() & F.col("fold").between(FOLDS[0], FOLDS[-1])


def half() -> Column:
    """Return ``oof`` for a training paper, otherwise ``test``."""
    return F.when(is_train(), "oof").otherwise("test")
