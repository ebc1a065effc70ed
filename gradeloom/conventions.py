"""The grading scale and the column names shared by all operators.

``id``     the paper identifier
``label``  the paper's grade, 1-5; known for graded training papers only
``fold``   the cross-validation fold of a training paper, 0-4; null for a test paper
``half``   ``oof`` for a training paper scored out of fold, ``test`` for a test paper
``score``  a model's prediction, roughly on the label scale
``is_tv``  whether the paper's venue is a test venue, i.e. also occurs outside the train split
"""

LABELS = (1, 2, 3, 4, 5)
FOLDS = (0, 1, 2, 3, 4)

# Seeds for repeated cross-validation. Single fits use the first.
SEEDS = (42, 123, 456, 789, 1234)
SEED = SEEDS[0]

# Paper fields that the title and venue models, and therefore their grades, depend on.
GRADING_FIELDS = ("id", "split", "title", "venue", "year", "label", "fold")
