"""Brute-force reference implementations used to verify the library's results."""

import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np

from tests.support import load

FOLDS = range(5)
LABELS = range(1, 6)


def split_papers(
    data_dir: str, need_fold: bool = True
) -> tuple[list[dict], list[dict]]:
    """Return the training and test papers. ``is_tv`` flags training papers from test venues."""
    papers = load(data_dir, "papers")
    test = [paper for paper in papers if paper["split"] != "train"]
    test_venues = {paper["venue"] for paper in test} - {None}
    training = [
        paper | {"is_tv": paper["venue"] in test_venues}
        for paper in papers
        if paper["split"] == "train" and paper["label"] in LABELS
        if paper["fold"] in FOLDS or not need_fold
    ]
    return training, test


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def l2_normalise(vector) -> np.ndarray:
    vector = np.asarray(vector, dtype=float)
    return vector / (np.linalg.norm(vector) or 1)


def split_papers_with_vectors(data_dir: str, tag: str) -> tuple[list[dict], list[dict]]:
    """Return the training and test papers that have a finite embedding, L2-normalised as ``x``."""
    vectors = {
        row["id"]: l2_normalise(row["embedding"])
        for row in load(data_dir, "paper_vectors")
        if row["tag"] == tag and np.isfinite(row["embedding"]).all()
    }
    return tuple(
        [
            paper | {"x": vectors[paper["id"]]}
            for paper in papers
            if paper["id"] in vectors
        ]
        for papers in split_papers(data_dir)
    )


def load_finite_scores(data_dir: str) -> dict[str, dict[int, float]]:
    by_model: dict[str, dict[int, float]] = {}
    for row in load(data_dir, "model_scores"):
        if row["score"] is not None and math.isfinite(row["score"]):
            by_model.setdefault(row["model"], {})[row["id"]] = row["score"]
    return by_model


def kappa(labels, predictions) -> float:
    """Compute quadratic weighted kappa from its definition, returning 0 if undefined."""
    classes, ranks = np.unique(
        np.concatenate([labels, predictions]), return_inverse=True
    )
    a = ranks[: len(labels)]
    b = ranks[len(labels) :]
    n_classes = len(classes)
    distances = np.subtract.outer(range(n_classes), range(n_classes)) ** 2
    expected = (
        np.bincount(a, minlength=n_classes)
        @ distances
        @ np.bincount(b, minlength=n_classes)
    )
    return 1 - len(a) * ((a - b) ** 2).sum() / expected if expected else 0.0


def percentiles(scores, percentages) -> list[float]:
    return list(
        np.interp(
            (len(scores) - 1) * np.array(percentages) / 100,
            range(len(scores)),
            sorted(scores),
        )
    )


def cut_labels(scores, thresholds, inclusive: bool = False) -> np.ndarray:
    return 1 + np.searchsorted(
        thresholds, scores, side="right" if inclusive else "left"
    )


def grid_search(scores: np.ndarray, labels: np.ndarray) -> tuple[list[float], float]:
    """Tune thresholds by coordinate ascent on kappa, evaluating each candidate on all rows."""
    grid = np.linspace(scores.min() - 0.1, scores.max() + 0.1, 600)
    moves = [(position, point) for position in range(4) for point in grid]
    kappa_cache: dict[tuple, float] = {}

    def evaluate(thresholds) -> float:
        if tuple(thresholds) not in kappa_cache:
            kappa_cache[tuple(thresholds)] = kappa(
                labels, cut_labels(scores, thresholds)
            )
        return kappa_cache[tuple(thresholds)]

    def optimise(thresholds):
        for position, point in 5 * moves:
            candidate = sorted(
                {*thresholds[:position], point, *thresholds[position + 1 :]}
            )
            thresholds = (
                max(thresholds, candidate, key=evaluate)
                if len(candidate) == 4
                else thresholds
            )
        return thresholds

    initial_percentiles = (
        (30, 50, 70, 85),
        (35, 55, 73, 88),
        (36, 57, 74, 89),
        (38, 60, 76, 90),
    )
    best = max(
        (optimise(percentiles(scores, start)) for start in initial_percentiles),
        key=evaluate,
    )
    return best, evaluate(best)


def ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> Callable:
    centred = x - x.mean(axis=0)
    weights = centred.T @ np.linalg.solve(
        centred @ centred.T + alpha * np.eye(len(x)), y - y.mean()
    )
    return lambda features: (features - x.mean(axis=0)) @ weights + y.mean()


def logistic(x: np.ndarray, y: np.ndarray, c: float, balanced: bool) -> Callable:
    """Fit a multinomial logistic regression and return a predictor of the expected label.

    Uses damped Newton steps in the row space of ``x``.
    """
    classes, class_indices, counts = np.unique(
        y, return_inverse=True, return_counts=True
    )
    weights = c * (
        counts.mean() / counts[class_indices] if balanced else np.ones(len(y))
    )
    basis = np.linalg.svd(x, full_matrices=False).Vh.T
    design = np.column_stack([x @ basis, np.ones(len(x))])
    penalty = np.repeat([1.0] * basis.shape[1] + [0.0], len(classes))
    theta = np.zeros((design.shape[1], len(classes)))

    def predict_proba(features):
        odds = np.exp(features @ basis @ theta[:-1] + theta[-1])
        return odds / odds.sum(axis=1, keepdims=True)

    for _ in range(100):
        p = predict_proba(x)
        errors = weights[:, None] * (p - np.eye(len(classes))[class_indices])
        gradient = (design.T @ errors).ravel() + penalty * theta.ravel()
        if np.linalg.norm(gradient) < 1e-7:
            return lambda features: predict_proba(features) @ classes
        curvature = (
            weights[:, None, None]
            * p[:, :, None]
            * (np.eye(len(classes)) - p[:, None, :])
        )
        hessian = np.tensordot(
            design, np.einsum("nkl,nj->nkjl", curvature, design), (0, 0)
        )
        step = np.linalg.solve(
            hessian.reshape(theta.size, -1) + np.diag(penalty + 1e-6), gradient
        )
        theta -= step.reshape(theta.shape) / max(1, np.abs(step).max())
    raise AssertionError("no convergence")


def with_standardisation(fit: Callable) -> Callable:
    def fit_standardised(x, y):
        scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
        predict = fit((x - x.mean(axis=0)) / scale, y)
        return lambda features: predict((features - x.mean(axis=0)) / scale)

    return fit_standardised


def given_features(_fitted: list[dict]) -> Callable:
    return lambda papers: column(papers, "x")


def cross_fit(
    training, test, fit: Callable, fit_features: Callable = given_features
) -> dict:
    """Return out-of-fold training scores and fold-averaged test scores, keyed by paper ID.

    ``fit_features(train_papers)`` returns a function that transforms papers into a feature matrix.
    """
    scores = Counter()
    for fold in FOLDS:
        train_papers = [paper for paper in training if paper["fold"] != fold]
        held_out = [paper for paper in training if paper["fold"] == fold] + test
        transform = fit_features(train_papers)
        predictions = fit(transform(train_papers), column(train_papers, "label"))(
            transform(held_out)
        )
        for paper, score in zip(held_out, predictions):
            scores[paper["id"]] += (
                score if paper["split"] == "train" else score / len(FOLDS)
            )
    return dict(scores)


def words(text: str | None) -> list[str]:
    return re.findall(r"\w\w+", (text or "").lower())


def terms(text: str | None, analyzer: str, min_n: int, max_n: int) -> Counter:
    ngram_sizes = range(min_n, max_n + 1)
    if analyzer == "word":
        w = words(text)
        return Counter(
            " ".join(w[i : i + n]) for n in ngram_sizes for i in range(len(w) - n + 1)
        )
    padded = [f" {token} " for token in (text or "").lower().split()]
    return Counter(
        p[i : i + n] for p in padded for n in ngram_sizes for i in range(len(p) - n + 1)
    )


def tfidf(*blocks: tuple) -> Callable:
    """Return a function that fits TF-IDF features on titles.

    Each block is ``(analyzer, min_n, max_n, min_docs, max_terms)``.
    """

    def fit_block(train_papers, analyzer, min_n, max_n, min_docs, max_terms):
        doc_freq, term_freq = Counter(), Counter()
        for paper in train_papers:
            counts = terms(paper["title"], analyzer, min_n, max_n)
            doc_freq.update(counts.keys())
            term_freq.update(counts)
        ranked_terms = sorted(
            (t for t in doc_freq if doc_freq[t] >= min_docs),
            key=lambda t: (-term_freq[t], t),
        )
        vocabulary = {
            term: index for index, term in enumerate(ranked_terms[:max_terms])
        }

        def vectorise(paper):
            values = np.zeros(len(vocabulary))
            for term, tf in terms(paper["title"], analyzer, min_n, max_n).items():
                if term in vocabulary:
                    idf = math.log((1 + len(train_papers)) / (1 + doc_freq[term])) + 1
                    values[vocabulary[term]] = (1 + math.log(tf)) * idf
            return l2_normalise(values)

        return vectorise

    def fit(train_papers):
        vectorisers = [fit_block(train_papers, *block) for block in blocks]
        return lambda papers: np.array(
            [
                np.concatenate([vectorise(p) for vectorise in vectorisers])
                for p in papers
            ]
        )

    return fit


def token_encoder(data_dir: str, name: str) -> Callable:
    """Return a function that embeds text given a pooling strategy and a token limit."""
    rows = [row for row in load(data_dir, "encoder_tokens") if row["encoder"] == name]
    weights = {row["token"]: row["weights"] for row in rows}

    def embed(text, pooling, max_tokens):
        token_vectors = [
            weights[word] for word in words(text)[:max_tokens] if word in weights
        ]
        if not token_vectors:
            return np.zeros(len(rows[0]["weights"]))
        return np.mean(
            token_vectors[:1] if pooling == "first" else token_vectors, axis=0
        )

    return embed


def nearest_neighbours(
    paper: dict, training: list[dict], skip_fold, k: int
) -> list[tuple[float, dict]]:
    """Return ``(similarity, paper)`` for the ``k`` nearest training papers not in ``skip_fold``."""
    candidates = [candidate for candidate in training if candidate["fold"] != skip_fold]
    similarities = np.round(column(candidates, "x") @ paper["x"], 9)
    top_indices = np.lexsort((column(candidates, "id"), -similarities))[:k]
    return [(similarities[i], candidates[i]) for i in top_indices]


def rmse(scores: dict[int, float], training: list[dict]) -> float:
    errors = [
        scores[paper["id"]] - paper["label"]
        for paper in training
        if paper["id"] in scores
    ]
    return math.sqrt(np.mean(np.square(errors)))
