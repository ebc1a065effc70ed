"""Input tables for tests. All papers, names and corrupted records here are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gradeloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}
WORDS_BY_LABEL = {
    1: "model checking automata circuits types",
    2: "temporal games proofs types planning",
    3: "planning ontologies reasoning agents naïve",
    4: "argument constraint reasoning rules größen",
    5: "answer set asp logic programs",
}
EDGE_CASE_TITLES = [
    None,
    "",
    " \t",
    "?",
    "Preface",
    "Preface",
    "Workshop Proceedings",
    "Proceedings of  the 3rd International\nWorkshop",
    "Artificial Intelligence in Medicine: 19th International Conference",
    "A &amp; B: C++ &quot;non-monotonic&quot; 𝒜𝒫 規則　推論",
    "logic " * 500,
]
INVALID_SCORES = [None, math.nan, math.inf, -math.inf]
MODELS = [
    *(
        "ft_alder",
        "ft_alder_s2",
        "ft_birch",
        "ft_birch_s2",
        "early_stack",
        "bank_stack",
    ),
    *("ft2_alder_venue_title", "ft2_birch_venue_title", "ft2_dune_venue_title"),
]
VECTOR_DIMENSIONS = {
    "birch_title": 6,
    "birch_titabs": 6,
    "cedar_title": 4,
    "cedar_titabs": 4,
}


def to_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema, filling missing columns with null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, ARROW_TYPES[dtype]) for n, dtype in fields])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def _make_papers(rng: random.Random) -> list[dict]:
    papers = []
    for index in range(260):
        grade = rng.choice([1, 1, 1, 2, 2, 3, 4, 5])
        split = rng.choice(["train"] * 6 + ["public", "private"])
        words = [
            rng.choice(WORDS_BY_LABEL[grade].split()) for _ in range(rng.randint(1, 5))
        ]
        words += rng.sample(
            " ".join([*WORDS_BY_LABEL.values(), "of the of"]).split(), 3
        )
        rare_venues = ["KR", "kr ", "", None, "unknown", "na", f"only_{split}", "lics"]
        papers.append(
            {
                "id": 3 * index + (2**40 if index % 7 == 0 else 0),
                "grade": grade,
                "split": split,
                "title": (
                    rng.choice(EDGE_CASE_TITLES)
                    if index % 6 == 0
                    else " ".join(words).title()
                ),
                "venue": rng.choice(["kr"] * 6 + rare_venues),
                "year": rng.choice([None, -1, 0, 9999, 2018, 2019, 2020, 2021]),
                "authors": rng.choice([None, "", " ", "A One", "A One, B Two,"]),
                "doi": rng.choice(
                    [None, "", "10.1/shared", f"10.1/{index}", "https://x.example"]
                ),
                "abstract": rng.choice([None, "", "x" * 20, " ".join(words * 3) + " "]),
                "label": (
                    rng.choice([grade] * 20 + [None, 0, 7])
                    if split == "train"
                    else None
                ),
                "fold": (
                    rng.choice([*range(5)] * 6 + [None, 9])
                    if split == "train"
                    else None
                ),
            }
        )
    next(paper for paper in papers if paper["split"] == "public").update(
        label=5, fold=2
    )
    return papers


def _make_score(rng: random.Random, paper: dict) -> float | None:
    score = round(0.6 * paper["grade"] + 1 + rng.gauss(0, 0.5), rng.choice([1, 6]))
    return rng.choice([score] * 40 + [1.5, 2.5, 3.5, 4.5] + INVALID_SCORES)


def _make_vector(rng: random.Random, paper: dict, width: int) -> list[float]:
    valid = [
        paper["grade"] - 2.5 + rng.gauss(0, 1),
        0.0,
        *(rng.gauss(0, 1) for _ in range(width - 2)),
    ]
    edge_cases = [
        [0.0] * width,
        [1.0, 0.0, *valid[2:3] * (width - 2)],
        [1.0] + [0.0] * (width - 1),
    ]
    return rng.choice(
        [valid] * 25 + edge_cases + [[math.nan, *valid[1:]], [-math.inf, *valid[1:]]]
    )


def _simulate_unreliable_delivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with a few dropped and a few duplicated."""
    rows = [row for row in rows for _ in range(rng.choice([1] * 20 + [0, 2, 3]))]
    return rng.sample(rows, len(rows))


def _make_prediction_log(rng: random.Random, papers: list[dict]) -> list[dict]:
    training_runs = [
        ("ft2_alder_venue_title", 0, 5),
        ("ft2_alder_venue_title", 1, 5),
        ("ft2_new", 0, 3),
    ]
    attempts = [
        {"model": model, "replicate": replicate, "fold": fold, "id": paper["id"]}
        | {"venue": paper["venue"], "score": _make_score(rng, paper)}
        | {
            "scored_at": datetime(2026, 3, 1, tzinfo=UTC)
            + timedelta(hours=rng.randint(-1, 48))
        }
        for model, replicate, n_folds in training_runs
        for fold in range(n_folds)
        for paper in papers
        if paper["split"] != "train" or paper["fold"] == fold
        for _ in range(rng.choice([1, 1, 1, 2, 3]))
    ]
    return _simulate_unreliable_delivery(
        rng, [row | {"log_id": index} for index, row in enumerate(attempts)]
    )


def _make_saved_runs(
    rng: random.Random, papers: list[dict], positions: dict
) -> list[dict]:
    final = [
        paper
        | {
            "run": "final",
            "score": _make_score(rng, paper),
            "pos": positions.get(paper["id"]),
        }
        for paper in papers
    ]
    overrides = [{}] * 9 + [
        {"label": None},
        {"venue": "gone"},
        {"title": "Foreword"},
        {"pos": None},
    ]
    draft = [row | {"run": "draft"} | rng.choice(overrides) for row in final[9:]]
    withdrawn = [{"id": -1, "half": "oof"}, {"id": -2, "half": "test"}]
    return final + draft + [row | {"run": "draft"} for row in withdrawn]


def _make_submissions(rng: random.Random, template: list[dict]) -> list[dict]:
    corruptions = [{}] * 5 + [
        {"id": None},
        {"id": -5},
        {"id": template[0]["id"]},
        {"label": 9},
    ]
    submissions = {
        "previous_best": [row | {"label": rng.randint(1, 5)} for row in template],
        "few_labels": [row | {"label": rng.choice([1, 5])} for row in template],
        "cut_short": template[:7],
        "faulty": [row | {"label": 2} | rng.choice(corruptions) for row in template],
        "strangers": [{"pos": 0, "id": -9, "label": 3}],
        "unlabelled": [row | {"label": None} for row in template],
    }
    return [
        row | {"submission": name} for name, rows in submissions.items() for row in rows
    ]


def _make_paper_lines() -> list[dict]:
    train = [
        "id,title,venue,year,authors,doi,Label",
        '3,"Commas, ""quotes""\nand lines",kr,2019.0,"A, B",10.1/x,4',
        "900,First,NA, 2021 ,null,,2",
        "900,Second,kr ,in press, ,N/A,3",
        "900,Rejected,kr,2020,a,b,6",
        '901,"Cut off',
        '902,Stray " quote,kr,2020,a,b,1',
        '903,"Closed" early,kr,2020,a,b,1',
        "904,Too,few",
        "905,Too,many,2020,a,b,1,1",
        "9223372036854775808,Id too large,kr,2020,a,b,1",
        "9223372036854775807,,,99999999999,,,5",
        "tmp-1,Bad id,kr,2020,a,b,1",
        "",
        None,
    ]
    test = [
        '"906","NA","",-7.9,a,',
        "907,With a label,kr,2020,a,b,1",
        "6,Moved,kr,2020,a,b",
    ]
    lines = [("train", line) for line in train] + [("public", line) for line in test]
    return [
        {"line_id": i, "split": split, "line": line}
        for i, (split, line) in enumerate(lines)
    ]


def _make_abstract_cache(papers: list[dict]) -> list[dict]:
    abstracts = {
        paper["id"]: f'On "{WORDS_BY_LABEL[paper["grade"]]}".\n'
        for paper in papers[::2]
    }
    bodies = [
        json.dumps(abstracts, indent=1),
        '{"6": 404, "12": "404", "18": null, "24": {"a": 1, "a": "s"}, "30": ["x"], "9": "short"}',
        '{"15": "first", "15": "last \\u00e9\\\\", "007": "x", "_source": "x", "5000": "stranger"}',
        '{"99999999999999999999": "too large", "36": ""}',
        *(
            '{"15": "cut',
            '{"15": "x"} trailing',
            "{'15': 'x'}",
            "[]",
            '"text"',
            "{}",
            "",
            None,
        ),
    ]
    return [{"shard_id": shard, "body": body} for shard, body in enumerate(bodies)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a full set of small input tables with learnable signal and data quality issues."""
    rng = random.Random(7)
    papers = _make_papers(rng)
    for paper in papers:
        paper["half"] = "oof" if paper["split"] == "train" else "test"
    papers_with_orphans = [
        *papers,
        papers[1] | {"id": -1},
        papers[1] | {"id": -2, "half": "test"},
    ]
    test_ids = [paper["id"] for paper in papers if paper["half"] == "test"]
    positions = {
        id_: 2 * index for index, id_ in enumerate(rng.sample(test_ids, len(test_ids)))
    }
    template = [{"id": id_, "pos": pos, "label": 1} for id_, pos in positions.items()]
    scores = [
        paper
        | {"model": model, "score": 2.3 if "dune" in model else _make_score(rng, paper)}
        for model in MODELS
        for paper in papers_with_orphans
        if (model, paper["half"]) != ("ft_birch_s2", "test")
    ]
    vectors = [
        {"id": paper["id"], "tag": tag, "embedding": _make_vector(rng, paper, width)}
        for tag, width in VECTOR_DIMENSIONS.items()
        for paper in papers_with_orphans
    ]
    tokens = [
        {
            "token": word,
            "encoder": encoder,
            "weights": [rng.gauss(0, 1) for _ in range(width)],
        }
        for encoder, width in (("elm", 8), ("fir", 5))
        for word in sorted({*" ".join(WORDS_BY_LABEL.values()).split(), "kr"})
        if rng.random() < 0.9
    ]
    return {
        "papers": papers,
        "output_template": template,
        "paper_lines": _make_paper_lines(),
        "abstract_cache": _make_abstract_cache(papers),
        "paper_vectors": _simulate_unreliable_delivery(rng, vectors),
        "model_scores": _simulate_unreliable_delivery(rng, scores),
        "fold_scores": _make_prediction_log(rng, papers_with_orphans),
        "saved_runs": _make_saved_runs(rng, papers, positions),
        "submissions": _make_submissions(rng, template),
        "encoder_tokens": tokens,
        "stop_words": [{"word": "of"}, {"word": "the"}],
    }
