"""Small test corpora covering edge-case rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import create_local_df

SCHEMA = "doc_id long, text string, source string"
SYLLABLES = (
    "an ar be ch de en er ge in ka la mi no on pa ra st ta th un ve zu é ñ ü".split()
)
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "row size offset group count fingerprint spans ids variant rule _bucket _salt".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def edge_case_rows() -> list[tuple]:
    """Return edge-case rows matching ``SCHEMA``.

    Covers nulls, blanks, special characters, long texts, duplicate texts and duplicate IDs.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two  Words",
        "no\u00a0break\u2028line\x85and\x1cother\u3000spaces \u00a0 x",
        "\ufeff😀 漢字 e\u0301 İSTANBUL ẞ \x00 ▁ <s> <|endoftext|> it's  ",
        "same line\n\nsame line\r\nsame line\n \n \n#$%",
        "x" * 60_000,
        "echo " * 3_000,
        generate_text(1, 30_000),
        generate_text(2, 200),
        generate_text(2, 200),
        generate_text(2, 200).upper(),
        generate_text(3, 50)
        + "\n"
        + generate_text(2, 200)[300:700]
        + " "
        + generate_text(4, 50),
        "echo " * 40,
    ]
    sources = ["web", "books", None, "", "Web"]
    rows = [(7 * i - 20, text, sources[i % 5]) for i, text in enumerate(texts)]
    duplicate_id_rows = [(500, generate_text(5, 90), "web")] * 2 + [
        (500, generate_text(6, 70), "books")
    ]
    null_id_rows = [(None, generate_text(7, 60), "web"), (None, None, None)]
    return [*rows, *duplicate_id_rows, *null_id_rows, (1 << 62, "z", "web")]


def table(spark: SparkSession, rows: list[tuple], schema: str = SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame, adding a map column and ``CONFLICTING_COLUMNS``."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS} | {
        "tags": F.expr("map('kept', true)")
    }
    return (
        create_local_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with ``sort_rows``."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
