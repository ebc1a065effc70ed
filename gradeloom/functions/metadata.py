"""Defaults for missing metadata, and numeric features derived from metadata."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions.text import to_lowercase, null_to_empty, pieces

# Defaults for a missing venue (in stored tables and model inputs, respectively) and a missing year.
UNKNOWN_VENUE = "unknown"
NO_VENUE = "na"
DEFAULT_YEAR = 2020
BASE_YEAR = 2016

# Title substrings that suggest a paper's research area.
KEYWORDS = (
    "answer set",
    "asp",
    "logic program",
    "neural",
    "deep",
    "explain",
    "probabilist",
    "reasoning",
    "constraint",
    "ontolog",
    "argument",
    "planning",
)


def venue_or_default(default: str) -> Column:
    """Return the venue, or ``default`` if it is null."""
    return F.coalesce("venue", F.lit(default))


def year_or_default() -> Column:
    """Return the year, or ``DEFAULT_YEAR`` if it is null."""
    return F.coalesce("year", F.lit(DEFAULT_YEAR))


def venue_year() -> Column:
    """Return the feature cross of venue and two-year bin, such as ``kr_1010``."""
    return F.concat_ws(
        "_",
        venue_or_default(UNKNOWN_VENUE),
        F.floor(year_or_default() / 2).cast("string"),
    )


def numeric_metadata() -> dict[str, Column]:
    """Return author count, title length, DOI presence and year offset, keyed by feature name."""
    title = null_to_empty("title")
    authors = null_to_empty("authors")
    return {
        "n_authors": F.when(authors == "", 0).otherwise(F.size(F.split(authors, ","))),
        "title_chars": F.length(title),
        "title_words": F.size(pieces(title)),
        "has_doi": null_to_empty("doi").startswith("10.").cast("int"),
        "year_offset": year_or_default().cast("bigint") - BASE_YEAR,
    }


def keyword_flags(keywords: Sequence[str] = KEYWORDS) -> dict[str, Column]:
    """Return a 0/1 flag per keyword. Matches title substrings, so "Aspects" sets ``kw_asp``."""
    title = to_lowercase("title")
    return {
        f"kw_{word.replace(' ', '_')}": title.contains(word).cast("int")
        for word in keywords
    }
