"""Rules for detecting front matter (proceedings volumes, prefaces, etc.), always graded 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.conventions import LABELS
from gradeloom.functions.text import SPACE, to_lowercase

# Front-matter title patterns, matched anywhere in the lowercased title.
NUMBERED_EVENT_PATTERN = (
    r"[0-9](st|nd|rd|th)\s+international\s+(conference|workshop|symposium)"
)
OVERRIDE_PATTERNS = (
    NUMBERED_EVENT_PATTERN,
    r"proceedings?\s+of\s+the",
    r"foreword",
    r"preface",
    r"editorial",
    r"table\s+of\s+contents",
)
# Keywords that identify a "proceedings" title as an event volume, and the one exempt series.
EVENT_WORDS = ("workshop", "conference", "symposium", "co-located")
EXEMPT_SERIES = "artificial intelligence in medicine"


def _matches_any(text: Column, *patterns: str) -> Column:
    return text.rlike("|".join(patterns).replace(r"\s", SPACE))


def is_frontmatter(title: Column | str = "title") -> Column:
    """Check the title against the broad front-matter rule used to override final grades."""
    return _matches_any(to_lowercase(title), *OVERRIDE_PATTERNS)


def rule_flag(title: Column | str = "title") -> Column:
    """Return a 0/1 model feature that flags event proceedings volumes."""
    text = to_lowercase(title)
    is_volume = (
        _matches_any(text, NUMBERED_EVENT_PATTERN)
        | (text.contains("proceedings") & _matches_any(text, *EVENT_WORDS))
        | text.contains("co-located with")
    )
    return (is_volume & ~text.contains(EXEMPT_SERIES)).cast("int")


def apply_label_override(label: Column, is_flagged: Column) -> Column:
    """Return the lowest label where ``is_flagged`` is true, otherwise ``label``."""
    return F.when(is_flagged, LABELS[0]).otherwise(label)
