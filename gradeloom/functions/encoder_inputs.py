"""Column expressions that build encoder input text. None of them returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions.metadata import NO_VENUE, venue_or_default, year_or_default
from gradeloom.functions.text import null_to_empty, strip

# Abstracts of up to this many code points are treated as stubs, such as "not available".
STUB_ABSTRACT_LENGTH = 20


def _append_non_stub_abstract(
    text: Column, separator: str, abstract_col: str
) -> Column:
    is_non_stub = F.length(abstract_col) > STUB_ABSTRACT_LENGTH
    return F.concat_ws(separator, text, F.when(is_non_stub, F.col(abstract_col)))


def title() -> Column:
    """Return the title, or an empty string if it is null."""
    return null_to_empty("title")


def title_abstract() -> Column:
    """Return ``Title. Abstract`` with surrounding whitespace stripped."""
    return strip(F.concat_ws(". ", title(), null_to_empty("abstract")))


def title_with_non_stub_abstract(abstract_col: str = "abstract") -> Column:
    """Return ``Title. Abstract``, or only the title if the abstract is a stub."""
    return _append_non_stub_abstract(title(), ". ", abstract_col)


def venue_title() -> Column:
    """Return ``venue: V. Title``."""
    return F.concat(F.lit("venue: "), null_to_empty("venue"), F.lit(". "), title())


def venue_title_abstract() -> Column:
    """Return ``venue: V. Title. Abstract`` with surrounding whitespace stripped."""
    return strip(F.concat_ws(". ", venue_title(), null_to_empty("abstract")))


def venue_year_text(abstract_col: str = "abstract") -> Column:
    """Return ``venue: V | year: Y | Title.``, followed by the abstract unless it is a stub."""
    fields = venue_or_default(NO_VENUE), year_or_default(), title()
    prefix = F.format_string("venue: %s | year: %d | %s.", *fields)
    return _append_non_stub_abstract(prefix, " ", abstract_col)
