"""Text normalisation and tokenisation. Null text is treated as empty throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions.arrays import bind_once

# Unicode whitespace, including no-break space; a plain \s matches ASCII only.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
_SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A word is two or more Unicode letters, numbers or underscores.
WORD = r"[\p{L}\p{N}_]{2,}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_lowercase(text: Column | str) -> Column:
    """Convert the text to lowercase."""
    return F.lower(null_to_empty(text))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def normalize(text: Column | str) -> Column:
    """Normalise text to lowercase ASCII letters, digits, plus signs, hyphens and single spaces."""
    expanded_text = F.replace(to_lowercase(text), F.lit("&amp;"), F.lit(" and "))
    return F.trim(
        F.regexp_replace(expanded_text, r"(?:&apos;|&quot;|[^a-z0-9+-])++", " ")
    )


def words(text: Column | str) -> Column:
    """Extract the lowercased words from the text, in order."""
    return F.regexp_extract_all(to_lowercase(text), F.lit(WORD), 0)


def pieces(text: Column) -> Column:
    """Split the text into whitespace-delimited tokens, keeping punctuation."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def _starts(length: Column, width: int) -> Column:
    """Return the one-based start indices of all sliding windows of ``width`` within ``length``."""
    return F.when(
        length >= width, F.sequence(F.lit(1), length - (width - 1))
    ).otherwise(F.array())


def word_ngrams(text: Column | str, shortest: int, longest: int) -> Column:
    """Return all space-joined word n-grams for n from ``shortest`` to ``longest``."""

    def build_ngrams(tokens: Column, width: int) -> Column:
        if width == 1:
            return tokens
        starts = _starts(F.size(tokens), width)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, width), " ")
        )

    widths = range(shortest, longest + 1)
    return bind_once(
        words(text), lambda tokens: F.concat(*(build_ngrams(tokens, n) for n in widths))
    )


def char_ngrams(text: Column | str, shortest: int, longest: int) -> Column:
    """Return all n-grams of ``shortest`` to ``longest`` code points in each space-padded token."""

    def build_ngrams(token: Column, width: int) -> Column:
        starts = _starts(F.length(token), width)
        return F.transform(starts, lambda start: F.substring(token, start, width))

    widths = range(shortest, longest + 1)
    padded = F.transform(
        pieces(to_lowercase(text)), lambda t: F.concat(F.lit(" "), t, F.lit(" "))
    )
    return F.flatten(
        F.transform(padded, lambda t: F.concat(*(build_ngrams(t, n) for n in widths)))
    )
