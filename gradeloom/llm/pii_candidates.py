"""PII span extraction: strict patterns, high-recall candidate patterns and candidate features.

Quantifiers are possessive or bounded, so that matching takes linear time and constant stack space.
"""

from collections import defaultdict
from collections.abc import Iterable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.functions.arrays import bind_once
from gradeloom.llm.columns import prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Well-formed values. An email starts where a run of address characters or the previous match
# begins or ends, respectively.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_LOOSE_EMAIL = (
    r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
    r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z][\w-]{0,62}+){1,8}+"
)
_IPV6 = r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+(?:\.[\w-]{16,}+){0,2}+={0,2}+"
)
_ASSIGNED_VALUE = r"""(?<!\w)(?<=[=:] ?["']?)[\w!#$%&*+@^~-]{8,}+"""

# High-recall patterns for each PII kind. Matches from different patterns may overlap.
CANDIDATE_PATTERNS = (
    ("email", _LOOSE_EMAIL),
    ("ip", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    ("ip", _IPV6),
    ("card", r"(?<!\d)\d{13,19}(?!\d)"),
    ("card", r"(?<!\d)\d{4}(?:[ .-]\d{4,6}){2,3}(?!\d)"),
    (
        "phone",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    ("phone", r"(?<!\d)\+?\d{2,5}(?:[ ./-]?\d{2,8}){2,4}(?!\d)"),
    ("ssn", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?\b"),
    ("secret", _LONG_TOKEN),
    ("secret", _ASSIGNED_VALUE),
)

# A prefilter per pattern that all its matches pass. Most require a digit; loose emails, nothing.
GUARDS = {
    pattern: "[0-9]" for _, pattern in (*STRICT_PATTERNS.items(), *CANDIDATE_PATTERNS)
}
GUARDS |= {
    STRICT_PATTERNS["email"]: "@",
    _IPV6: ":",
    _ASSIGNED_VALUE: "[=:]",
    _LOOSE_EMAIL: "",
}

# Regex features over a span's value and its surrounding context, case-insensitive by default.
_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_VALID_IPV4 = rf"^{_OCTET}(?:\[?\.\]?{_OCTET}){{3}}$"
_NON_PII_NUMBER_KEYWORDS = (
    "order|invoice|serial|tracking|ticket|ref|sku|model|part|patent|isbn|doi|version|build"
    "|section|pages?|pp|timestamp"
)
# Access token prefixes of well-known services.
_ISSUER_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k[_-]|eyJ"
)
_ASSIGNMENT_SUFFIX = r"(?: is)?\W{1,5}\z"
_FEATURE_PATTERNS = (
    ("value", _VALID_IPV4),
    ("value", r"^\+"),
    ("value", r"^0"),
    ("value", r"[\[(]"),
    ("value", r"::|(?::.*){7}"),
    ("value", r"@|\bdot\b"),
    ("value", r"^(?:\d{4}[./-]\d\d[./-]\d\d|\d\d[./-]\d\d[./-]\d{4}|\d{4}-\d{4})$"),
    ("value", r"^(?:\+1\D?)?\(?[2-9]\d\d\D{0,2}[2-9]\d\d\D?\d{4}$"),
    ("value", rf"(?-i)^(?:{_ISSUER_PREFIXES})"),
    (
        "before",
        rf"(?:key|token|secret|bearer|credentials?|passw(?:or)?d|pwd){_ASSIGNMENT_SUFFIX}",
    ),
    ("before", r"\b(?:call|dial|ring|(?:tele)?phone|tel|fax|mobile|cell)\b"),
    (
        "before",
        r"\b(?:card|visa|amex|mastercard|iban|account|host|ip|e?mail|contact|write)\b",
    ),
    ("before", r"\b(?:ssn|social security)\b"),
    ("before", rf"\b(?:{_NON_PII_NUMBER_KEYWORDS})\b"),
    ("before", r"(?:[\w+]|\d[.:/-]|\) )\z"),
    ("after", r"^(?:\w|[.:/-]\d)"),
    ("after", r"^ ?(?:bytes|ms|km|kg|usd|eur|units|views)\b"),
)
_CONTEXT_CHARS = 28


def _find_matches(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    """Return ``(start, rank, end, value, before, after)`` for each pattern's leftmost matches.

    A pattern is skipped only when the text lacks a character that all of its matches require.
    """

    def search(kind: str, pattern: str) -> Column:
        return F.struct(
            F.lit(PII_KINDS.index(kind)).alias("rank"),
            F.lit(pattern).alias("pattern"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
        )

    def locate_matches(result: Column, gaps: Column) -> Column:
        values = result["values"]

        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                result["rank"].alias("rank"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, add), build_span)

    def to_spans(result: Column) -> Column:
        return bind_once(
            F.split(text, result["pattern"]), lambda gaps: locate_matches(result, gaps)
        )

    by_guard = defaultdict(list)
    for kind, pattern in patterns:
        by_guard[GUARDS[pattern]].append(search(kind, pattern))
    searches = (
        F.when(text.rlike(guard), F.array(*group)) for guard, group in by_guard.items()
    )
    results = F.flatten(F.array_compact(F.array(*searches)))
    non_empty_results = F.filter(results, lambda result: F.size(result["values"]) > 0)
    return F.flatten(F.transform(non_empty_results, to_spans))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _is_card_number(value: Column) -> Column:
    """Check whether a value has 14 to 19 digits and passes the Luhn check."""

    def validate_digits(digits: Column) -> Column:
        def luhn_term(pos: Column) -> Column:
            digit = F.substring(digits, -pos, 1)
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

        positions = F.sequence(F.lit(1), F.length(digits))
        checksum = F.aggregate(
            positions, F.lit(0), lambda acc, pos: acc + luhn_term(pos)
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), validate_digits)


def strict_spans(text: Column) -> Column:
    """Return ``(start, rank, end)`` for each valid match of ``STRICT_PATTERNS``.

    ``rank`` is an index into ``PII_KINDS``.
    """

    def is_valid(match: Column) -> Column:
        rank, value = match["rank"], match["value"]
        return (
            F.when(rank == PII_KINDS.index("ip"), value.rlike(_VALID_IPV4))
            .when(rank == PII_KINDS.index("card"), _is_card_number(value))
            .when(
                rank == PII_KINDS.index("phone"),
                F.length(_extract_digits(value)).between(10, 15),
            )
            .otherwise(True)
        )

    valid_matches = F.filter(_find_matches(text, STRICT_PATTERNS.items()), is_valid)
    return F.transform(
        valid_matches, lambda span: span.dropFields("value", "before", "after")
    )


def candidate_spans(text: Column) -> Column:
    """Return ``(start, rank, end, features)`` for each match of ``CANDIDATE_PATTERNS``."""

    def with_features(span: Column) -> Column:
        value = span["value"]
        features = [
            span["rank"],
            F.length(value),
            F.length(_extract_digits(value)),
            F.regexp_count(value, F.lit(r"\w+")),
            F.regexp_count(value, F.lit(r"\.")),
            F.regexp_count(value, F.lit(r"[a-z][A-Z]|[A-Za-z]\d|\d[A-Za-z]")),
            _is_card_number(value),
            *(
                span[field].rlike(f"(?i){pattern}")
                for field, pattern in _FEATURE_PATTERNS
            ),
        ]
        vector = F.array(*(feature.cast("double") for feature in features))
        return span.withField("features", vector).dropFields("value", "before", "after")

    return F.transform(_find_matches(text, CANDIDATE_PATTERNS), with_features)
