"""URL filters: host and path rules, and a block list prefiltered by a blocked Bloom filter.

All bits for a URL lie in one small filter block (Putze, Sanders and Singler, 2007), so a single
block lookup can rule a page out. The filter is about twenty times smaller than the list, and only
possible hits are joined with the full list, which eliminates false positives. Everything is
implemented with DataFrame operations.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.operators.joins import LookupTable

# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETERS = r"utm_[a-z]+|gclid|fbclid|msclkid|ref"

_BLOCK_WORDS = 8
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(url, _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda parameter: ~parameter.rlike(f"^(({TRACKING_PARAMETERS})=|$)"),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(F.nullif(host, F.lit("")), F.concat_ws("?", path, query))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``(rule, verdict)`` for the longest rule that matches ``host`` and ``path``."""
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule[1])
        )
        return host_matches & F.col("path").startswith(rule[2])

    def to_struct(rule: Column) -> Column:
        return F.struct(
            F.concat(rule[1], rule[2]).alias("rule"), rule[0].alias("verdict")
        )

    rules_array = F.lit([list(rule) for rule in sorted_rules]).cast(
        "array<array<string>>"
    )
    return F.get(F.transform(F.filter(rules_array, matches_url), to_struct), 0)


class BlockList:
    """A table's canonicalized ``url`` values and a Bloom filter sized by ``bits_per_url``.

    Each is broadcast only if its measured size is small, and is otherwise joined with hot keys
    split to handle skew. Null URLs, duplicates and URLs without a host are ignored.
    """

    def __init__(self, listed: DataFrame, bits_per_url: float = 16):
        urls = listed.select(
            canonicalize_url(text_or_empty("url")).alias("canonical")
        ).distinct()
        self._urls = LookupTable(
            urls.dropna().withColumn("listed", F.lit(True)), ["canonical"]
        )
        num_bits = self._urls.table.count() * bits_per_url
        self._n_blocks = max(1, math.ceil(num_bits / (64 * _BLOCK_WORDS)))
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in self._bits().items())
        self._blocks = LookupTable(
            self._urls.table.groupBy(self._block()).agg(*word_aggs), ["block"]
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("canonical"), F.lit(self._n_blocks)).alias("block")

    @staticmethod
    def _bits() -> dict[str, Column]:
        """Return a URL's single-bit mask for each 64-bit word of its block."""
        return {
            f"word{n}": F.expr(
                f"shiftleft(1L, int((xxhash64(1, canonical) >> {6 * n}) & 63))"
            )
            for n in range(_BLOCK_WORDS)
        }

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``possible_hit`` (Bloom filter) and ``listed`` (exact) for each ``canonical`` URL."""
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        )
        probed = self._blocks.attach(df.select("*", self._block())).select(
            *df.columns,
            F.coalesce(reduce(and_, bit_checks), F.lit(False)).alias("possible_hit"),
        )
        bloom_hits = self._urls.attach(probed.filter("possible_hit")).fillna(
            {"listed": False}
        )
        bloom_misses = probed.filter("NOT possible_hit").withColumn(
            "listed", F.lit(False)
        )
        return bloom_hits.unionByName(bloom_misses)


def evaluate_urls(
    pages: DataFrame, rules: Sequence[UrlRule], block_list: BlockList
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``possible_hit`` and ``listed`` per ``url``.

    The longest matching rule determines the verdict, and block rules win ties. If no rule matches,
    ``rule`` is null and the page is blocked if and only if it is on the block list. A null URL or
    one without ``://`` has an empty host and path, and is allowed.
    """
    url = text_or_empty("url")
    parsed = pack_row(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        canonical=canonicalize_url(url),
    )
    evaluated = block_list.mark(parsed).withColumn(
        "winner", _longest_matching_rule(rules)
    )
    verdict = F.expr("coalesce(winner.verdict, if(listed, 'block', 'allow'))")
    evaluated = evaluated.withColumns(
        {"rule": F.col("winner.rule"), "verdict": verdict}
    )
    return unpack_row(
        evaluated, "host", "path", "rule", "verdict", "possible_hit", "listed"
    )
