"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each distinct paragraph digest is inserted into one cell in each of three tables. Subtracting the
sketches of two versions cancels their shared paragraphs. The difference is decoded by peeling: a
digest is recovered from a pure cell (one holding a single digest) and removed, which can make more
cells pure. If peeling fails, both sketches are rebuilt at twice the width. Everything is
implemented as column expressions, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.functions.arrays import bind_once
from gradeloom.llm.columns import WORD_PATTERN, pack_row, text_or_empty, unpack_row

NUM_TABLES = 3
_MAX_DOUBLINGS = 24
_MAX_PEELING_ROUNDS = 32
_ENTRIES_TYPE = "array<struct<count: int, digest: long, checksum: long>>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of lines that contain at least one word."""
    paragraphs = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.array_distinct(F.transform(paragraphs, lambda line: F.xxhash64(line)))


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("checksum")
    )


def _empty_cell() -> Column:
    return _make_cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))


def _combine_cells(left: Column, right: Column, sign: int) -> Column:
    return _make_cell(
        left["count"] + sign * right["count"],
        left["digest"].bitwiseXOR(right["digest"]),
        left["checksum"].bitwiseXOR(right["checksum"]),
    )


def _update_cells(cells: Column, entries: Column, sign: int) -> Column:
    """Add or subtract single-digest ``entries`` at their hashed cell in every table.

    Column expressions cannot assign to array elements. Instead, packed (cell index, entry number)
    keys are sorted together with one marker per cell, and each cell aggregates the entries between
    its marker and the next.
    """
    width = (F.size(cells) / NUM_TABLES).cast("int")

    def build_sort_keys(table: int) -> Column:
        def pack_key(entry: Column, index: Column) -> Column:
            bucket = F.pmod(F.xxhash64(width + table, entry["digest"]), width)
            return F.shiftleft(bucket + table * width, 32) + index + 1

        return F.transform(entries, pack_key)

    def apply_entries(entry_numbers: Column) -> Column:
        def merge_entry(cell: Column, index: Column) -> Column:
            return _combine_cells(cell, entries[entry_numbers[index] - 1], sign)

        def aggregate_cells(marker_positions: Column) -> Column:
            def aggregate_cell(cell: Column, index: Column) -> Column:
                first = marker_positions[index] + 1
                last = marker_positions[index + 1] - 1
                updated_cell = F.aggregate(F.sequence(first, last), cell, merge_entry)
                return F.when(first > last, cell).otherwise(updated_cell)

            return F.transform(cells, aggregate_cell)

        indices = F.sequence(F.lit(0), F.size(entry_numbers) - 1)
        return bind_once(
            F.filter(indices, lambda index: entry_numbers[index] == 0), aggregate_cells
        )

    cell_indices = F.sequence(F.lit(0).cast("long"), F.size(cells).cast("long"))
    marker_keys = F.transform(cell_indices, lambda index: F.shiftleft(index, 32))
    sorted_keys = F.sort_array(
        F.concat(marker_keys, *map(build_sort_keys, range(NUM_TABLES)))
    )
    return bind_once(
        F.transform(sorted_keys, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")),
        apply_entries,
    )


def _entries(digests: Column, count: int = 1) -> Column:
    return F.transform(
        digests, lambda digest: _make_cell(F.lit(count), digest, F.xxhash64(digest))
    )


def build_sketch(digests: Column, width: Column) -> Column:
    """Build ``3 * width`` cells ``(count, digest, checksum)`` from an array of distinct digests."""
    return bind_once(
        F.array_repeat(_empty_cell(), NUM_TABLES * width),
        lambda empty_cells: bind_once(
            _entries(digests), lambda entries: _update_cells(empty_cells, entries, 1)
        ),
    )


def subtract(left: Column, right: Column) -> Column:
    """Return the cell-wise difference of two sketches of the same width."""
    return F.zip_with(
        left,
        right,
        lambda left_cell, right_cell: _combine_cells(left_cell, right_cell, -1),
    )


def peel_sketch(cells: Column) -> Column:
    """Decode a difference sketch into its entries, or return null if it is too full to decode.

    ``count`` is 1 for entries only in the left sketch and -1 for entries only in the right.
    """

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checksum"] == F.xxhash64(cell["digest"])
        )

    def deduplicate_entries(pure_cells: Column) -> Column:
        def get_distinct_entries(sign: int) -> Column:
            digests = F.filter(pure_cells, lambda cell: cell["count"] == sign)["digest"]
            return _entries(F.array_distinct(digests), sign)

        return F.concat(get_distinct_entries(1), get_distinct_entries(-1))

    def build_state(remaining: Column, decoded: Column) -> Column:
        pure_entries = bind_once(F.filter(remaining, is_pure), deduplicate_entries)
        return F.struct(
            remaining.alias("rest"),
            pure_entries.alias("exposed"),
            decoded.alias("found"),
        )

    def peel_once(state: Column, _: Column) -> Column:
        remaining = _update_cells(state["rest"], state["exposed"], -1)
        next_state = bind_once(
            remaining,
            lambda remaining: build_state(
                remaining, F.concat(state["found"], state["exposed"])
            ),
        )
        return F.when(F.size(state["exposed"]) == 0, state).otherwise(next_state)

    def finalize(state: Column) -> Column:
        return F.when(
            F.forall(state["rest"], lambda cell: cell == _empty_cell()), state["found"]
        )

    initial_state = bind_once(
        cells, lambda remaining: build_state(remaining, F.array().cast(_ENTRIES_TYPE))
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_PEELING_ROUNDS),
        initial_state,
        peel_once,
        finalize,
    )


def to_fingerprint(cells: Column) -> Column:
    """Serialize cells as hex, with 8 digits for the count and 16 each for digest and checksum."""

    def encode_cell(cell: Column) -> Column:
        field_lengths = {"count": 8, "digest": 16, "checksum": 16}
        return F.concat(
            *(
                F.lpad(F.hex(cell[name]), length, "0")
                for name, length in field_lengths.items()
            )
        )

    return F.array_join(F.transform(cells, encode_cell), "")


def from_fingerprint(fingerprint: Column) -> Column:
    """Parse a serialized fingerprint into cells for ``subtract`` and ``peel_sketch``."""

    def parse_cell(cell_hex: Column) -> Column:
        count, digest, checksum = (
            F.conv(F.substring(cell_hex, start, length), 16, -10).cast("long")
            for start, length in ((1, 8), (9, 16), (25, 16))
        )
        return _make_cell(count.cast("int"), digest, checksum)

    return F.transform(F.regexp_extract_all(fingerprint, F.lit(".{40}"), 0), parse_cell)


def estimate_set_difference(old: Column, new: Column, width: int) -> Column:
    """Return ``(removed, added, likeness, width)`` by sketching two arrays of distinct digests.

    The width doubles until peeling succeeds. Widths with fewer cells than the difference in array
    lengths cannot succeed and are skipped.
    """

    def reconcile(versions: Column) -> Column:
        sizes = F.size(versions[0]), F.size(versions[1])

        def try_decode(state: Column, _: Column) -> Column:
            next_width = F.coalesce(2 * state["width"], F.lit(width))
            sketches = F.transform(
                versions, lambda digests: build_sketch(digests, next_width)
            )
            decoded = F.when(
                NUM_TABLES * next_width >= F.abs(sizes[0] - sizes[1]),
                peel_sketch(
                    bind_once(sketches, lambda pair: subtract(pair[0], pair[1]))
                ),
            )
            next_state = F.struct(next_width.alias("width"), decoded.alias("found"))
            return F.when(state["found"].isNull(), next_state).otherwise(state)

        def finalize(state: Column) -> Column:
            removed = F.filter(state["found"], lambda entry: entry["count"] > 0)[
                "digest"
            ]
            added = F.filter(state["found"], lambda entry: entry["count"] < 0)["digest"]
            union_size = sizes[0] + F.size(added)
            jaccard = F.when(union_size == 0, 1.0).otherwise(
                (sizes[0] - F.size(removed)) / union_size
            )
            return F.struct(
                F.sort_array(removed).alias("removed"),
                F.sort_array(added).alias("added"),
                jaccard.alias("likeness"),
                state["width"].alias("width"),
            )

        initial_state = F.lit(None).cast(f"struct<width: int, found: {_ENTRIES_TYPE}>")
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_DOUBLINGS),
            initial_state,
            try_decode,
            finalize,
        )

    return bind_once(F.array(old, new), reconcile)


def fingerprint(text: Column, width: int = 8) -> Column:
    """Return a non-null text's sketch as a string. Equal paragraph sets give equal fingerprints."""
    return to_fingerprint(build_sketch(paragraph_digests(text), F.lit(width)))


def compare_versions(
    df: DataFrame, old: str = "text", new: str = "new_text", width: int = 8
) -> DataFrame:
    """Compare two text columns using their sketches.

    Adds ``fingerprint`` and ``new_fingerprint``, the ``removed`` and ``added`` paragraph digests,
    the ``width`` at which they were decoded, and ``likeness``, the Jaccard similarity of the two
    paragraph sets. Two texts with no paragraphs have a similarity of 1.
    """
    old_text = text_or_empty(old)
    new_text = text_or_empty(new)
    compared_df = pack_row(
        df,
        fingerprint=fingerprint(old_text, width),
        new_fingerprint=fingerprint(new_text, width),
        change=estimate_set_difference(
            paragraph_digests(old_text), paragraph_digests(new_text), width
        ),
    ).select("*", "change.*")
    output_columns = (
        "fingerprint",
        "new_fingerprint",
        "removed",
        "added",
        "width",
        "likeness",
    )
    return unpack_row(compared_df, *output_columns)
