"""Split conversations into bounded-size rows so that no task holds an entire long conversation.

Rows are keyed by ``conv_id`` and ``start``, the number of preceding turns. Chunks have arbitrary
boundaries. Segments are split at the same depths in every conversation, so segments that follow
the same prefix form their own subtrie. Cumulative values are computed with a window over one
narrow row per chunk or segment, then joined back.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradeloom.execution import materialize

SEGMENT_TURNS = 4_096
KEY_BYTES = 16
ROOT_KEY = bytes(KEY_BYTES)

_ROW_KEY_COLUMNS = ["conv_id", "start"]


def _preceding_rows_window() -> WindowSpec:
    return (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _reindex_starts(chunks: DataFrame, turns_column: str) -> DataFrame:
    """Convert ``start`` from an increasing sort key to the number of turns in preceding rows."""
    sizes = chunks.select(*_ROW_KEY_COLUMNS, F.size(turns_column).alias("n"))
    starts = sizes.select(
        *_ROW_KEY_COLUMNS,
        F.zeroifnull(F.sum("n").over(_preceding_rows_window())).alias("before"),
    )
    return (
        chunks.join(starts, _ROW_KEY_COLUMNS)
        .withColumn("start", F.col("before"))
        .drop("before")
    )


def collect_sorted_steps(entry: Column) -> Column:
    """Collect and sort the structs of a bounded-size group, returning their ``step`` fields."""
    return F.sort_array(F.collect_list(entry))["step"]


def build_sorted_chunks(entries: DataFrame, max_turns: int) -> DataFrame:
    """Range-partition and sort ``(conv_id, entry)`` rows into ``(conv_id, start, path)`` chunks.

    The sort key includes the source partition ID, so even identical rows are spread across tasks.
    """
    sorted_entries = entries.withColumn("came_from", F.spark_partition_id()).orderBy(
        "conv_id", "entry", "came_from"
    )
    indexed_steps = materialize(
        sorted_entries.selectExpr(
            "conv_id", "monotonically_increasing_id() AS serial", "entry.step"
        )
    )
    chunks = indexed_steps.groupBy(
        "conv_id", F.expr(f"serial div {max_turns} AS start")
    ).agg(collect_sorted_steps(F.struct("serial", "step")).alias("path"))
    return _reindex_starts(chunks, "path")


def _prepend_prefix_key(segments: DataFrame) -> DataFrame:
    """Prepend a key for all preceding turns to each ``path``, or ``ROOT_KEY`` if there are none.

    The key is the XOR of the preceding segments' digests, each of which includes its depth.
    """
    digest = F.expr("sha2(concat(binary(start || ':'), path), 256)")
    high, low = (
        F.conv(digest.substr(pos, 16), 16, -10).cast("long") for pos in (1, 17)
    )
    digests = segments.select(*_ROW_KEY_COLUMNS, high.alias("high"), low.alias("low"))
    prefix_xors = (
        F.zeroifnull(F.bit_xor(half).over(_preceding_rows_window()))
        for half in ("high", "low")
    )
    prefix_keys = digests.select(
        *_ROW_KEY_COLUMNS,
        F.unhex(F.format_string("%016x%016x", *prefix_xors)).alias("origin"),
    )
    return (
        segments.join(prefix_keys, _ROW_KEY_COLUMNS)
        .withColumn("path", F.concat("origin", "path"))
        .drop("origin")
    )


def split_into_segments(chunks: DataFrame, segment_turns: int) -> DataFrame:
    """Regroup ``(conv_id, start, path, sizes)`` chunks into fixed-length segments.

    Every segment has ``segment_turns`` turns except a conversation's last, which has fewer or none.
    ``path`` holds the concatenated turn keys; each output path starts with its prefix key.
    """
    segment_starts_sql = f"sequence(start - start % {segment_turns}, start + size(sizes), {segment_turns})"
    chunk_slice = F.struct(
        "start",
        F.expr(f"substr(path, skipped * {KEY_BYTES} + 1, n * {KEY_BYTES}) AS path"),
        F.expr("slice(sizes, skipped + 1, n) AS sizes"),
    )
    segments = (
        _reindex_starts(chunks, "sizes")
        .withColumn("leg", F.explode(F.expr(segment_starts_sql)))
        .withColumn("skipped", F.expr("int(greatest(0, leg - start))"))
        .withColumn("n", F.expr(f"int(leg + {segment_turns} - start - skipped)"))
        .groupBy("conv_id", "leg")
        .agg(F.sort_array(F.collect_list(chunk_slice)).alias("pieces"))
        .selectExpr(
            "conv_id",
            "leg AS start",
            "aggregate(pieces.path, X'', (so_far, more) -> concat(so_far, more)) AS path",
            "flatten(pieces.sizes) AS sizes",
        )
    )
    return _prepend_prefix_key(materialize(segments))


def with_subtree_totals(
    segments: DataFrame, subtrie_roots: DataFrame, segment_turns: int
) -> DataFrame:
    """Add ``below``: the child, end, leaf and saved-token counts a segment adds to its last node.

    ``subtrie_roots`` are the root nodes of later segments' subtries, each built without its
    descendant subtries. A subtrie's totals are attributed to its smallest ``conv_id`` and
    propagated through that conversation's earlier segments, so each ancestor counts them exactly
    once. ``below`` is null for a conversation's last segment.
    """
    direct_columns = ("n_children", "n_ends")
    cumulative_columns = ("more_leaves", "saved_tokens")
    subtrie_stats = subtrie_roots.withColumns(
        {"start": F.col("depth") - segment_turns, "more_leaves": F.col("n_leaves") - 1}
    ).select(*_ROW_KEY_COLUMNS, *direct_columns, *cumulative_columns)
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    subtree_counts = F.array(
        *direct_columns,
        *(F.sum(name).over(bottom_up_window) for name in cumulative_columns),
    ).alias("below")
    full_segments = segments.filter(F.size("sizes") == segment_turns).select(
        *_ROW_KEY_COLUMNS
    )
    totals = (
        full_segments.join(subtrie_stats, _ROW_KEY_COLUMNS, "left")
        .fillna(0)
        .select(*_ROW_KEY_COLUMNS, subtree_counts)
    )
    return segments.join(totals, _ROW_KEY_COLUMNS, "left")
