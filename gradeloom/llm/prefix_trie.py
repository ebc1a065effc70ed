"""Build a distributed prefix trie of conversations using range partitioning.

A conversation is a path of turn digests. Paths are range-partitioned into sorted shards, with
sampled paths (splitters) as boundaries. A node whose members span several shards is a prefix of a
splitter between them, so it is in the skeleton: the small trie of the splitters, broadcast to every
task. One traversal of a shard fully computes all other nodes, and emits partial aggregates for
skeleton nodes that only need to be summed. Splitters include the ``conv_id``, so even a very large
group of duplicates is spread over many shards.

Very long conversations are distributed too. They are split into segments (legs), which are sorted
and traversed as separate paths, and each segment is given the totals of the subtree below its end.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.execution import (
    collect_summary,
    materialize,
    materialize_with_size,
    compute_num_tasks,
    union_all,
)
from gradeloom.llm import legs
from gradeloom.llm.batches import to_utf8_bytes
from gradeloom.llm.columns import pack_row, text_or_empty, unpack_row
from gradeloom.llm.legs import KEY_BYTES, SEGMENT_TURNS
from gradeloom.operators.joins import LookupTable, join_lookup, salted_join
from gradeloom.operators.ranking import build_dictionary_codes

SHARD_TURNS = 2_000_000
MAX_SHARDS = 32_768
MAX_SKELETON_NODES = 1 << 20

_MIN_SHARD_TURNS = 2_000
_SAMPLES_PER_SHARD = 32
_IDS_PER_RUN = 4_096
_BATCH_ROWS = 2_048
_ROOT_PARENT_ID = -1
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "joint int, parent_joint int, conv_id long, depth long, parent_conv_id long, turn_key string, "
    + "".join(f"{name} long, " for name in _SUM_COLUMNS)
    + "members array<long>"
)

# A range partition boundary: a path's concatenated digests, and a conv_id.
Splitter = tuple[bytes, int]


class Trie(NamedTuple):
    """A prefix trie with nodes keyed by ``conv_id`` (the smallest member) and ``depth``.

    ``nodes`` has ``parent_conv_id`` (null for the root), the ``turn_key`` of the node's last turn,
    ``n_convs`` (members), ``n_ends`` (members that end there), ``n_children``, and the subtree
    totals ``n_leaves`` and ``saved_tokens`` (the size of all turns saved by prefix sharing).

    ``endings`` lists the conversations that end at a node as ``members``, in ascending chunks of
    bounded length whose ranges do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame


def turn_key() -> Column:
    """Return a 128-bit digest of ``role`` and ``text``, treating null as the empty string."""
    role = text_or_empty("role")
    serialized = F.concat_ws(":", F.length(role), role, text_or_empty())
    return F.substring(F.sha2(serialized, 256), 1, 2 * KEY_BYTES)


def build_conversation_paths(
    turns: DataFrame, size: Column | None = None, max_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` into ``(conv_id, start, path)``, one step per turn.

    Each step has a ``key`` and a ``size``, which defaults to the text length in code points. Turns
    are ordered by ``turn``, nulls first, with ties broken by role and text; text is shuffled only
    for tied turns. Duplicate rows count as separate turns, rows with a null ``conv_id`` are
    dropped, and other columns are ignored. A conversation longer than ``max_turns`` is split into
    rows of at most that many turns, with ``start`` giving the number of preceding turns.
    """
    size = F.length(text_or_empty()) if size is None else size
    step = F.struct(
        turn_key().alias("key"), F.zeroifnull(size.cast("long")).alias("size")
    )
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.struct("turn").alias("place"),
        F.struct(text_or_empty("role"), text_or_empty()).alias("wording"),
        step.alias("step"),
    )
    ties = steps.groupBy("conv_id", "place").count().where("count > 1")
    entry = F.struct("place", F.expr("if(count > 1, wording, NULL)"), "step").alias(
        "entry"
    )
    entries = join_lookup(steps, ties, ["conv_id", "place"]).select("conv_id", entry)
    long_convs = LookupTable(
        steps.groupBy("conv_id").count().where(F.col("count") > max_turns), ["conv_id"]
    )
    short_convs = long_convs.attach(entries).where("count IS NULL").groupBy("conv_id")
    short_paths = short_convs.agg(
        F.expr("0L AS start"), legs.collect_sorted_steps(F.col("entry")).alias("path")
    )
    return short_paths.unionByName(
        legs.build_sorted_chunks(long_convs.attach(entries, "inner"), max_turns)
    )


def _keys(path: bytes) -> list[bytes]:
    """Split a path into its node keys, starting with the root."""
    return [path[start : start + KEY_BYTES] for start in range(0, len(path), KEY_BYTES)]


class Skeleton(NamedTuple):
    """The trie of the sorted ``splitters``, with node ids numbered from 0.

    ``joints`` maps ``(parent id, key)`` to a node id, and ``inner`` holds the internal node ids.
    ``owners`` gives one member ``conv_id`` per node. Anything that must be counted exactly once
    for a node is counted by the shard containing that conversation.
    """

    splitters: list[Splitter]
    joints: dict[tuple[int, bytes], int]
    inner: set[int]
    owners: list[int]


def build_skeleton(splitters: Iterable[Splitter]) -> Skeleton:
    """Build the skeleton trie from splitters, each a conversation's path or a prefix of it."""
    splitters = sorted(splitters)
    node_ids = {}
    owners = []
    for path, conv_id in splitters:
        node_id = _ROOT_PARENT_ID
        for key in _keys(path):
            node_id = node_ids.setdefault((node_id, key), len(owners))
            if node_id == len(owners):
                owners.append(conv_id)
    return Skeleton(splitters, node_ids, {parent for parent, _ in node_ids}, owners)


@dataclass
class _Node:
    """A node on the traversal stack, with aggregates over its members in this shard."""

    key: bytes
    size: int
    depth: int
    joint: int | None
    is_owned: bool
    conv_id: float = math.inf
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    finished_children: list[dict] = field(default_factory=list)


def _pop_node(stack: list[_Node], skeleton: Skeleton) -> Iterator[dict]:
    """Pop the deepest node, roll its aggregates up to its parent, and yield completed rows."""
    node = stack.pop()
    node.saved_tokens += (node.n_convs - node.is_owned) * node.size
    # No splitter lies below a skeleton leaf, so all of its children are in one shard. The owning
    # shard counts it as a leaf, and the shard with its children subtracts that count.
    if node.joint not in skeleton.inner:
        node.n_leaves += node.is_owned - bool(node.n_children)
    id_fields = {"joint": node.joint, "conv_id": node.conv_id, "depth": node.depth}
    for start in range(0, len(node.ends), _IDS_PER_RUN):
        yield id_fields | {"members": node.ends[start : start + _IDS_PER_RUN]}
    for child in node.finished_children:
        yield child | {"parent_conv_id": node.conv_id}
    sums = node.n_convs, node.n_ends, node.n_children, node.n_leaves, node.saved_tokens
    row = id_fields | dict(
        zip(_SUM_COLUMNS, sums), turn_key=node.key.hex() if stack else None
    )
    if not stack:
        yield row
        return
    parent = stack[-1]
    parent.n_children += node.is_owned
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
    if parent.joint is None:
        parent.finished_children.append(row)
    else:
        yield row | {"parent_joint": parent.joint}


def _record_path_end(
    node: _Node, conv_id: int, subtree_totals: list[int] | None
) -> None:
    """Record that a conversation ends at a node, or add the totals from its later segments."""
    if subtree_totals is None:
        node.ends.append(conv_id)
        node.n_ends += 1
        return
    n_children, n_ends, extra_leaves, saved_tokens = subtree_totals
    node.n_children += n_children
    node.n_ends += n_ends
    # extra_leaves already discounts this node as a leaf, so offset the subtraction in _pop_node.
    node.n_leaves += extra_leaves + bool(n_children)
    node.saved_tokens += saved_tokens


def traverse_shard(
    conversations: Iterable[tuple], skeleton: Skeleton
) -> Iterator[dict]:
    """Traverse one shard and yield rows matching ``_PARTIAL_NODE_SCHEMA``.

    ``conversations`` must be sorted ``(path, conv_id, start, sizes, below)`` tuples.
    """
    stack: list[_Node] = []
    for path, conv_id, start, sizes, subtree_totals in conversations:
        keys, prefix_len = _keys(path), 0
        while (
            prefix_len < min(len(keys), len(stack))
            and stack[prefix_len].key == keys[prefix_len]
        ):
            prefix_len += 1
        while len(stack) > prefix_len:
            yield from _pop_node(stack, skeleton)
        for key, size in islice(zip(keys, [0, *sizes]), prefix_len, None):
            node_id = skeleton.joints.get(
                (stack[-1].joint if stack else _ROOT_PARENT_ID, key)
            )
            stack.append(
                _Node(key, size, start + len(stack), node_id, is_owned=node_id is None)
            )
        for node in stack:
            node.n_convs += 1
            node.conv_id = min(node.conv_id, conv_id)
            node.is_owned = node.is_owned or skeleton.owners[node.joint] == conv_id
        _record_path_end(stack[-1], conv_id, subtree_totals)
    while stack:
        yield from _pop_node(stack, skeleton)


def _sample_splitters(
    paths: DataFrame, turns: int, n_shards: int, max_nodes: int
) -> list[Splitter]:
    """Sample fewer than ``n_shards`` splitters that divide the turns roughly evenly.

    Their paths are truncated to ``max_nodes`` turns in total. The choice of splitters does not
    affect the resulting trie.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64("conv_id"), 1) / float(1 << 63)
    sample_rate = (F.size("sizes") + 1) * (
        _SAMPLES_PER_SHARD * n_shards / max(1, turns)
    )
    prefix = F.substring("path", 1, (1 + max_nodes // n_shards) * KEY_BYTES).alias(
        "path"
    )
    sample_df = paths.where(uniform_hash < sample_rate).select(
        F.struct(prefix, "conv_id").alias("splitter")
    )
    rank = F.col("place") + 1
    splitters = build_dictionary_codes(sample_df, "splitter", "place").where(
        (rank % _SAMPLES_PER_SHARD == 0) & (rank < _SAMPLES_PER_SHARD * n_shards)
    )
    return [
        (bytes(path), i)
        for path, i in collect_summary(splitters.select("splitter.*"), n_shards)
    ]


def _build_partial_nodes(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Range-partition the paths into shards and traverse each in sorted order."""
    skeleton_broadcast = paths.sparkSession.sparkContext.broadcast(tuple(skeleton))
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_NODE_SCHEMA))

    @F.arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        splitters = Skeleton(*skeleton_broadcast.value).splitters
        sort_keys = zip(to_utf8_bytes(path), conv_id.to_pylist())
        return pa.array(
            [bisect_left(splitters, sort_key) for sort_key in sort_keys], pa.int32()
        )

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        rows = traverse_shard(conversations, Skeleton(*skeleton_broadcast.value))
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return (
        paths.withColumn("shard", assign_shard("path", "conv_id"))
        .repartitionById(len(skeleton.splitters) + 1, "shard")
        .sortWithinPartitions("path", "conv_id")
        .select("path", "conv_id", "start", "sizes", "below")
        .mapInArrow(process_shard, _PARTIAL_NODE_SCHEMA)
    )


def _build_forest(
    paths: DataFrame, turns: int, shard_turns: int, max_skeleton_nodes: int
) -> Trie:
    """Build one trie per root key from materialized paths.

    ``turns`` is the approximate total turn count. Root nodes have a null ``turn_key``.
    """
    min_turns = min(_MIN_SHARD_TURNS, shard_turns)
    n_shards = min(
        MAX_SHARDS, compute_num_tasks(paths.sparkSession, turns, min_turns, shard_turns)
    )
    skeleton = build_skeleton(
        _sample_splitters(paths, turns, n_shards, max_skeleton_nodes)
    )
    partial_nodes = materialize(_build_partial_nodes(paths, skeleton))

    aggregates = partial_nodes.where("members IS NULL").drop("members")
    skeleton_nodes = materialize(
        aggregates.where("joint IS NOT NULL")
        .groupBy("joint", "parent_joint", "depth", "parent_conv_id", "turn_key")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    min_conv_ids = LookupTable(
        skeleton_nodes.selectExpr("joint", "conv_id AS smallest"), ["joint"]
    )
    nodes = aggregates.where("joint IS NULL").unionByName(skeleton_nodes)
    return Trie(
        min_conv_ids.attach(
            nodes.withColumn("joint", F.col("parent_joint"))
        ).selectExpr(
            "conv_id",
            "depth",
            "nvl(smallest, parent_conv_id) parent_conv_id",
            *_SUM_COLUMNS,
            "turn_key",
        ),
        min_conv_ids.attach(partial_nodes.where("members IS NOT NULL")).selectExpr(
            "nvl(smallest, conv_id) AS conv_id", "depth", "members"
        ),
    )


def build_trie(
    paths: DataFrame,
    shard_turns: int = SHARD_TURNS,
    max_skeleton_nodes: int = MAX_SKELETON_NODES,
    leg_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build the prefix trie from the output of ``build_conversation_paths``.

    Only the relative order of a conversation's ``start`` values matters. A conversation with an
    empty or null path belongs only to the root, and ends there. Rows with a null ``conv_id`` are
    dropped. With no conversations there are no nodes, not even a root. The other arguments tune
    execution and do not affect the result.
    """
    flat_paths = paths.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "start",
        "unhex(concat_ws('', path.key)) path",
        "nvl(path.size, array()) sizes",
    )
    build_forest = partial(
        _build_forest, shard_turns=shard_turns, max_skeleton_nodes=max_skeleton_nodes
    )
    weight = F.size("sizes") + 1
    null_totals = {"below": F.lit(None).cast("array<long>")}
    rooted_columns = {"path": F.concat(F.lit(legs.ROOT_KEY), "path")} | null_totals
    flat_paths, turns = materialize_with_size(flat_paths, weight)
    long_ids = flat_paths.where(f"start != 0 OR size(sizes) >= {leg_turns}").select(
        "conv_id"
    )
    if long_ids.isEmpty():
        return build_forest(flat_paths.withColumns(rooted_columns), turns)

    flagged_paths = join_lookup(
        flat_paths, long_ids.distinct().withColumn("is_long", F.lit(True)), ["conv_id"]
    )
    short_paths = (
        flagged_paths.where("is_long IS NULL")
        .drop("is_long")
        .withColumns(rooted_columns)
    )
    segments = legs.split_into_segments(flagged_paths.where("is_long"), leg_turns)
    segments, long_turns = materialize_with_size(segments, weight)
    subtries = build_forest(
        segments.where("start > 0").withColumns(null_totals), long_turns
    )
    enriched_segments = legs.with_subtree_totals(
        segments, subtries.nodes.where("turn_key IS NULL"), leg_turns
    )
    nodes, endings = build_forest(
        materialize(union_all([short_paths, enriched_segments])), turns
    )
    return Trie(nodes.where("depth = 0 OR turn_key IS NOT NULL"), endings)


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, which are null for the root."""
    content_columns = text_or_empty("role").alias("role"), text_or_empty().alias("text")
    unique_turns = turns.select(
        turn_key().alias("key"), *content_columns
    ).dropDuplicates(["key"])
    joined_df = salted_join(
        pack_row(nodes, key=F.col("turn_key")), unique_turns, ["key"]
    )
    return unpack_row(joined_df, "role", "text")
