"""Idempotent table sinks that apply each micro-batch exactly once."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.execution import create_local_df
from gradeloom.reporting import JobRun
from gradeloom.sources.versions import Upsert, VersionedTable, deduplicate_by_key

LAYERS_PER_MERGE = 4

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class AppendOnlyTable:
    """An append-only sink. Files are never rewritten, and replaying a batch is a no-op."""

    def __init__(self, table: VersionedTable, schema: str):
        self._table = table
        self._empty = create_local_df(table.spark, [], schema)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch's rows unless the batch is already committed."""
        latest = self._table.latest()
        if latest is None or latest.details["batch"] < batch:
            self._table.write(
                rows.select(*self._empty.columns), appends=True, batch=batch
            )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._table.read() if self._table.latest() else self._empty


class UpsertTable:
    """A merge-on-read sink that maintains one row per key through upserts.

    Each batch writes only its own rows as a new layer. For each key, readers take the row with the
    highest ``order`` value, by default the one from the latest batch. Compaction merges only layers
    that span the same number of batches, so write amplification is logarithmic. Layers record
    their batch ID, so replaying a batch leaves the table unchanged.
    """

    def __init__(
        self,
        table: VersionedTable,
        schema: str,
        keys: Sequence[str],
        order: str = "_batch",
    ):
        self._table = table
        self._upsert = Upsert(keys=list(keys), order=order)
        self._empty = create_local_df(table.spark, [], schema)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        latest = self._table.latest()
        if latest and latest.details["batch"] >= batch:
            # An already committed batch must still be evaluated, or streaming state is not saved.
            rows.write.format("noop").mode("append").save()
            return
        rows = rows.select(*self._empty.columns, F.expr(f"{batch}L AS _batch"))
        layers = latest.layers if latest else []
        n_to_merge = 0
        level = 0
        levels = [layer["details"]["level"] for layer in layers]
        max_per_level = LAYERS_PER_MERGE - 1
        while (
            levels[n_to_merge : n_to_merge + max_per_level] == [level] * max_per_level
        ):
            n_to_merge = n_to_merge + max_per_level
            level = level + 1
        if n_to_merge:
            existing_df = self._table.read_layers(latest, layers[:n_to_merge])
            rows = deduplicate_by_key(rows.unionByName(existing_df), self._upsert)
        self._table.write(
            rows, (), layers[n_to_merge:], self._upsert, batch=batch, level=level
        )

    def read(self, before_batch: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the last one committed before ``before_batch``."""
        earlier_versions = (
            v for v in self._table.history() if v.details["batch"] < before_batch
        )
        if (version := next(earlier_versions, None)) is None:
            return self._empty
        return self._table.read(version).select(*self._empty.columns)


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Set a session config for the duration of the block, unless it is already set."""
    with ExitStack() as stack:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            stack.callback(spark.conf.unset, name)
        yield


def process_available_batches(
    run: JobRun,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run ``process_batch(df, batch_id)`` on all available data, checkpointing under ``run``.

    State is stored off-heap in RocksDB unless the session configures its own state store provider.
    The run report records input rows, updated state keys and total state keys for recent batches.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", run.path(f"progress/{run.job}"))
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts.
    with _temporary_default_conf(run.spark, _STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    batch_metrics = [
        {
            "batch": progress.batchId,
            "rows": progress.numInputRows,
            "keys_touched": sum(
                state.numRowsUpdated for state in progress.stateOperators
            ),
            "keys_held": sum(state.numRowsTotal for state in progress.stateOperators),
        }
        for progress in query.recentProgress
    ]
    run.report(batches=batch_metrics)
