"""Staleness detection for cached stages.

A stage's marker records a fingerprint of its inputs: a content digest of each table, plus the
settings. Paths, dates, row order and partitioning are ignored. The marker is written after the
data, so an interrupted stage has no marker and is never reused.
"""

import json
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeloom.execution import run_in_parallel


class StaleStageError(ValueError):
    """Raised in strict mode when a cached stage was computed from different inputs."""


def digest_of(*columns: str) -> Column:
    """Return an aggregate checksum that is sensitive to changed values and duplicate rows.

    Row hashes are summed, so row order does not matter. Spark's hash skips nulls, so each
    column's null flag is hashed too.
    """
    row_hash = F.xxhash64(*(F.isnull(name) for name in columns), *columns)
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28, 0)")))


def content_digest(rows: DataFrame) -> str:
    """Compute the digest of a whole DataFrame in one pass, with each task emitting a single row."""
    return rows.agg(digest_of(*sorted(rows.columns))).first()[0]


def fingerprint_inputs(**inputs: Any) -> dict[str, Any]:
    """Fingerprint a stage's inputs, converting DataFrames to digests and settings to JSON."""
    dfs = {
        name: value for name, value in inputs.items() if isinstance(value, DataFrame)
    }
    if dfs:
        spark = next(iter(dfs.values())).sparkSession
        digests = run_in_parallel(
            spark, (partial(content_digest, rows) for rows in dfs.values())
        )
        inputs |= dict(zip(dfs, digests))
    return json.loads(json.dumps(inputs, default=repr))


class StageCache:
    """Decides which cached stages to reuse. Stale ones are recomputed, or raise if ``strict``.

    ``outcomes`` records whether each stage was computed or reused, and which inputs changed.
    """

    def __init__(self, strict: bool = False):
        self._strict = strict
        self.outcomes: dict[str, str] = {}

    def reuses(
        self, stage: str, marker_details: Mapping | None, inputs: Mapping
    ) -> bool:
        """Return whether the inputs in ``marker_details`` match ``inputs``; record the outcome."""
        if marker_details is None:
            self.outcomes[stage] = "computed"
            return False
        cached_inputs = marker_details.get("inputs", {})
        changed_inputs = [
            name
            for name in {*cached_inputs, *inputs}
            if cached_inputs.get(name) != inputs.get(name)
        ]
        return self.accepts(stage, changed_inputs)

    def accepts(self, stage: str, changed_inputs: Collection[str]) -> bool:
        """Return whether a cached stage is current given ``changed_inputs``; record the outcome."""
        changed_names = ", ".join(sorted(changed_inputs))
        if changed_inputs and self._strict:
            raise StaleStageError(
                f"The stored stage {stage} is stale. Changed: {changed_names}"
            )
        self.outcomes[stage] = (
            f"recomputed for {changed_names}" if changed_inputs else "reused"
        )
        return not changed_inputs

    def was_reused(self, stage: str) -> bool:
        """Return whether the stage was read from the cache instead of being computed."""
        return self.outcomes[stage] == "reused"
