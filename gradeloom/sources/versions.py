"""Versioned output tables. Each write creates a new version instead of overwriting data.

Data is written to a new directory and then committed with a small marker file. A job that fails
midway therefore leaves the previous version current, and readers are unaffected. A version may
reference directories of earlier versions, which are listed in its commit marker. Any directory
not in a table's ``live_folders`` can be deleted, but never delete by age alone.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import islice
from typing import Any, NotRequired, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeloom.execution import union_all
from gradeloom.sources import files

_FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true", "escape": '"'}}


class Layer(TypedDict):
    """The data directory (``folder``) and metadata (``details``) of a single write.

    If present, ``only`` restricts the layer to the listed values of the partition column.
    """

    folder: str
    details: dict[str, Any]
    only: NotRequired[list[str]]


class Upsert(TypedDict):
    """Upsert spec: among rows with equal ``keys`` across layers, keep the highest by ``order``."""

    keys: list[str]
    order: str


class Patch(TypedDict):
    """Patch spec: newer layers replace rows with matching ``keys``; a null ``value`` deletes."""

    keys: list[str]
    value: str


@dataclass(frozen=True)
class Version:
    """A committed write. ``details`` holds arbitrary metadata supplied by the writer.

    If ``appends`` is set, the version inherits all layers of the previous one without listing them.
    """

    number: int
    folder: str
    schema: dict
    partition_by: list[str]
    details: dict[str, Any]
    kept: Sequence[Layer] = ()
    upsert: Upsert | None = None
    patch: Patch | None = None
    appends: bool = False

    @property
    def layers(self) -> list[Layer]:
        """This version's own layer and its explicitly retained layers, newest first."""
        return [{"folder": self.folder, "details": self.details}, *self.kept]


def deduplicate_by_key(rows: DataFrame, upsert: Upsert) -> DataFrame:
    """Return the row with the highest value in the ordering column for each key."""
    values = F.struct(*(name for name in rows.columns if name not in upsert["keys"]))
    latest_df = rows.groupBy(*upsert["keys"]).agg(
        F.max_by(values, upsert["order"]).alias("values")
    )
    return latest_df.select(*upsert["keys"], "values.*").select(*rows.columns)


def patched(rows: DataFrame, changes: DataFrame, patch: Patch) -> DataFrame:
    """Apply ``changes`` to ``rows``, without a shuffle if ``changes`` can be broadcast."""
    unchanged_df = rows.join(changes.select(*patch["keys"]), patch["keys"], "left_anti")
    return changes.dropna(subset=patch["value"]).unionByName(unchanged_df)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned output table stored under ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(files.list_names(self.spark, f"{self.path}/_versions")):
            if name.endswith(".json"):
                yield Version(
                    **files.read_json(self.spark, f"{self.path}/_versions/{name}")
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.history(), None)

    def details(self) -> dict[str, Any] | None:
        """Return the latest version's metadata, or None if no version exists."""
        return version.details if (version := self.latest()) else None

    def all_layers(self, version: Version) -> list[Layer]:
        """Return a version's layers, including those inherited through appends, newest first."""
        layers = version.layers
        older_versions = (v for v in self.history() if v.number < version.number)
        current = version
        while current.appends and (current := next(older_versions, None)):
            layers += current.layers
        return layers

    def location(self, version: Version) -> str:
        """Return the path of a version's data directory."""
        return f"{self.path}/{version.folder}"

    def live_folders(self) -> list[str]:
        """Return the commit marker directory and the data directories of the last two versions.

        The older version is retained because a replayed batch reads it.
        """
        recent_versions = islice(self.history(), 2)
        folders = {
            layer["folder"]
            for version in recent_versions
            for layer in self.all_layers(version)
        }
        return [f"{self.path}/{folder}" for folder in ["_versions", *sorted(folders)]]

    def write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        retained_layers: Sequence[Layer] = (),
        upsert: Upsert | None = None,
        patch: Patch | None = None,
        appends: bool = False,
        **details: Any,
    ) -> Version:
        """Commit ``rows`` together with ``retained_layers`` as the next version.

        Partition columns must be non-null strings.
        """
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        folder = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
        schema = rows.schema.jsonValue()
        layer_args = retained_layers, upsert, patch, appends
        version = Version(
            number, folder, schema, list(partition_by), details, *layer_args
        )
        writer = rows.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_by).save(self.location(version))
        files.write_json(
            self.spark, f"{self.path}/_versions/{number:08d}.json", asdict(version)
        )
        return version

    def read_layers(self, version: Version, layers: Sequence[Layer]) -> DataFrame:
        """Read the given layers of a version without applying upserts or patches."""
        schema = StructType.fromJson(version.schema)
        options = _FORMAT_OPTIONS[self.file_format]
        if not version.partition_by:
            paths = [f"{self.path}/{layer['folder']}" for layer in layers]
            return self.spark.read.load(paths, self.file_format, schema, **options)

        def read_layer(layer: Layer) -> DataFrame:
            path = f"{self.path}/{layer['folder']}"
            df = self.spark.read.load(path, self.file_format, schema, **options)
            # Spark reads empty-string partition values back as null.
            df = df.fillna("", subset=version.partition_by).select(*schema.names)
            if "only" in layer:
                return df.filter(F.col(version.partition_by[0]).isin(layer["only"]))
            return df

        return union_all(map(read_layer, layers))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Works for any table, store or streaming output."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"No complete version under {self.path}")
        if version.patch:
            layer_dfs = (
                self.read_layers(version, [layer]) for layer in reversed(version.layers)
            )
            return reduce(partial(patched, patch=version.patch), layer_dfs)
        df = self.read_layers(version, self.all_layers(version))
        return (
            deduplicate_by_key(df, version.upsert)
            if version.upsert and version.kept
            else df
        )
