"""A versioned Parquet table with atomic upserts.

Plain Parquet cannot update multiple partitions atomically, so each write goes to a new directory and
is committed by renaming a small manifest, which lists each partition's directories, into
``_versions``. A write that fails before the commit leaves the table unchanged.

Upserts are merge-on-read: each writes only its own rows as a new layer. Partitions with too many
layers are compacted, at most one per upsert. Concurrent writers are not supported.
"""

import json
import uuid
from collections import deque
from collections.abc import Container, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.files import SharedPath
from clickwake.schemas import column_names

PartitionLayers = dict[str, list[str]]

_VERSIONS_DIR = "_versions"
_WRITE_PREFIX = "rows-"
# The "p" keeps an empty partition value from being written as Spark's null partition.
_PARTITION_PREFIX = "part=p"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of partitions in a table partitioned by day."""

    first: date
    last: date

    def __contains__(self, partition: str) -> bool:
        return self.first.isoformat() <= partition <= self.last.isoformat()


def hash_bucket(key: str, num_buckets: int = 8) -> str:
    """Return a ``partition_by`` expression that hashes keys evenly, so compaction rewrites one bucket at a time."""
    return f"string(pmod(xxhash64({key}), {num_buckets}))"


class FolderTable:
    """A keyed table stored in a directory.

    Args:
        schema: DDL schema of the table, with simple types only.
        keys: Non-null key columns that :meth:`upsert` matches on.
        partition_by: SQL expression over the key columns that computes a row's partition value.
        max_layers: Number of layers at which a partition becomes eligible for compaction.
        versions_kept: Number of recent versions whose files are retained for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: str = "''",
        max_layers: int = 24,
        versions_kept: int = 90,
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = schema
        self._columns = column_names(schema)
        self._keys = list(keys)
        self._partition_by = partition_by
        self._definition = {
            "schema": schema,
            "keys": self._keys,
            "partition_by": partition_by,
        }
        self._max_layers = max_layers
        self._versions_kept = versions_kept
        self._own_versions: deque[tuple[SharedPath, set[str]]] = deque()
        self._own_writes: dict[str, SharedPath] = {}
        self._known = _read_latest_version(self._root)
        self._refuse_other_content()

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "FolderTable | None":
        """Open the table at ``path``, or return None if it has no committed version."""
        version = _read_latest_version(SharedPath(spark, path))
        return cls(spark, path, **version["definition"]) if version["number"] else None

    def exists(self) -> bool:
        return self._version()["number"] > 0

    def partitions(self) -> list[str]:
        return sorted(self._version()["layers"])

    def last_batch(self) -> int:
        """Return the last ``batch_id`` committed by :meth:`upsert`, or -1 if there is none."""
        return self._version()["batch"]

    def read(
        self, partitions: Container[str] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows of the given partitions (all partitions by default).

        If ``keys``, a DataFrame of key columns, is given, only matching rows are merged and
        returned. Looking up a few keys scans the table but does not shuffle it.
        """

        def scan(dirs: list[str]) -> DataFrame:
            return (
                self._scan(dirs)
                if keys is None
                else self._scan(dirs).join(keys, keys.columns, "left_semi")
            )

        layers = self._version()["layers"]
        selected_layers = [
            dirs
            for name, dirs in layers.items()
            if partitions is None or name in partitions
        ]
        df = scan([dirs[0] for dirs in selected_layers])
        if delta_dirs := [
            layer_dir for dirs in selected_layers for layer_dir in dirs[1:]
        ]:
            latest_row = F.max_by(F.struct(*df.columns), "_version").alias("row")
            changes_df = (
                scan(delta_dirs).groupBy(*self._keys).agg(latest_row).select("row.*")
            )
            df = df.join(scan(delta_dirs), self._keys, "left_anti").unionByName(
                changes_df
            )
        return df.filter("NOT _removed").select(*self._columns)

    def replace(self, df: DataFrame, partitions: Container[str] | None = None) -> None:
        """Overwrite the given partitions, or the whole table by default. All rows must belong to those partitions."""
        version = self._version()
        retained_layers = (
            {}
            if partitions is None
            else _exclude_partitions(version["layers"], partitions)
        )
        self._publish(
            version, {**retained_layers, **self._write(df, version, F.lit(False))}
        )

    def drop(self, partitions: Container[str]) -> None:
        """Drop the given partitions."""
        version = self._version()
        retained_layers = _exclude_partitions(version["layers"], partitions)
        if retained_layers != version["layers"]:
            self._publish(version, retained_layers)

    def upsert(
        self, df: DataFrame, removed: Column | None = None, batch_id: int | None = None
    ) -> set[str]:
        """Upsert rows, replacing all existing rows with the same key.

        Keys must be unique in ``df``. Rows where ``removed`` is true are tombstones that delete their key.
        Returns the partitions that changed.
        """
        self._merge_crowded_layers()
        version = self._version()
        new_layers = self._write(
            df, version, F.lit(False) if removed is None else removed
        )
        layers = dict(version["layers"])
        for partition, dirs in new_layers.items():
            layers[partition] = layers.get(partition, []) + dirs
        self._publish(version, layers, batch_id)
        return set(new_layers)

    def _refuse_other_content(self) -> None:
        """Raise if the directory holds a different table or unrelated files, rather than treating it as empty."""
        version = self._version()
        if version["number"]:
            if version["definition"] != self._definition:
                raise ValueError(
                    f"{self._root} holds a different table: {version['definition']}"
                )
        elif any(
            not name.startswith(("_", ".", _WRITE_PREFIX))
            for name in self._root.names()
        ):
            raise ValueError(
                f"{self._root} holds other files; copy their rows into a table in a new folder"
            )

    def _merge_crowded_layers(self) -> None:
        layers = self._version()["layers"]
        if candidates := [
            name for name, dirs in layers.items() if len(dirs) >= self._max_layers
        ]:
            to_compact = [max(candidates, key=lambda name: len(layers[name]))]
            self.replace(self.read(to_compact), to_compact)

    def _version(self) -> dict:
        """Return the latest version, listing the versions directory only if the cached one may be stale."""
        cached_number = self._known["number"]
        if (
            _get_version_path(self._root, cached_number + 1).exists()
            or not _get_version_path(self._root, cached_number).exists()
        ):
            self._known = _read_latest_version(self._root)
        return self._known

    def _scan(self, dirs: list[str]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _version bigint, _removed boolean"
        )
        df = reader.parquet(*(f"{self._root}/{layer_dir}" for layer_dir in dirs))
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if dirs else df.limit(0)

    def _write(self, df: DataFrame, version: dict, removed: Column) -> PartitionLayers:
        write_id = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        write_dir = self._own_writes[write_id] = self._root / write_id
        output_df = df.select(
            *self._columns,
            F.lit(version["number"] + 1).cast("bigint").alias("_version"),
            removed.alias("_removed"),
            F.expr(f"concat_ws('', 'p', string({self._partition_by})) AS part"),
        )
        output_df.write.partitionBy("part").parquet(str(write_dir))
        return {
            unquote(child.removeprefix(_PARTITION_PREFIX)): [f"{write_id}/{child}"]
            for child in write_dir.names()
            if child.startswith(_PARTITION_PREFIX)
        }

    def _publish(
        self, base_version: dict, layers: PartitionLayers, batch_id: int | None = None
    ) -> None:
        if self._version()["number"] != base_version["number"]:
            raise RuntimeError(
                f"another job wrote to {self._root} meanwhile, so this write was not applied"
            )
        version = {
            "number": base_version["number"] + 1,
            "batch": base_version["batch"] if batch_id is None else batch_id,
            "definition": self._definition,
            "layers": layers,
        }
        manifest_path = _get_version_path(self._root, version["number"])
        manifest_path.publish_text(json.dumps(version))
        self._known = version
        write_ids = {
            layer_dir.partition("/")[0]
            for dirs in layers.values()
            for layer_dir in dirs
        }
        self._own_versions.append((manifest_path, write_ids))
        self._remove_own_superseded_files()

    def _remove_own_superseded_files(self) -> None:
        """Expire old versions so they do not accumulate in a long run. Files from other runs are never deleted."""
        if len(self._own_versions) <= self._versions_kept:
            return
        expired_manifest, _ = self._own_versions.popleft()
        expired_manifest.remove()
        referenced_ids = set().union(
            *(write_ids for _, write_ids in self._own_versions)
        )
        for write_id in self._own_writes.keys() - referenced_ids:
            self._own_writes.pop(write_id).remove()


def _exclude_partitions(
    layers: PartitionLayers, partitions: Container[str]
) -> PartitionLayers:
    return {name: dirs for name, dirs in layers.items() if name not in partitions}


def _get_version_path(root: SharedPath, version_number: int) -> SharedPath:
    return root / f"{_VERSIONS_DIR}/{version_number:012d}.json"


def _read_latest_version(root: SharedPath) -> dict:
    """Read the latest manifest, or return an empty version 0 if there is none."""
    versions_dir = root / _VERSIONS_DIR
    manifest_names = (
        []
        if root.is_file()
        else [name for name in versions_dir.names() if name.endswith(".json")]
    )
    if not manifest_names:
        return {"number": 0, "batch": -1, "layers": {}}
    return json.loads((versions_dir / manifest_names[-1]).read_text())
