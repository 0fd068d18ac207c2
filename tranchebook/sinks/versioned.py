"""A versioned Parquet table with atomic updates."""

import json
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tranchebook.operators.joins import get_latest_rows, lookup
from tranchebook.sinks import filesystem
from tranchebook.sinks.output import JobOutput, create_empty_dataframe, partition

IS_DELETED = "is_deleted"

_FULL = "full"
_CHANGES = "changes"
_PART = "part"
# A snapshot's manifest: maps partitions it did not rewrite to the earlier versions that store them.
_CARRIED_OVER = "_carried_over.json"


def hash_partition_id(*columns: str, num_partitions: int = 16) -> Column:
    """Return a hash-based partition ID, suited to keys that are updated at random."""
    return F.pmod(F.xxhash64(*columns), num_partitions)


def range_partition_id(column: Column, width: int, num_partitions: int = 256) -> Column:
    """Return a range-based partition ID, suited to tables where mostly recent keys are updated.

    IDs wrap around after ``num_partitions`` ranges.
    """
    return F.pmod(F.floor(column / width), num_partitions)


class VersionedTable:
    """A merge-on-read table of numbered version directories, each visible only once committed.

    A version is either a full snapshot or a delta of changed rows, so write cost is proportional to
    the update size. After ``compact_after`` deltas, they are compacted into a snapshot, which
    bounds the number of directories a read must merge. Rewriting a version number overwrites that
    version, so replaying a micro-batch is idempotent. Concurrent writers are not supported.

    ``part`` partitions rows by key; see :func:`hash_partition_id` and :func:`range_partition_id`.
    Reads can then prune partitions, and compaction rewrites only those that changed. Cleanup of
    directories that the latest snapshot no longer references is left to a retention policy.
    """

    def __init__(
        self,
        output: JobOutput,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        compact_after: int = 20,
        part: Column | None = None,
    ):
        self._output = output
        self._name = name
        self._schema = schema
        self._flagged = StructType([*schema, StructField(IS_DELETED, BooleanType())])
        self._key = list(key)
        self._compact_after = compact_after
        self._part = part

    def read(
        self, before: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before version ``before``.

        If ``parts`` is given, only those partitions are read.
        """
        snapshot_version, delta_versions = self._versions_in_force(before)
        if snapshot_version is not None:
            base = self._read(
                self._locations(self._folder(snapshot_version, _FULL)),
                parts,
                self._schema,
            )
        elif delta_versions:
            # A stream's first batch is often its largest; using it as the base avoids shuffling it.
            base = self._undeleted(self._changes(delta_versions.pop(), parts))
        else:
            return create_empty_dataframe(self._output.spark, self._schema)
        if not delta_versions:
            return base
        deltas = [
            self._changes(v, parts).withColumn("_version", F.lit(v))
            for v in delta_versions
        ]
        changes = get_latest_rows(
            reduce(DataFrame.unionByName, deltas), self._key, ["_version"]
        )
        unchanged = lookup(base, changes.select(self._key), self._key, "left_anti")
        return unchanged.unionByName(self._undeleted(changes))

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the partition IDs for the keys in ``df``."""
        return {row[0] for row in df.select(self._part_of_row()).distinct().collect()}

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        version = self._next_version() if version is None else version
        self._write(self._folder(version, _FULL), df.select(self._schema.names))

    def upsert(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert one row per key and return the changes as stored.

        A row with ``is_deleted`` set to true is a tombstone that deletes its key.
        """
        version = self._next_version() if version is None else version
        if IS_DELETED not in changes.columns:
            changes = changes.withColumn(IS_DELETED, F.lit(False))
        self._write(
            self._folder(version, _CHANGES), changes.select(self._flagged.names)
        )
        snapshot_version, delta_versions = self._versions_in_force()
        if len(delta_versions) >= self._compact_after:
            self._compact(snapshot_version, delta_versions)
        return self._changes(version)

    def _compact(
        self, snapshot_version: int | None, delta_versions: Sequence[int]
    ) -> None:
        changed_parts = {
            part
            for v in delta_versions
            for part in self._locations(self._folder(v, _CHANGES))
        }
        base_locations = (
            {}
            if snapshot_version is None
            else self._locations(self._folder(snapshot_version, _FULL))
        )
        carried_over = [
            entry for entry in base_locations.items() if entry[0] not in changed_parts
        ]
        self._write(
            self._folder(max(delta_versions), _FULL),
            self.read(parts=changed_parts),
            carried_over,
        )

    def _changes(self, version: int, parts: Collection[int] | None = None) -> DataFrame:
        return self._read(
            self._locations(self._folder(version, _CHANGES)), parts, self._flagged
        )

    def _undeleted(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col(IS_DELETED)).select(self._schema.names)

    def _part_of_row(self) -> Column:
        return F.lit(0) if self._part is None else F.coalesce(self._part, F.lit(0))

    def _folder(self, version: int, kind: str) -> str:
        return f"{self._name}/{version:010d}.{kind}"

    def _locations(self, version_dir: str) -> dict[int, str]:
        """Map each non-empty partition of a version to the version directory that stores it."""
        spark = self._output.spark
        path = self._output.path(version_dir)
        entries = [name.partition("=") for name in filesystem.list_names(spark, path)]
        own_locations = {
            int(part): version_dir for column, _, part in entries if column == _PART
        }
        return (
            dict(json.loads(filesystem.read_text(spark, f"{path}/{_CARRIED_OVER}")))
            | own_locations
        )

    def _read(
        self,
        locations: dict[int, str],
        parts: Collection[int] | None,
        schema: StructType,
    ) -> DataFrame:
        paths = [
            self._output.path(f"{version_dir}/{partition(_PART, part)}")
            for part, version_dir in locations.items()
            if parts is None or part in parts
        ]
        spark = self._output.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_dataframe(spark, schema)
        )

    def _write(
        self, version_dir: str, df: DataFrame, carried_over: Sequence[tuple] = ()
    ) -> None:
        partitioned = df.withColumn(_PART, self._part_of_row())
        if self._part is not None:
            partitioned = partitioned.hint("rebalance", _PART)
        self._output.replace_unmarked(version_dir, partitioned, [_PART])
        manifest_path = self._output.path(f"{version_dir}/{_CARRIED_OVER}")
        filesystem.write_text(
            self._output.spark, manifest_path, json.dumps(carried_over)
        )
        self._output.mark_complete(version_dir)

    def _next_version(self) -> int:
        snapshot_version, delta_versions = self._versions_in_force()
        return (
            max(
                delta_versions,
                default=-1 if snapshot_version is None else snapshot_version,
            )
            + 1
        )

    def _versions_in_force(
        self, before: int | None = None
    ) -> tuple[int | None, list[int]]:
        """Return the latest committed snapshot version, if any, and later committed delta versions.

        Delta versions are ordered newest first.
        """
        version_dirs = filesystem.list_names(
            self._output.spark, self._output.path(self._name)
        )
        delta_versions = []
        for version_dir in reversed(version_dirs):
            version, _, kind = version_dir.partition(".")
            is_candidate = version.isdigit() and (
                before is None or int(version) < before
            )
            if is_candidate and self._output.is_complete(f"{self._name}/{version_dir}"):
                if kind == _FULL:
                    return int(version), delta_versions
                delta_versions.append(int(version))
        return None, delta_versions
