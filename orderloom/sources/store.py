"""Partitioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so jobs publish blue/green: they write new folders alongside the old
ones, then commit a small numbered manifest listing the active folders. Readers use the latest
manifest, so a read is a plain scan. A job that stops before committing publishes nothing. An upsert
rewrites only the affected partitions, and the manifest still references the rest::

    release=<number>-<id>/write=<table>-<id>/<partition>=<value>/part-*.parquet
    manifests/<number>.json
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.fields import any_null
from orderloom.operators.frames import empty_frame, union_all
from orderloom.operators.sizing import is_simple_scan
from orderloom.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, StarSchema, Table
from orderloom.scratch import materialize, scratch_scope
from orderloom.session import run_concurrently
from orderloom.sources.files import Location, TemporaryFolder

# A snapshot stays readable until this many newer releases have been published.
KEPT_RELEASES = 3
# Once a table references this many whole write folders, the next append compacts the partitions it affects.
UNMERGED_WRITES = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Release folders created and published by this application, keyed by store. No others are ever deleted.
_own_releases: dict[str, list[TemporaryFolder]] = defaultdict(list)


class Snapshot:
    """A view of the tables as of one manifest, isolated from later releases."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest
        self._entries = manifest["tables"]
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, table: Table) -> bool:
        return table.name in self._entries

    def read(self, wanted: Table | str, with_partition: bool = False) -> DataFrame:
        """Read a table's current rows. ``with_partition`` includes the partition column, for partition pruning."""
        name = wanted if isinstance(wanted, str) else wanted.name
        if name not in self._entries:
            raise LookupError(f"There is no table {name} in {self.root}.")
        entry = self._entries[name]
        table = Table(
            name,
            {
                **entry["types"],
                **({entry["partition"]: "bigint"} if entry["partition"] else {}),
            },
        )
        df = (
            self._scan(table, tuple(entry["folders"]))
            if entry["folders"]
            else empty_frame(self.spark, table)
        )
        return df.select(*(table.types if with_partition else entry["types"]))

    def star(self) -> StarSchema:
        """Read the star schema. Both fact tables include ``order_month`` so date filters can prune partitions."""
        facts = (self.read(fact, with_partition=True) for fact in (ORDERS, ITEMS))
        return StarSchema(self.read(CUSTOMERS), self.read(PRODUCTS), *facts)

    def _scan(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        """Return a memoized scan of ``folders``. They are immutable, so their files are listed only once."""
        if folders not in self._scans:
            reader = self.spark.read.schema(table.ddl).option("basePath", self.root)
            self._scans[folders] = reader.parquet(
                *(f"{self.root}/{folder}" for folder in folders)
            )
        return self._scans[folders]


class Release(Snapshot):
    """A set of staged changes, visible only through this object until published."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, {**manifest, "number": manifest["number"] + 1})
        self.abandoned = False
        self.folder = TemporaryFolder(spark, root, f"release={self.manifest['number']}")

    def create(self, table: Table) -> None:
        """Create or replace ``table`` as an empty table with its declared schema."""
        self._record(table, [])

    def ensure(self, *tables: Table) -> None:
        """Create any of ``tables`` that do not exist yet."""
        for table in tables:
            if not self.has(table):
                self.create(table)

    def keep_only(self, *tables: Table) -> None:
        """Drop every table except ``tables`` from this release."""
        for name in set(self._entries) - {table.name for table in tables}:
            del self._entries[name]

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``."""
        # Without the partition source column, all rows go to one partition, so a shuffle would not help.
        rebalance = (
            table.partitioning is not None and table.partitioning.source in df.columns
        )
        self._record(table, [self._write(table, table.as_stored(df), rebalance)])

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in tables.items()),
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        delete_when: str = "false",
        old: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` into ``table`` by key. Rows matching ``delete_when`` are treated as deletes.

        Pass the existing rows for these keys as ``old``, with their partition column, to avoid another table scan.
        """
        is_deleted = f"({delete_when}) IS TRUE"
        if not self.has(table) or not self._entries[table.name]["folders"]:
            self.replace(table, df.filter(f"NOT {is_deleted}"))
            return
        with scratch_scope(self.spark):
            changes = table.as_stored(df, f"{is_deleted} AS _deleted")
            if table.partitioning and not is_simple_scan(changes):
                changes = materialize(changes, "changes")
            existing = self.read(table, with_partition=True)
            upserts = changes.filter("NOT _deleted").drop("_deleted")
            keys = changes.selectExpr(
                *(f"{column} AS _{column}" for column in table.key)
            )
            join_cond = [F.expr(f"{column} <=> _{column}") for column in table.key]
            merged = existing.join(keys, join_cond, "left_anti").unionByName(upserts)
            if not table.partitioning:
                self._record(table, [self._write(table, merged)])
            elif table.partitioning.source in table.key:
                self._rewrite_partitions(table, merged, touching=changes)
            elif old is not None:
                # Rows with null keys are also replaced, but the caller's equality lookup cannot find them.
                null_key_rows = existing.filter(any_null(table.key))
                self._rewrite_partitions(
                    table, merged, touching=union_all([upserts, old, null_key_rows])
                )
            else:
                # The partition cannot be derived from the key, so scan the existing keys for replaced or deleted rows.
                self._rewrite_partitions(
                    table,
                    merged,
                    touching=upserts.union(existing.join(keys, join_cond, "left_semi")),
                )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, whose keys must be new. Existing files are rewritten only when compaction is due."""
        self.ensure(table)
        folders = self._entries[table.name]["folders"]
        write_count = sum(folder.count("/") == 1 for folder in folders)
        if write_count < UNMERGED_WRITES:
            self._record(table, [*folders, self._write(table, table.as_stored(df))])
        else:
            self.upsert(table, df, old=self.read(table, with_partition=True).limit(0))

    def abandon(self) -> None:
        """Abort this release and delete its staged files."""
        self.abandoned = True
        self.folder.remove()

    def publish(self) -> None:
        self.folder.keep()
        _manifest_file(self, self.manifest["number"]).publish_text(
            json.dumps(self.manifest, indent=2)
        )

    def _rewrite_partitions(
        self, table: Table, merged: DataFrame, touching: DataFrame
    ) -> None:
        """Rewrite the partitions that appear in ``touching`` with their rows from ``merged``."""
        column = table.partitioning.name
        if affected := [
            value for (value,) in touching.select(column).distinct().collect()
        ]:
            dir_names = {
                f"{column}={_NULL_PARTITION if value is None else value}"
                for value in affected
            }
            unaffected = [
                folder
                for folder in self._partitions(table)
                if folder.rpartition("/")[2] not in dir_names
            ]
            partition_filter = F.col(column).isin(affected) | (
                F.col(column).isNull() & (None in affected)
            )
            self._record(
                table,
                [*unaffected, self._write(table, merged.filter(partition_filter))],
            )

    def _write(self, table: Table, df: DataFrame, rebalance: bool = True) -> str:
        folder = f"{self.folder.name}/write={table.name}-{uuid.uuid4().hex[:8]}"
        partition_cols = [table.partitioning.name] if table.partitioning else []
        if partition_cols and rebalance:
            # Rebalance to avoid small files while letting Spark split skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        sorted_df = (
            df.sortWithinPartitions(*partition_cols, *table.sorted_by)
            if table.sorted_by
            else df
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(f"{self.root}/{folder}")
        return folder

    def _partitions(self, table: Table) -> list[str]:
        """List the table's partition folders. The manifest lists a whole write folder while all of it is active."""
        partitions = []
        for folder in self._entries[table.name]["folders"]:
            paths = (
                Location(self.spark, f"{self.root}/{folder}/*=*").matches()
                if folder.count("/") == 1
                else [folder]
            )
            partitions += ["/".join(path.split("/")[-3:]) for path in paths]
        return partitions

    def _record(self, table: Table, folders: list[str]) -> None:
        partition_col = table.partitioning and table.partitioning.name
        self._entries[table.name] = {
            "types": dict(table.types),
            "partition": partition_col,
            "folders": folders,
        }


class TableStore:
    """A folder of tables that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self._manifest())

    def read(self, table: Table | str) -> DataFrame:
        return self.snapshot().read(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if no job has created it yet."""
        snapshot = self.snapshot()
        return (
            snapshot.read(table)
            if snapshot.has(table)
            else empty_frame(self.spark, table)
        )

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite ``tables`` in a single release, without validation."""
        with self.release() as release:
            release.replace_all(tables)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release and publish it atomically on exit, unless the block raises or abandons it.

        After publishing, delete this application's releases that are no longer referenced.
        """
        release = Release(self.spark, self.root, self._manifest())
        try:
            yield release
        except BaseException:
            release.abandon()
            raise
        if not release.abandoned:
            release.publish()
            self._retire(release.folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced release folders from previous applications, for a retention job to expire."""
        referenced = self._releases_in_use()
        latest_number = self._manifest()["number"]
        paths = {
            path.rpartition("/")[2]: path
            for path in Location(self.spark, f"{self.root}/release=*").matches()
        }
        numbers = {
            name: int(name.removeprefix("release=").partition("-")[0]) for name in paths
        }
        return [
            path
            for name, path in paths.items()
            if name not in referenced and numbers[name] <= latest_number
        ]

    def _retire(self, latest_folder: TemporaryFolder) -> None:
        owned_folders = _own_releases[latest_folder.uri().rpartition("/")[0]]
        if len(owned_folders) >= KEPT_RELEASES:
            referenced = self._releases_in_use()
            for folder in [
                folder for folder in owned_folders if folder.name not in referenced
            ]:
                folder.remove()
                owned_folders.remove(folder)
        owned_folders.append(latest_folder)

    def _releases_in_use(self) -> set[str]:
        latest_number = self._manifest()["number"]
        files = (
            _manifest_file(self, latest_number - offset)
            for offset in range(min(latest_number, KEPT_RELEASES))
        )
        manifests = (json.loads(file.read_text()) for file in files if file.exists())
        entries = (
            entry for manifest in manifests for entry in manifest["tables"].values()
        )
        return {
            folder.partition("/")[0] for entry in entries for folder in entry["folders"]
        }

    def _manifest(self) -> dict:
        latest_path = Location(self.spark, f"{self.root}/manifests/*.json").last_match()
        return (
            json.loads(Location(self.spark, latest_path).read_text())
            if latest_path
            else {"number": 0, "tables": {}}
        )


def _manifest_file(store: TableStore | Snapshot, number: int) -> Location:
    return Location(store.spark, f"{store.root}/manifests/{number:012d}.json")
