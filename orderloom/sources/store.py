"""Keyed Parquet tables with atomic multi-table commits for incremental jobs.

Tables are hash-partitioned by key. Updates are copy-on-write: affected buckets are rewritten to a
new folder, then a versioned manifest is published that maps every bucket to its current folder.
Reads scan those folders directly, so a job that stops before publishing has no visible effect.
"""

import json
import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from orderloom import settings
from orderloom.sources.files import Folder, NewFolder
from orderloom.sources.scratch import scratch_scope

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class Table:
    """A stored table definition. Writing rows for a `key` replaces all existing rows for that key.

    The bucket count starts at `first_buckets` and grows whenever bucket size exceeds
    `settings.get_max_bucket_bytes`.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    first_buckets: int = 16

    @property
    def columns(self) -> list[str]:
        return [column.simpleString() for column in self.schema]

    def typed(self, df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Select `columns` and cast them to the table's types, since key hashes depend on type."""
        return df.select(
            *(col(name).cast(self.schema[name].dataType) for name in columns)
        )


@dataclass
class _ManifestEntry:
    """A table's manifest metadata. `folders` maps each folder to its active buckets."""

    columns: list[str]
    buckets: int
    folders: dict[str, list[int]] = field(default_factory=dict)


class Store:
    """A folder of tables that supports a single writer and concurrent readers.

    Folders written by this instance are deleted once unreferenced for `kept_commits` commits, so
    active readers have time to finish. Those of earlier runs are only listed by `unused_folders`.
    """

    def __init__(self, spark: SparkSession, path: str, kept_commits: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self._kept_commits = kept_commits
        self._manifests = Folder(spark, f"{self.path}/_manifests")
        self._last_needed: dict[NewFolder, int] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a table's committed rows. A table that was never written is empty."""
        return self.snapshot().read(table)

    def snapshot(self) -> "Transaction":
        """Return a snapshot of the latest commit for consistent reads across tables."""
        return self._latest()[1]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically if the context exits without an error.

        Scratch tables created in the context are deleted on exit.
        """
        version, transaction = self._latest()
        with scratch_scope():
            yield transaction
        tables = {name: asdict(entry) for name, entry in transaction.entries.items()}
        manifest = {"tables": tables, "notes": transaction.notes}
        self._manifests.publish_text(f"{version + 1}.json", json.dumps(manifest))
        self._expire(transaction, version + 1)

    def unused_folders(self) -> list[str]:
        """List the paths of superseded or uncommitted buckets for the store's owner to clean up."""
        unused = []
        for table, entry in self.snapshot().entries.items():
            for name in Folder(self.spark, f"{self.path}/{table}").names():
                folder = Folder(self.spark, f"{self.path}/{table}/{name}")
                if name in entry.folders:
                    replaced = sorted(
                        set(_list_buckets(folder)) - set(entry.folders[name])
                    )
                    unused += [
                        f"{folder.path}/{_BUCKET_COLUMN}={bucket}"
                        for bucket in replaced
                    ]
                else:
                    unused.append(folder.path)
        return unused

    def _expire(self, transaction: "Transaction", version: int) -> None:
        active_folders = {
            name for entry in transaction.entries.values() for name in entry.folders
        }
        self._last_needed |= dict.fromkeys(transaction.written, version - 1)
        for folder, last_active_version in list(self._last_needed.items()):
            if folder.name in active_folders:
                self._last_needed[folder] = version
            elif version - last_active_version >= self._kept_commits:
                folder.remove()
                del self._last_needed[folder]

    def _latest(self) -> tuple[int, "Transaction"]:
        # Manifest versions are contiguous, so exponential search finds the latest in a few probes.
        version, step = 0, 1
        while step:
            if self._manifests.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return 0, Transaction(self, {}, {})
        manifest = json.loads(self._manifests.read_text(f"{version}.json"))
        if "tables" not in manifest:
            raise ValueError(
                f"{self.path} has no buckets; load its input into a new store"
            )
        entries = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return version, Transaction(self, entries, manifest["notes"])


@dataclass
class Transaction:
    """A snapshot of a store plus any pending changes.

    `notes` holds small metadata values, such as a run number, that are committed with the tables.
    """

    store: Store
    entries: dict[str, _ManifestEntry]
    notes: dict[str, int | str]
    written: list[NewFolder] = field(default_factory=list)
    _found_buckets: dict[tuple[str, int, DataFrame], set[int]] = field(
        default_factory=dict
    )

    def is_empty(self, table: Table) -> bool:
        """Return whether a table is empty, using only the manifest."""
        return not self._entry(table, to_write=False).folders

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtering to the keys in `among` with bucket pruning."""
        entry = self._entry(table, to_write=False)
        if among is None or not entry.folders:
            return self._scan(table, entry, range(entry.buckets))
        buckets = self._touched(table, entry, among)
        return _join_on_keys(
            self._scan(table, entry, buckets), table.typed(among, table.key), "semi"
        )

    def clear(self, table: Table) -> None:
        """Truncate a table."""
        self._entry(table, to_write=True).folders = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        self.clear(table)
        self._write(table, df, replaced=())

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        delete: Column | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Upsert `df` by key. A row matching the `delete` condition deletes its key.

        Unless the table is empty, `df` is read multiple times, so it should be materialized.
        Alternatively, pass a materialized `among` with exactly the keys of `df`. Then `df` is
        computed only once, and if it derives from a `read` with that `among`, shuffles are reused.
        """
        entry = self._entry(table, to_write=True)
        upserts = table.typed(
            df if delete is None else df.filter(~delete), table.schema.names
        )
        among = df if among is None else among
        if not entry.folders:
            self._write(table, upserts, replaced=())
        elif buckets := self._touched(table, entry, among):
            unchanged = _join_on_keys(
                self._scan(table, entry, buckets), table.typed(among, table.key), "anti"
            )
            self._write(table, unchanged.union(upserts), buckets)

    def _touched(
        self, table: Table, entry: _ManifestEntry, among: DataFrame
    ) -> set[int]:
        """Return the bucket ids for the keys in `among`, cached between a read and its write."""
        cache_key = (table.name, entry.buckets, among)
        if cache_key not in self._found_buckets:
            self._found_buckets[cache_key] = _buckets_of(
                table.typed(among, table.key), entry
            )
        return self._found_buckets[cache_key]

    def _entry(self, table: Table, to_write: bool) -> _ManifestEntry:
        """Return the table's manifest entry after validating its schema.

        Only the owning job, whose columns match exactly, may write. Others may read a subset.
        """
        entry = self.entries.get(table.name) or _ManifestEntry(
            table.columns, table.first_buckets
        )
        declared = set(table.columns)
        stored = set(entry.columns)
        if mismatched := declared ^ stored if to_write else declared - stored:
            path = f"{self.store.path}/{table.name}"
            raise ValueError(
                f"{path} belongs to another job; it differs in {sorted(mismatched)}"
            )
        if to_write:
            self.entries[table.name] = entry
        return entry

    def _scan(
        self, table: Table, entry: _ManifestEntry, buckets: Collection[int]
    ) -> DataFrame:
        paths = (
            f"{self.store.path}/{table.name}/{name}/{_BUCKET_COLUMN}={bucket}"
            for name, active_buckets in entry.folders.items()
            for bucket in active_buckets
            if bucket in buckets
        )
        return self.store.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, table: Table, df: DataFrame, replaced: Collection[int]) -> None:
        entry = self.entries[table.name]
        mean_bucket_bytes = self._write_buckets(table, entry, df, replaced)
        size_ratio = mean_bucket_bytes / settings.get_max_bucket_bytes(self.store.spark)
        if size_ratio > 1:
            table_df = self.read(table)
            old_buckets = range(entry.buckets)
            entry.buckets *= 2 * math.ceil(size_ratio)
            self._write_buckets(table, entry, table_df, old_buckets)

    def _write_buckets(
        self,
        table: Table,
        entry: _ManifestEntry,
        df: DataFrame,
        replaced: Collection[int],
    ) -> float:
        """Write `df` as new buckets that supersede `replaced`; return their mean size in bytes."""
        folder = NewFolder(self.store.spark, f"{self.store.path}/{table.name}")
        self.written.append(folder)
        (
            table.typed(df, table.schema.names)
            .withColumn(_BUCKET_COLUMN, _bucket_id(table.key, entry))
            .hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, *table.key)
            .write.partitionBy(_BUCKET_COLUMN)
            .parquet(folder.path)
        )
        retained = {
            name: sorted(set(ids).difference(replaced))
            for name, ids in entry.folders.items()
        }
        new_buckets = _list_buckets(folder)
        entry.folders = {
            name: ids
            for name, ids in (retained | {folder.name: new_buckets}).items()
            if ids
        }
        return folder.size() / max(1, len(new_buckets))


def _bucket_id(key_columns: Collection[str], entry: _ManifestEntry) -> Column:
    return pmod(xxhash64(*key_columns), entry.buckets)


def _buckets_of(keys: DataFrame, entry: _ManifestEntry) -> set[int]:
    return {
        bucket
        for (bucket,) in keys.select(_bucket_id(keys.columns, entry))
        .distinct()
        .collect()
    }


def _list_buckets(folder: Folder) -> list[int]:
    return [
        int(name.partition("=")[2])
        for name in folder.names()
        if name.startswith(_BUCKET_COLUMN)
    ]


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns]
    return df.join(
        keys.toDF(*(f"_{name}" for name in keys.columns)), join_conditions, how
    )
