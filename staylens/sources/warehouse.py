"""A destination directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory under `data/`. Readers resolve tables only through the latest
manifest under `releases/`, which is committed atomically once all of its tables are written.
Nothing is overwritten or deleted, so a failed job is invisible to readers, and a running reader
stays on the release it started with. A destination supports one writer at a time. A job replaces
only what it writes, and invalidates only the downstream outputs listed in `staylens.lineage`.
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.lineage import get_downstream_tables
from staylens.operators.joins import (
    drop_matching,
    keep_matching,
    build_pushdown_filter,
    bloom_prefilter,
    union_by_name,
)
from staylens.operators.ordering import get_latest_records
from staylens.session import run_concurrently
from staylens.sources.folders import Folder

# Maximum number of change directories merged on read; exceeding it triggers compaction.
MOST_CHANGE_FOLDERS = 8

_REVISION = "_revision"
_DELETED = "_deleted"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for one table: its base data and subsequent changes.

    For each `key`, the row with the highest `version` is used. Ties go to the latest revision.
    """

    schema: dict[str, Any]
    folder: str
    attempt: int
    change_folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    version: list[str] = field(default_factory=list)
    revision: int = 0


@dataclass
class Release:
    """A consistent snapshot of tables, with their attachments and metadata (`notes`)."""

    warehouse: "Warehouse"
    number: int
    tables: dict[str, StoredTable] = field(default_factory=dict)
    attachments: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    _scans: dict[tuple, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def read(self, name: str) -> DataFrame:
        """Read a table with all changes merged in."""
        table = self._table(name)
        schema = StructType.fromJson(table.schema)
        if not table.key:
            return self._scan(schema, [table.folder, *table.change_folders])
        base_df = self._scan(schema, [table.folder])
        changes_df = self._marked(table, table.change_folders)
        unchanged_df = drop_matching(base_df, changes_df, table.key)
        if table.version:
            changes_df = union_by_name(
                changes_df, keep_matching(base_df, changes_df, table.key)
            )
        return union_by_name(unchanged_df, _get_active_records(changes_df, table))

    def read_keys(self, name: str, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the rows whose `key` is in `keys_df`, plus a few Bloom filter false positives.

        Only those rows are shuffled. If the table is sorted by the first column of `key`, the scan
        skips data far from the requested values. If the table has been upserted, `key` must be all
        or part of the upsert key.
        """
        table = self._table(name)
        pushdown_filter = build_pushdown_filter(keys_df, key[0])
        if not table.key:
            return bloom_prefilter(self.read(name).where(pushdown_filter), keys_df, key)
        rows = self._marked(table, [table.folder, *table.change_folders])
        return _get_active_records(
            bloom_prefilter(rows.where(pushdown_filter), keys_df, key), table
        )

    def sql(self, query: str, **params: Any) -> DataFrame:
        """Run Spark SQL, binding `{name}` to a table in this release and `:name` to a parameter."""
        referenced_tables = {
            name: self.read(name) for name in self.tables if f"{{{name}}}" in query
        }
        return self.warehouse.spark.sql(query, params, **referenced_tables)

    def attachment(self, name: str) -> str:
        """Return the directory of a non-table artifact, such as an export or a saved model."""
        return f"{self.warehouse.path}/{self.attachments[name]}"

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise KeyError(f"there is no table {name} at {self.warehouse.path}")
        return self.tables[name]

    def _marked(self, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        """Read rows with their revision and tombstone columns.

        Both are null for base rows, which are treated as oldest and not deleted.
        """
        schema = (
            StructType.fromJson(table.schema)
            .add(_REVISION, "long")
            .add(_DELETED, "boolean")
        )
        return self._scan(schema, folders)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        """Return a memoized scan. Directories are immutable, so files are listed only once."""
        cache_key = (schema.json(), *folders)
        if cache_key not in self._scans:
            paths = [f"{self.warehouse.path}/{folder}" for folder in folders]
            self._scans[cache_key] = self.warehouse.spark.read.schema(schema).parquet(
                *paths
            )
        return self._scans[cache_key]


class Draft(Release):
    """An uncommitted release, visible only to its writer."""

    attempt = 1

    def recover(self, name: str) -> bool:
        """Return whether a previous attempt completed the table. Only named runs can resume."""
        return False

    def discard(self) -> None:
        """Invalidate the tables written so far so that later attempts do not reuse them."""

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace a table, and return it as stored."""
        return self.rewrite(name, rows)

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `write`, but never reuse the output of a previous attempt."""
        folder = self._store(name, rows)
        self.tables[name] = StoredTable(rows.schema.jsonValue(), folder, self.attempt)
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several independent tables concurrently."""
        writes = (partial(self.write, name, rows) for name, rows in tables.items())
        run_concurrently(self.warehouse.spark, *writes)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table, creating it if needed. Return those rows as stored."""
        return self.upsert(name, rows, key=[])

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        delete: Column | bool = False,
    ) -> DataFrame:
        """Upsert rows, or delete them where `delete` is true, writing only the changed rows.

        `changes_df` must have at most one row per key. Extra columns are not added to the table,
        but are included in the stored copy of `changes_df` that is returned.
        """
        if name not in self.tables:
            self.write(name, changes_df.limit(0))
        table, key = self.tables[name], list(key)
        if table.change_folders and table.key != key:
            raise ValueError(f"{name} is changed by {table.key}, not by {key}")
        revision = table.revision + 1
        metadata_columns = {
            _REVISION: F.lit(revision).cast("long"),
            _DELETED: F.lit(delete),
        }
        folder = self._store(name, changes_df.withColumns(metadata_columns))
        folders = [*table.change_folders, folder]
        self.tables[name] = replace(
            table, change_folders=folders, key=key, revision=revision
        )
        if len(folders) > MOST_CHANGE_FOLDERS:
            self._fold(name)
        return self._scan(changes_df.schema, [folder])

    def upsert_if_newer(
        self, name: str, rows: DataFrame, key: Sequence[str], version: Sequence[str]
    ) -> None:
        """Upsert rows unless the existing row has a higher `version`.

        Existing rows are not read: conflicts are resolved on read or during compaction.
        """
        if name not in self.tables:
            self.write(name, rows.limit(0))
        self.tables[name] = replace(self.tables[name], version=list(version))
        self.upsert(name, get_latest_records(rows, key, version), key)

    def attach(self, name: str) -> str:
        """Return a new path to write an attachment to, replacing any attachment of that name."""
        self.attachments[name] = self._new_folder(name)
        return self.attachment(name)

    def changed_names(self) -> set[str]:
        """Return the names of tables and attachments changed since the previous release."""
        previous = self.warehouse.release(self.number - 1)
        old_entries = previous.tables | previous.attachments
        new_entries = self.tables | self.attachments
        return {
            name for name in new_entries if new_entries[name] != old_entries.get(name)
        }

    def publish(self) -> Release:
        """Commit this draft as the current release. Fails if another job has published first."""
        for name in get_downstream_tables(self.changed_names()):
            self.tables.pop(name, None)
            self.attachments.pop(name, None)
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = {
            "tables": tables,
            "attachments": self.attachments,
            "notes": self.notes,
        }
        self.warehouse.manifests.write_json(_numbered_file_name(self.number), manifest)
        _log.info("published release %d at %s", self.number, self.warehouse.path)
        return self.warehouse.release(self.number)

    def _new_folder(self, name: str) -> str:
        return f"data/{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"

    def _store(self, name: str, rows: DataFrame) -> str:
        folder = self._new_folder(name)
        self.warehouse.write_files(name, rows, f"{self.warehouse.path}/{folder}")
        _log.info("wrote %s/%s", self.warehouse.path, folder)
        return folder

    def _fold(self, name: str) -> None:
        """Compact the newest directories, including an older one only once they match its size."""
        table = self.tables[name]
        folders = [table.folder, *table.change_folders]
        sizes = list(map(self.warehouse.root.size, folders))
        start_index = len(folders) - 2
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        if not start_index:
            self.write(
                name,
                self.read(name).orderBy(*table.key) if table.key else self.read(name),
            )
            return
        changes_df = self._marked(table, folders[start_index:])
        compacted_folder = self._store(
            name, _get_latest_records(changes_df, table) if table.key else changes_df
        )
        self.tables[name] = replace(
            table, change_folders=[*folders[1:start_index], compacted_folder]
        )


class ResumableDraft(Draft):
    """A draft that writes a completion marker per table so that later attempts can reuse it."""

    def __init__(self, current: Release, run_id: str):
        warehouse = current.warehouse
        number = current.number + 1
        notes = current.notes | {"run": [run_id, number]}
        super().__init__(warehouse, number, current.tables, current.attachments, notes)
        self._restarts = Folder(
            warehouse.spark, f"{warehouse.path}/runs/{run_id}/restarts"
        )
        markers_path = f"{warehouse.path}/runs/{run_id}/finished/{_find_last_file_number(self._restarts)}"
        self._receipts = Folder(warehouse.spark, markers_path)
        attempts = Folder(warehouse.spark, f"{warehouse.path}/runs/{run_id}/attempts")
        last_attempt = _find_last_file_number(attempts)
        target_number = (
            attempts.read_json(_numbered_file_name(last_attempt))["release"]
            if last_attempt
            else 0
        )
        target_release = warehouse.release(
            target_number if target_number < number else 0
        )
        self._completed = (
            target_release
            if target_release.notes.get("run") == [run_id, target_number]
            else None
        )
        self.attempt = last_attempt + 1
        if not self._completed:
            attempts.write_json(_numbered_file_name(self.attempt), {"release": number})

    def recover(self, name: str) -> bool:
        """Reuse a table completed by a previous attempt. Return whether one was found."""
        if not self._receipts.holds(f"{name}.json"):
            return False
        self.tables[name] = StoredTable(**self._receipts.read_json(f"{name}.json"))
        _log.info("kept %s from attempt %d", name, self.tables[name].attempt)
        return True

    def discard(self) -> None:
        """Invalidate the completion markers so that the next attempt starts from scratch."""
        number = _find_last_file_number(self._restarts) + 1
        self._restarts.write_json(
            _numbered_file_name(number), {"after_attempt": self.attempt}
        )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table unless this run has already completed it, and return it as stored."""
        if self.recover(name):
            return self.read(name)
        stored_df = self.rewrite(name, rows)
        self._receipts.write_json(f"{name}.json", asdict(self.tables[name]))
        return stored_df

    def publish(self) -> Release:
        """Commit the run. Rerunning a completed run never supersedes a newer release."""
        return self._completed or super().publish()


class Warehouse:
    """The tables published at one destination. The directory is created on the first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self.path = self.root.path
        self.manifests = Folder(spark, f"{self.path}/releases")

    def release(self, number: int) -> Release:
        """Load a release by its 1-based number. Release 0 is the empty initial state."""
        if number == 0:
            return Release(self, 0)
        manifest = self.manifests.read_json(_numbered_file_name(number))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["attachments"], manifest["notes"])

    def current(self) -> Release:
        """Return the latest published release."""
        return self.release(_find_last_file_number(self.manifests))

    def read(self, name: str) -> DataFrame:
        """Read a published table. For consistent multi-table reads, share one `current()`."""
        return self.current().read(name)

    def amend(self) -> Draft:
        """Start a draft that inherits the contents of the current release."""
        current = self.current()
        return Draft(
            self, current.number + 1, current.tables, current.attachments, current.notes
        )

    def resume(self, run_id: str | None) -> Draft:
        """Like `amend`, but resume from the previous attempt if a `run_id` is given."""
        return ResumableDraft(self.current(), run_id) if run_id else self.amend()

    def publish_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or replace one table in a new release, and return it as stored."""
        draft = self.amend()
        stored_df = draft.write(name, rows)
        draft.publish()
        return stored_df

    def create_if_absent(self, name: str, rows: DataFrame) -> None:
        """Publish a table unless it exists."""
        if name not in self.current().tables:
            self.publish_table(name, rows)

    def publish_tables(self, tables: Mapping[str, DataFrame]) -> Release:
        """Create or replace several tables atomically."""
        draft = self.amend()
        draft.write_all(tables)
        return draft.publish()

    def unused_folders(self) -> list[str]:
        """List directories left by old releases and failed drafts, for a retention job to delete.

        Directories of a draft that may still be published are excluded.
        """
        current = self.current()
        referenced = set(current.attachments.values())
        for table in current.tables.values():
            referenced.update([table.folder, *table.change_folders])
        return [
            f"{self.path}/{folder}"
            for folder in self.root.names("data/*/*")
            if folder not in referenced
            and int(folder.rpartition("/")[2].split("-")[0]) <= current.number
        ]

    def write_files(self, name: str, rows: DataFrame, path: str) -> None:
        """Write a table's data files. Override this to set per-table writer options."""
        rows.write.parquet(path)


def _get_latest_records(versioned_df: DataFrame, table: StoredTable) -> DataFrame:
    return get_latest_records(versioned_df, table.key, [*table.version, _REVISION])


def _get_active_records(versioned_df: DataFrame, table: StoredTable) -> DataFrame:
    return (
        _get_latest_records(versioned_df, table)
        .where(f"{_DELETED} IS NOT TRUE")
        .drop(_REVISION, _DELETED)
    )


def _numbered_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _find_last_file_number(folder: Folder) -> int:
    """Find the last file number by exponential search. Files are numbered from 1 without gaps."""
    upper_bound = 1
    while folder.holds(_numbered_file_name(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda n: not folder.holds(_numbered_file_name(n)),
    )
