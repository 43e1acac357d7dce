"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark writes each change to a hidden draft folder. A single rename to `version=<next>` publishes it,
along with a commit file listing the active versions for each date partition. Partial writes are
therefore never visible, and only one of two writers starting from the same version can publish.
This requires a file system with atomic renames. Published files are immutable.
"""

import bisect
import dataclasses
import functools
import json
import threading
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.types import StructType

from farelake.functions.times import on_dates
from farelake.schemas import LONG, columns
from farelake.sources import catalog
from farelake.sources.folders import Folder

VERSION_COLUMN = "version"

# Called with the table name and the written rows before publishing. Raise to abort the write.
AuditHook = Callable[[str, DataFrame], None]

_DRAFT_DIR = "_draft"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CATALOG_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer published first. Nothing was changed; reload the snapshot and retry."""


class VersionRange(NamedTuple):
    """A partition's first and last active versions, and the number of writes in that range."""

    first: int
    last: int
    writes: int


class ExpirationResult(NamedTuple):
    """Expired paths that were `deleted`, and those from earlier runs, which are only `listed`."""

    deleted: list[str]
    listed: list[str]


@dataclass(frozen=True)
class Snapshot:
    """A published table state: each partition's version range and the initial `archive`, if any.

    Its size grows with the number of dates, not the number of writes. `progress` is the writer's
    source offset, such as a micro-batch ID. It is committed atomically with the rows, so a restart
    can neither skip nor duplicate them.
    """

    version: int = 0
    spans: Mapping[str, VersionRange] = field(default_factory=dict)
    archive: str | None = None
    progress: int | None = None
    published_at: float = 0.0
    last_replacement: int = 0

    @property
    def dates(self) -> list[date]:
        """The partition dates of a partitioned table, in ascending order."""
        return sorted(map(date_of, self.spans))


@dataclass(frozen=True)
class Table:
    """A versioned table stored in `folder`, optionally partitioned by a non-null date column.

    With `sort_by`, rows are rebalanced into evenly sized files and sorted within them. This spreads
    skewed dates across tasks and lets lookups on those columns skip most of each file.

    With a `database`, the table is exposed to SQL as a view that excludes its `private` columns.

    For optimistic concurrency control, pass the snapshot the rows were derived from as a write's
    `base_snapshot`. The write raises `ConcurrentWriteError` if that snapshot is stale.
    """

    folder: Folder
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    database: str | None = None
    audit: AuditHook | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    private: Collection[str] = ()
    _made: set[str] = field(default_factory=set, repr=False, compare=False)

    @property
    def name(self) -> str:
        return self.folder.name

    @property
    def catalog_name(self) -> str:
        """The table's qualified SQL name. Requires a `database`."""
        return catalog.quote_identifier(self.database, self.name)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so exponential search finds it."""

        def is_missing(version: int) -> bool:
            return not self.folder.has(f"{VERSION_COLUMN}={version}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        first_missing = bisect.bisect(
            range(upper_bound), False, upper_bound // 2 + 1, key=is_missing
        )
        return self._snapshot_of(first_missing - 1)

    def read(
        self,
        snapshot: Snapshot | None = None,
        dates: Collection[date] | None = None,
        after_version: int = 0,
    ) -> DataFrame:
        """Read a snapshot, defaulting to the latest. Later writes do not affect the result.

        Folders outside `dates`, or written at or before `after_version`, are pruned before listing.
        """
        snapshot = snapshot or self.snapshot()
        df = self._rows(
            self._load(self.folder, self._folders(snapshot, dates, after_version)),
            snapshot,
        )
        if not snapshot.archive or after_version:
            return df
        archive_df = self._reader().schema(self.schema).load(snapshot.archive)
        if dates is not None:
            archive_df = archive_df.filter(on_dates(dates, self.partition_by))
        return df.unionByName(archive_df)

    def reads_as_stored(self, snapshot: Snapshot) -> bool:
        """Return whether reading a snapshot yields exactly the rows stored in its folders."""
        return not snapshot.archive

    def stored(self, besides: Snapshot | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones, with their `version` (null for drafts).

        Folders that belong to the `besides` snapshot are excluded.
        """
        version_folders = [
            self.folder / name for name in self.folder.names(f"{VERSION_COLUMN}=")
        ]
        data_folders = {
            f"{v.name}/{part}".rstrip("/")
            for v in version_folders
            for part in self._parts(v)
        }
        folders = sorted(
            data_folders.difference(self._folders(besides) if besides else ())
        )
        drafts = [self.folder / name for name in self.folder.names(_DRAFT_DIR)]
        draft_dfs = [self._load(draft, self._parts(draft)) for draft in drafts]
        return functools.reduce(
            DataFrame.unionByName, draft_dfs, self._load(self.folder, folders)
        )

    def adopt(self, archive: Folder) -> Snapshot:
        """Initialize a new table from existing files, which are read in place."""
        return self._publish(self._new_draft(), [], Snapshot(archive=archive.path))

    def append(
        self,
        df: DataFrame,
        base_snapshot: Snapshot | None = None,
        progress: int | None = None,
    ) -> Snapshot:
        """Append rows and return the new snapshot."""
        return self._publish(*self._write_draft(df), base_snapshot, progress)

    def append_if_any(
        self, df: DataFrame, base_snapshot: Snapshot | None = None
    ) -> int:
        """Append rows and return the row count. Empty input does not create a new version."""
        draft, partitions = self._write_draft(df)
        row_count = self._load(draft, partitions).count()
        if row_count:
            self._publish(draft, partitions, base_snapshot)
        else:
            draft.delete()
        return row_count

    def replace(self, df: DataFrame, progress: int | None = None) -> Snapshot:
        """Overwrite all rows and the stored `progress`."""
        return self._publish(*self._write_draft(df), None, progress, lambda part: False)

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[date],
        base_snapshot: Snapshot | None = None,
    ) -> Snapshot:
        """Overwrite the partitions for `dates` with `df`, which may itself read from them."""
        base_snapshot = base_snapshot or self.snapshot()
        write_result = self._write_draft(df)
        return self._publish(
            *write_result,
            base_snapshot,
            base_snapshot.progress,
            lambda part: date_of(part) not in dates,
        )

    def register(self) -> None:
        """Register the table in the catalog if needed and point it at the latest snapshot.

        New partitions are first added to an external table. A single statement then updates the
        view, so SQL readers see either the old snapshot or the new one, never a mix.
        """
        spark = self.folder.spark
        select_list = ", ".join(
            name for name in self.schema.names if name not in self.private
        )
        with _CATALOG_LOCK:
            latest = self.snapshot()
            self.folder.create()
            catalog.create_database(self.database, self.folder / "..")
            partition_cols = [VERSION_COLUMN, *self._partitions]
            registered_version = catalog.create_table(
                self._files, self.folder, self._file_schema, partition_cols
            )
            if registered_version < latest.version:
                new_folders = self._folders(latest, after_version=registered_version)
                catalog.add_partitions(spark, self._files, new_folders, latest.version)
            version_filter = f"{VERSION_COLUMN} <= {latest.version}"
            if latest.last_replacement:
                version_filter += (
                    f" AND {VERSION_COLUMN} >= {self._first_version_sql(latest)}"
                )
            query = self._rows_sql(
                select_list,
                f"(SELECT * FROM {self._files} WHERE {version_filter})",
                latest,
            )
            if latest.archive:
                archive_table = catalog.quote_identifier(
                    self.database, f"{self.name}_archive"
                )
                catalog.create_table(
                    archive_table, Folder(spark, latest.archive), self.schema
                )
                query += f" UNION ALL SELECT {select_list} FROM {archive_table}"
            catalog.publish_view(spark, self.catalog_name, query)

    def expire(self, grace: timedelta) -> ExpirationResult:
        """Expire data that has been superseded or left unpublished for at least `grace`.

        Only data written by this instance is deleted. Paths from other runs are listed for the
        storage owner to remove. The grace period must exceed the longest read or write.
        """
        cutoff = time.time() - grace.total_seconds()
        superseded = self._replaced_by(cutoff)
        if superseded and self.database:
            self.register()
            catalog.drop_partitions(self.folder.spark, self._files, superseded)
        if not self.partition_by:
            superseded = [
                f"{root}/{n}"
                for root in superseded
                for n in _list_data_entries(self.folder / root)
            ]
        drafts = self.folder.names(_DRAFT_DIR)
        stale_drafts = [
            name for name in drafts if (self.folder / name).modified_at() <= cutoff
        ]
        result = ExpirationResult([], [])
        for name in [*superseded, *stale_drafts]:
            expired = self.folder / name
            if name.split("/")[0] in self._made:
                expired.delete()
                result.deleted.append(expired.path)
            else:
                result.listed.append(expired.path)
        return result

    @property
    def _partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def _files(self) -> str:
        return catalog.quote_identifier(self.database, f"{self.name}_files")

    @property
    def _file_schema(self) -> StructType:
        return StructType([*self.schema, *columns(**{VERSION_COLUMN: LONG})])

    def _rows(self, stored: DataFrame, snapshot: Snapshot) -> DataFrame:
        return stored.selectExpr(*self.schema.names)

    def _rows_sql(self, select_list: str, stored: str, snapshot: Snapshot) -> str:
        return f"SELECT {select_list} FROM {stored}"

    def _to_store(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _first_version_sql(self, snapshot: Snapshot) -> str:
        """Return SQL for the first active version of a row's partition, or null if it has none."""
        if not snapshot.spans:
            return "NULL"
        if not self.partition_by:
            return str(snapshot.spans[""].first)
        pairs = ", ".join(
            f"DATE'{date_of(part)}', {span.first}"
            for part, span in snapshot.spans.items()
        )
        return f"map({pairs})[{self.partition_by}]"

    def _snapshot_of(self, version: int) -> Snapshot:
        if not version:
            return Snapshot()
        commit = json.loads(
            self.folder.read_text(
                f"{VERSION_COLUMN}={version}/{_commit_file_name(version)}"
            )
        )
        spans = {
            part: VersionRange(*span) for part, span in commit.pop("spans").items()
        }
        return Snapshot(spans=spans, **commit)

    def _folders(
        self,
        snapshot: Snapshot,
        dates: Collection[date] | None = None,
        after_version: int = 0,
    ) -> list[str]:
        load_snapshot = functools.cache(self._snapshot_of)
        return [
            _folder_name(version, part)
            for part, (first, last, _) in snapshot.spans.items()
            if dates is None or date_of(part) in dates
            for version in range(max(first, after_version + 1), last + 1)
            if version in (first, last)
            or load_snapshot(version).spans[part].last == version
        ]

    def _replaced_by(self, cutoff: float) -> list[str]:
        """Return the folders that still contain data but were superseded as of `cutoff`."""
        versions = range(1, self.snapshot().version + 1)
        cutoff_version = bisect.bisect(
            versions, cutoff, key=lambda v: self._snapshot_of(v).published_at
        )
        cutoff_snapshot = self._snapshot_of(cutoff_version)
        return [
            _folder_name(version, part)
            for version in range(1, cutoff_snapshot.last_replacement)
            for part in self._parts(self.folder / f"{VERSION_COLUMN}={version}")
            if part not in cutoff_snapshot.spans
            or version < cutoff_snapshot.spans[part].first
        ]

    def _parts(self, root: Folder) -> list[str]:
        """List the partitions with data in a draft or version. Unpartitioned data has an empty name."""
        names = _list_data_entries(root)
        return names if self.partition_by or not names else [""]

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format(self.file_format).options(**self.options)

    def _load(self, root: Folder, folders: Sequence[str]) -> DataFrame:
        reader = self._reader().schema(self._file_schema)
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return reader.load([]).limit(0)
        return reader.load(
            [f"{root.path}/{name}" for name in folders], basePath=root.path
        )

    def _new_draft(self) -> Folder:
        self.folder.require_atomic_renames()
        draft = self.folder.fresh(_DRAFT_DIR)
        self._made.add(draft.name)
        return draft

    def _write_draft(self, df: DataFrame) -> tuple[Folder, list[str]]:
        draft = self._new_draft()
        df = self._to_store(df)
        partition_cols = self._partitions
        if self.sort_by:
            df = df.hint("rebalance", *partition_cols)
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.save(
            draft.path, self.file_format, partitionBy=partition_cols, **self.options
        )
        partitions = self._parts(draft)
        if f"{self.partition_by}={_NULL_PARTITION}" in partitions:
            raise ValueError(f"Every row of {self.name} needs a {self.partition_by}")
        if self.audit:
            self.audit(
                self.name, self._load(draft, partitions).selectExpr(*self.schema.names)
            )
        return draft, partitions

    def _publish(
        self,
        draft: Folder,
        partitions: Sequence[str],
        base_snapshot: Snapshot | None,
        progress: int | None = None,
        keep_partition: Callable[[str], bool] | None = None,
    ) -> Snapshot:
        """Commit the draft as a new version, dropping existing partitions that fail `keep_partition`."""
        while True:
            previous = base_snapshot or self.snapshot()
            if keep_partition and previous.archive:
                raise ValueError(
                    f"{self.name} began with an archive, so rows can only be added"
                )
            snapshot = _build_next_snapshot(
                previous, partitions, progress, keep_partition
            )
            draft.write_text(
                _commit_file_name(snapshot.version),
                json.dumps(dataclasses.asdict(snapshot)),
            )
            target = self.folder / f"{VERSION_COLUMN}={snapshot.version}"
            if draft.rename_if_free(target):
                break
            if base_snapshot:
                draft.delete()
                raise ConcurrentWriteError(f"{self.name} was changed by another writer")
        self._made.add(target.name)
        if self.database:
            self.register()
        return snapshot


def _build_next_snapshot(
    previous: Snapshot,
    partitions: Sequence[str],
    progress: int | None,
    keep_partition: Callable[[str], bool] | None,
) -> Snapshot:
    version = previous.version + 1
    spans = {
        part: span
        for part, span in previous.spans.items()
        if not keep_partition or keep_partition(part)
    }
    for part in partitions:
        first, _, writes = spans.get(part, VersionRange(version, version, 0))
        spans[part] = VersionRange(first, version, writes + 1)
    return Snapshot(
        version,
        spans,
        previous.archive,
        previous.progress if progress is None and not keep_partition else progress,
        max(time.time(), previous.published_at),
        version if keep_partition else previous.last_replacement,
    )


def _commit_file_name(version: int) -> str:
    return f"_published-{version}.json"


def _folder_name(version: int, part: str) -> str:
    return f"{VERSION_COLUMN}={version}/{part}".rstrip("/")


def _list_data_entries(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def date_of(part: str) -> date:
    """Parse the date from a partition name."""
    return date.fromisoformat(part.rsplit("=", 1)[1])
