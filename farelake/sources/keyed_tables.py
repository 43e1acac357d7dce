"""Merge-on-read tables that append row-level changes and resolve them at query time."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.types import StructType

from farelake.operators.keys import distinct_dates
from farelake.schemas import BOOLEAN, columns
from farelake.sources.scratch import cached
from farelake.sources.tables import VERSION_COLUMN, Snapshot, Table, date_of

# Compact a date partition once it reaches this many writes, to keep reads cheap.
MAX_WRITES_PER_DATE = 16

_TOMBSTONE_COLUMN = "is_removed"


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A partitioned table with a unique, non-null `key` that includes the partition date.

    Each revision writes only inserts, updates and tombstones, and reads use the latest row per key.
    Only those changes are ranked on read; a partition's base rows are just anti-joined with them.
    """

    key: Sequence[str]

    def revise(
        self,
        scope: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        progress: int | None = None,
        dates: Collection[date] | None = None,
    ) -> None:
        """Replace the rows that match `scope` on all its columns with the output of `update_fn`.

        Only the partitions for `dates` are scanned, defaulting to the dates in `scope`.
        """
        base_snapshot = self.snapshot()
        with cached(self.matching(scope, base_snapshot, dates)) as old_df:
            new_snapshot = self.append(
                self._changes(old_df, update_fn(old_df)), base_snapshot, progress
            )
        spans = new_snapshot.spans.items()
        if dates_to_compact := [
            date_of(part) for part, span in spans if span.writes >= MAX_WRITES_PER_DATE
        ]:
            self.replace_dates(
                self.read(new_snapshot, dates_to_compact),
                dates_to_compact,
                new_snapshot,
            )

    def matching(
        self,
        scope: DataFrame,
        snapshot: Snapshot | None = None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Return the rows matching `scope`, which `revise` would replace."""
        if dates is None:
            dates = distinct_dates(scope, self.partition_by)
        return self.read(snapshot, dates).join(scope, scope.columns, "left_semi")

    def reads_as_stored(self, snapshot: Snapshot) -> bool:
        return super().reads_as_stored(snapshot) and all(
            span.writes == 1 for span in snapshot.spans.values()
        )

    def _changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        def pack_rows(df: DataFrame, name: str) -> DataFrame:
            return df.to(self.schema).select(
                *self.key, struct(*self.schema.names).alias(name)
            )

        joined_df = pack_rows(old_df, "old").join(
            pack_rows(new_df, "new"), list(self.key), "full"
        )
        changed_df = joined_df.filter(~col("old").eqNullSafe(col("new")))
        row = coalesce("new", "old")
        is_removed = col("new").isNull().alias(_TOMBSTONE_COLUMN)
        return changed_df.select(
            *(row[name].alias(name) for name in self.schema.names), is_removed
        )

    @property
    def _file_schema(self) -> StructType:
        return StructType(
            [*super()._file_schema, *columns(**{_TOMBSTONE_COLUMN: BOOLEAN})]
        )

    def _to_store(self, df: DataFrame) -> DataFrame:
        return df if _TOMBSTONE_COLUMN in df.columns else super()._to_store(df)

    def _rows(self, stored: DataFrame, snapshot: Snapshot) -> DataFrame:
        query = self._rows_sql(", ".join(self.schema.names), "{stored}", snapshot)
        return stored.sparkSession.sql(query, stored=stored)

    def _rows_sql(self, select_list: str, stored: str, snapshot: Snapshot) -> str:
        if all(span.writes == 1 for span in snapshot.spans.values()):
            return super()._rows_sql(select_list, stored, snapshot)
        key_cols = ", ".join(self.key)
        first_version = self._first_version_sql(snapshot)
        changes_sql = (
            f"(SELECT * FROM {stored} WHERE {VERSION_COLUMN} > {first_version})"
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {key_cols} ORDER BY {VERSION_COLUMN} DESC)"
        return f"""
            SELECT {select_list} FROM {stored} LEFT ANTI JOIN {changes_sql} USING ({key_cols})
            WHERE {VERSION_COLUMN} = {first_version}
            UNION ALL
            SELECT {select_list} FROM (SELECT *, {row_number_sql} AS age FROM {changes_sql})
            WHERE age = 1 AND {_TOMBSTONE_COLUMN} IS NOT TRUE
        """
