"""Insert-only loading of the raw table. The first record per ID is kept and never updated."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    current_timestamp,
    desc,
    lit,
    xxhash64,
)

from farelake.functions.identifiers import search_id
from farelake.operators.keys import distinct_dates, first_per_key
from farelake.operators.planning import pending_searches
from farelake.operators.responses import to_raw_records
from farelake.operators.validation import (
    filter_accepted_records,
    has_long_code,
    validate_batches,
)
from farelake.schemas import LONG, SEARCH_KEY
from farelake.sources.database import Database
from farelake.sources.folders import Folder
from farelake.sources.scratch import Scratch, cached, materialize
from farelake.sources.tables import ConcurrentWriteError, Snapshot, Table
from farelake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Validated IDs have at most 32 characters, so this limit caps the broadcast at about 100 MB.
MAX_BROADCAST_IDS = 1_000_000


def _exclude_existing_ids(
    batch: DataFrame, stored: DataFrame, batch_size: int
) -> DataFrame:
    """Return the batch rows whose ID is not in `stored`. Only the ID column of `stored` is read.

    For a small batch, its IDs are broadcast instead of the history's, so neither side is shuffled.
    All dates are scanned because a submitted record's ID may collide with that of any other search.
    """
    if batch_size > MAX_BROADCAST_IDS:
        return batch.join(stored, "search_id", "left_anti")
    batch_ids = broadcast(batch.select("search_id"))
    existing_ids = stored.select("search_id").join(batch_ids, "search_id", "left_semi")
    return batch.join(broadcast(existing_ids), "search_id", "left_anti")


def insert_new_records(
    raw_table: Table,
    records: DataFrame,
    order_by: Sequence[Column | str],
    payloads: DataFrame | None = None,
) -> int:
    """Atomically insert the first record for each new ID. `records` must already be validated.

    Records are deduplicated on narrow columns before their payloads are joined back. They may be
    the output of `replace_payload_with_hash` if `payloads` is passed separately. If there is no
    `pulled_at` column, it defaults to the load time.

    Returns the number of rows inserted. On a concurrent write, the batch is rechecked against the
    other loader's rows and the write is retried, so IDs stay unique without locking.
    """
    if payloads is None:
        records, payloads = replace_payload_with_hash(records), records
    with cached(first_per_key(records, ["search_id"], order_by)) as batch:
        batch_size = batch.count()
        if batch_size == 0:
            return 0
        while True:
            base_snapshot = raw_table.snapshot()
            new_rows = with_payload(
                _exclude_existing_ids(batch, raw_table.read(base_snapshot), batch_size),
                payloads,
            )
            if "pulled_at" not in new_rows.columns:
                new_rows = new_rows.withColumn("pulled_at", current_timestamp())
            try:
                return raw_table.append_if_any(new_rows, base_snapshot)
            except ConcurrentWriteError:
                log.info("Another load finished first; checking the batch again")


def replace_payload_with_hash(records: DataFrame) -> DataFrame:
    """Replace the payload with a hash, which `with_payload` uses as a join key to restore it."""
    return records.withColumn("payload_hash", xxhash64("raw_payload")).drop(
        "raw_payload"
    )


def with_payload(winners: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads back onto deduplicated records, dropping duplicate payload deliveries."""
    key = ["search_id", "payload_hash"]
    hashed_payloads = payloads.select(
        "search_id", xxhash64("raw_payload").alias(key[1]), "raw_payload"
    )
    return first_per_key(hashed_payloads.join(winners, key), key, ["source_id"])


def _require_no_history(warehouse: Warehouse) -> None:
    if warehouse.raw.snapshot().version:
        raise ValueError(
            "The raw table already has a history; load further searches instead"
        )


def to_imported_records(searches: DataFrame) -> DataFrame:
    """Convert historical searches to raw table rows.

    `source_id` is null because they have no source response or record.
    """
    return searches.withColumn("source_id", lit(None).cast(LONG))


def import_history(warehouse: Warehouse, searches: DataFrame) -> int:
    """Copy historical searches unchanged into a new raw table with a lookup-optimized layout."""
    _require_no_history(warehouse)
    return warehouse.raw.append_if_any(to_imported_records(searches), Snapshot())


def import_from_database(
    warehouse: Warehouse, database: Database, table: str = "raw.flight_searches"
) -> int:
    """Copy missing searches unchanged from a database table into raw and return the row count.

    The import can be rerun to catch up and never modifies the source. IDs are compared first, then
    payloads are read starting from the earliest missing row, based on the serial `id` column.
    """
    source_ids = database.read(table, "id").select("id", "search_id")
    missing_ids = source_ids.join(warehouse.raw.read(), "search_id", "left_anti")
    (start_id,) = missing_ids.agg(F.min("id")).first()
    inserted_count = 0
    if start_id is not None:
        source_rows = database.read(table, "id", start_id).withColumnRenamed(
            "id", "source_id"
        )
        with Scratch() as scratch:
            inserted_count = insert_new_records(
                warehouse.raw, scratch.materialize(source_rows), ["source_id"]
            )
    log.info("Imported %d searches", inserted_count)
    return inserted_count


def register_history_archive(warehouse: Warehouse, archive: Folder) -> None:
    """Initialize a new raw table from a Parquet archive of historical searches without copying it.

    The archive is only read and must not change. Call this before initializing the layers.
    """
    _require_no_history(warehouse)
    if not archive.exists():
        raise FileNotFoundError(archive.path)
    if warehouse.spark.catalog.tableExists(warehouse.raw.catalog_name):
        raise ValueError("The raw table is set up already; import the history instead")
    warehouse.raw.adopt(archive)


@dataclass(frozen=True)
class BatchLoadResult:
    """Result of a batch load: the inserted row count and the rejected batches."""

    inserted: int
    rejected: DataFrame


def load_batches(
    warehouse: Warehouse, records: DataFrame, newest_first: bool = False
) -> BatchLoadResult:
    """Load all submitted batches in one pass, with the same result as loading them sequentially.

    One invalid record rejects its entire batch. Other batches can still insert the same IDs.
    """
    rejected = materialize(validate_batches(records).filter("rejected"))
    accepted = filter_accepted_records(records, rejected).withColumnRenamed(
        "record_id", "source_id"
    )
    batch_order = desc("batch_id") if newest_first else asc("batch_id")
    inserted_count = insert_new_records(
        warehouse.raw, accepted.drop("pulled_at"), [batch_order, "source_id"]
    )
    log.info(
        "Inserted %d searches and rejected %d batches", inserted_count, rejected.count()
    )
    return BatchLoadResult(inserted_count, rejected.drop("rejected"))


def quarantine_rows(table: Table, df: DataFrame, key: str) -> None:
    """Append rows to a quarantine table, deduplicating on `key` and skipping existing keys."""
    if not df.isEmpty():
        new_rows = first_per_key(df, [key], [key]).join(table.read(), key, "left_anti")
        quarantined_count = table.append_if_any(new_rows)
        log.info("Set %d rows aside in %s", quarantined_count, table.folder.path)


def load_responses(warehouse: Warehouse, responses: DataFrame) -> int:
    """Insert the first usable response for each new search, including late-arriving responses.

    Responses whose airport code is too long are quarantined in `long_codes`. Returns the number of
    rows inserted.
    """
    payloads = responses.select(
        search_id().alias("search_id"), col("body").alias("raw_payload")
    )
    quarantine_rows(
        warehouse.long_codes,
        to_raw_records(responses.filter(has_long_code())),
        "source_id",
    )
    records = replace_payload_with_hash(
        to_raw_records(responses.filter(~has_long_code()))
    )
    deduplicated = first_per_key(records, SEARCH_KEY, ["source_id"])
    pending = pending_searches(
        deduplicated, warehouse.scan_raw(distinct_dates(responses))
    )
    inserted_count = insert_new_records(warehouse.raw, pending, ["source_id"], payloads)
    log.info("Inserted %d searches", inserted_count)
    return inserted_count


def quarantine_bad_lines(warehouse: Warehouse, parsed_lines: DataFrame) -> None:
    """Write malformed landing lines to the `bad_lines` quarantine table."""
    quarantine_rows(
        warehouse.bad_lines,
        parsed_lines.filter("NOT is_good").select("bad_line"),
        "bad_line",
    )


def load_lines(warehouse: Warehouse, parsed_lines: DataFrame) -> int:
    """Load valid landing lines and quarantine the malformed ones."""
    quarantine_bad_lines(warehouse, parsed_lines)
    return load_responses(warehouse, parsed_lines.filter("is_good"))
