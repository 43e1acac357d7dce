"""Streaming ingestion of responses from the landing folder into the raw table."""

from pyspark.sql.streaming import DataStreamWriter

from farelake.plans.loading import load_lines
from farelake.sources.folders import Folder
from farelake.sources.landing import TEXT_OPTIONS, parse_lines
from farelake.sources.warehouse import Warehouse
from farelake.streaming.running import foreach_batch


def stream_ingest(landing_dir: Folder, warehouse: Warehouse) -> DataStreamWriter:
    """Load each new JSON Lines file under `landing_dir`.

    Rows are deduplicated against the raw table rather than streaming state, so ids never expire
    and reprocessing a file is idempotent.

    Each micro-batch reads all available files, with no size limit. A limit would split batches by
    file timestamp, which is unrelated to response id order, so a later response could be stored
    for a search in place of an earlier one.
    """
    lines_df = parse_lines(
        landing_dir.spark.readStream.options(**TEXT_OPTIONS).text(landing_dir.path)
    )
    return foreach_batch(
        lines_df, lambda batch_df, batch_id: load_lines(warehouse, batch_df)
    )
