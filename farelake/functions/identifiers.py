"""Deterministic search IDs for idempotent loads."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, md5

from farelake.schemas import SEARCH_KEY


def search_id() -> Column:
    """Return the MD5 hash of the four search key columns, with dates in ISO format.

    Existing IDs were generated without a separator, so the routes (AB, C) and (A, BC) collide.
    Always check whether a search is already stored by its four key columns, never by its ID.
    """
    return md5(concat(*[col(name).cast("string") for name in SEARCH_KEY]))
