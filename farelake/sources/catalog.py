"""Catalog DDL helpers that let analysts query the layers by name in SQL."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farelake.sources.folders import Folder

_REGISTERED_VERSION_PROPERTY = "farelake.listedVersion"


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted, multi-part SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(name: str, folder: Folder) -> None:
    """Create a database if it does not exist."""
    location = _quote_literal(folder.path)
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {location}"
    )


def create_table(
    name: str, folder: Folder, schema: StructType, partition_cols: Sequence[str] = ()
) -> int:
    """Create an external Parquet table if needed and return its last registered version.

    Raises `ValueError` if a table with the same name exists at a different location.
    """
    spark = folder.spark
    if not spark.catalog.tableExists(name):
        columns_ddl = ", ".join(
            f"{quote_identifier(c.name)} {c.dataType.simpleString()}" for c in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(folder.path)}"
        )
        return 0
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    if (
        "Location" not in details
        or Folder(spark, details["Location"]).path != folder.path
    ):
        raise ValueError(f"{name} already exists and is not stored in {folder.path}")
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    return int(properties.get(_REGISTERED_VERSION_PROPERTY, 0))


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(f"{key} = {_quote_literal(value)}" for key, value in pairs)
        + ")"
    )


def add_partitions(
    spark: SparkSession, name: str, folders: Sequence[str], version: int
) -> None:
    """Add partition folders, such as `a=1/b=2`, to a table and record `version` as registered."""
    if folders:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, folders))}"
        )
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_REGISTERED_VERSION_PROPERTY}' = '{version}')"
    )


def drop_partitions(spark: SparkSession, name: str, folders: Sequence[str]) -> None:
    """Drop partitions from an external table without deleting their files."""
    spark.sql(
        f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_spec, folders))}"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view or redefine it atomically. CREATE OR REPLACE would briefly drop it."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE OR REPLACE"
    spark.sql(f"{command} VIEW {name} AS {query}")
