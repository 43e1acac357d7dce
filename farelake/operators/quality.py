"""Declarative data quality checks on arbitrary tables, combined into one report."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from farelake.schemas import BOOLEAN, LONG, SEARCH_KEY, SERIES_KEY, TEXT, columns
from farelake.sources.scratch import materialize

NOT_NULL = "not_null"
UNIQUE = "unique"

QUALITY_REPORT_SCHEMA = columns(
    table_name=TEXT,
    column_name=TEXT,
    check_name=TEXT,
    failures=LONG,
    passed=BOOLEAN,
    rows_checked=LONG,
)


class QualityCheck(NamedTuple):
    table: str
    column: str
    kind: str = NOT_NULL

    def __str__(self) -> str:
        return f"{self.kind}({self.table}.{self.column})"


# Columns that must not be null, by table.
_REQUIRED_COLUMNS_BY_TABLE = {
    "flight_searches": ["search_id", *SEARCH_KEY, "raw_payload"],
    "stg_flights": ["search_id", *SERIES_KEY, "airline", "price_usd"],
    "cheapest_routes": [*SERIES_KEY, "price_usd", "price_rank"],
    "price_trends": [*SEARCH_KEY, "avg_price_usd"],
}
STANDARD_CHECKS = (
    QualityCheck("flight_searches", "search_id", UNIQUE),
    *(
        QualityCheck(table, column)
        for table, names in _REQUIRED_COLUMNS_BY_TABLE.items()
        for column in names
    ),
)


class DataQualityError(RuntimeError):
    """Raised when any data quality check fails. The message lists all failed checks."""


@dataclass(frozen=True)
class QualityReport:
    """The results of a quality run: one row per check, plus the checks that failed."""

    rows: DataFrame
    failed: tuple[QualityCheck, ...]

    def error(self) -> DataQualityError:
        return DataQualityError("Failed checks: " + ", ".join(map(str, self.failed)))

    def raise_if_failed(self) -> None:
        if self.failed:
            raise self.error()


def check_not_null(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count nulls per column in one scan, returning column_name, failures and rows_checked."""
    null_counts = [
        struct(lit(name).alias("column_name"), count_if(isnull(name)).alias("failures"))
        for name in dict.fromkeys(column_names)
    ]
    totals = df.agg(
        array(*null_counts).alias("counts"), count("*").alias("rows_checked")
    )
    return totals.select(inline("counts"), "rows_checked")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(col(column).alias("value")).agg(count("*").alias("n_records"))
    return counts.withColumn(
        "is_repeated", col("value").isNotNull() & (col("n_records") > 1)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `value` with its count, `n_records`."""
    return _value_counts(df, column).filter("is_repeated").drop("is_repeated")


def _count_duplicate_values(
    df: DataFrame, column_names: Sequence[str], full_table: DataFrame | None
) -> DataFrame:
    def summarize_column(name: str) -> DataFrame:
        values = df.select(name)
        if full_table is not None:
            null_values = values.filter(isnull(name))
            values = (
                full_table.select(name)
                .join(values, name, "left_semi")
                .union(null_values)
            )
        return _value_counts(values, name).agg(
            lit(name).alias("column_name"),
            count_if("is_repeated").alias("failures"),
            coalesce(F.sum("n_records"), lit(0)).alias("rows_checked"),
        )

    return functools.reduce(
        DataFrame.unionByName, map(summarize_column, dict.fromkeys(column_names))
    )


def quality_report(
    tables: Mapping[str, DataFrame],
    checks: Sequence[QualityCheck] = STANDARD_CHECKS,
    wholes: Mapping[str, DataFrame] | None = None,
) -> QualityReport:
    """Run all checks without stopping on failures or modifying the tables.

    If `tables` are subsets of the full tables in `wholes`, their values are checked for uniqueness
    against the full tables.
    """

    def count_failures(table: str, kind: str, column_names: Sequence[str]) -> DataFrame:
        if kind == NOT_NULL:
            return check_not_null(tables[table], column_names)
        return _count_duplicate_values(
            tables[table], column_names, wholes[table] if wholes else None
        )

    supported_kinds = (NOT_NULL, UNIQUE)
    invalid_checks = [
        str(c) for c in checks if c.table not in tables or c.kind not in supported_kinds
    ]
    if invalid_checks or not checks:
        raise ValueError(
            f"Need at least one check, all of known tables and kinds: {invalid_checks}"
        )
    grouped_columns: dict[tuple[str, str], list[str]] = {}
    for check in checks:
        grouped_columns.setdefault((check.table, check.kind), []).append(check.column)
    results = [
        count_failures(table, kind, column_names).select(
            lit(table).alias("table_name"),
            "column_name",
            lit(kind).alias("check_name"),
            "failures",
            (col("failures") == 0).alias("passed"),
            "rows_checked",
        )
        for (table, kind), column_names in grouped_columns.items()
    ]
    report_df = materialize(functools.reduce(DataFrame.unionByName, results))
    failed = (
        report_df.filter("NOT passed")
        .select("table_name", "column_name", "check_name")
        .collect()
    )
    return QualityReport(report_df, tuple(sorted(QualityCheck(*row) for row in failed)))
