"""Profile the paths and types in stored JSON payloads to detect schema drift in API responses."""

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.schemas import DATE, LONG, TEXT, columns

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNTS_SCHEMA = columns(
    run_date=DATE, json_path=TEXT, json_type=TEXT, occurrences=LONG, searches=LONG
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_paths_and_types(payload: str) -> list[tuple[str, type]]:
    """Return the path and type of every value in a payload, or an empty list for invalid JSON."""
    try:
        nodes = [
            (
                "$",
                json.loads(
                    payload, parse_int=float, parse_constant=_reject_json_constant
                ),
            )
        ]
    except ValueError:
        return []
    except RecursionError:
        raise ValueError(
            f"A payload is nested too deeply to profile: {payload[:40]}..."
        ) from None
    for path, value in nodes:
        if type(value) is dict:
            nodes.extend([(f"{path}.{key}", child) for key, child in value.items()])
        elif type(value) is list:
            nodes.extend([(f"{path}[]", child) for child in value])
    return [(path, type(value)) for path, value in nodes]


def _count_paths_in_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    occurrences = defaultdict(Counter)
    search_counts = defaultdict(Counter)
    for run_date, payload in zip(
        batch["run_date"].to_pylist(), batch["raw_payload"].to_pylist()
    ):
        path_types = _extract_paths_and_types(payload)
        occurrences[run_date].update(path_types)
        search_counts[run_date].update(set(path_types))
    for run_date, counts in occurrences.items():
        for (path, py_type), count in counts.items():
            utf8_path = path.encode(errors="replace").decode()
            yield run_date, utf8_path, _JSON_TYPES[py_type], count, search_counts[
                run_date
            ][path, py_type]


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Return counts and the run date range for each JSON path and type, at any nesting depth.

    Spark's built-in functions cannot recurse, so payloads are traversed in Python. Only the partial
    counts for each Arrow batch are returned to Spark for final aggregation.
    """
    schema = to_arrow_schema(_COUNTS_SCHEMA)

    def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                dict(zip(schema.names, row)) for row in _count_paths_in_batch(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        raw.select("run_date", "raw_payload")
        .mapInArrow(count_paths, _COUNTS_SCHEMA)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("searches").alias("searches"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )
