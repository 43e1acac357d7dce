"""Helpers for building small corpora. All texts, people and identifiers in these tests are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df

# Names the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc text_hash found keeper copy keep words row spans kind rank score vector group cell high "
    "fingerprint segment content partition key rest is_target n_lines n_tokens ids log_weight "
    "selected"
).split()


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    ).coalesce(3)


def make_documents_df(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def make_embeddings_df(spark, rows, element_type="double"):
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def stored_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def count_row_occurrences(df, *columns):
    """Count the occurrences of each distinct row in a DataFrame."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti".split()
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))
