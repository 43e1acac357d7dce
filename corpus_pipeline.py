"""Clean raw documents and pack them into training sequences.

Usage: `spark-submit corpus_pipeline.py DATA OUTPUT`.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.llm.documents import revise
from farelake.llm.line_dedup import drop_shared_lines
from farelake.llm.personal_data import redact_personal_data
from farelake.llm.quality import select_by_labels
from farelake.llm.queries import read_table, training_pieces
from farelake.llm.simhash import drop_near_duplicates
from farelake.session import build_session
from farelake.sources.scratch import Scratch, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by resampling towards those labelled as high quality."""
    labels = read_table(spark, sf_dir, "labels")
    return revise(
        docs, lambda texts: select_by_labels(texts, labels).filter(col("selected"))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document containing it."""
    return revise(docs, drop_shared_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each personal identifier with a placeholder for its PII type."""
    return revise(docs, redact_personal_data)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its IDs."""
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Intermediate results are materialized to shared storage, so losing an executor does not
    recompute earlier stages. Each is deleted once the next has been written. The returned
    DataFrame is computed from the last one.
    """
    *initial_stages, last_cleaning_stage, packing_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for stage in initial_stages:
            stage_input, docs = docs, scratch.materialize(stage(spark, docs, sf_dir))
            scratch.release(stage_input)
        return packing_stage(
            spark, materialize(last_cleaning_stage(spark, docs, sf_dir)), sf_dir
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
