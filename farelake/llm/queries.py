"""Predefined corpus queries that take a Spark session and a directory of input tables.

Each query applies one operator to a whole table. Large outputs are reduced to digests so that runs
can be compared. Tokenizer files are read from the directory set in `TOKENIZER_DIR`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from farelake.llm.approximate_search import approximate_neighbours
from farelake.llm.chats import format_chats
from farelake.llm.documents import text_or_empty
from farelake.llm.exact_search import quantize, top_inner_products
from farelake.llm.identifiers import SEED_KINDS
from farelake.llm.licenses import scan_licenses
from farelake.llm.line_dedup import drop_shared_lines
from farelake.llm.packing import PackingConfig, pack, explode_pieces
from farelake.llm.personal_data import find_personal_data
from farelake.llm.quality import select_by_labels
from farelake.llm.simhash import near_duplicate_groups
from farelake.llm.tokenization import decode, encode
from farelake.llm.vocabulary import Vocabulary

NEIGHBOURS = 5
QUERY_EVERY = 50
QUANTIZATION_SCALE = 256
PACKING = PackingConfig(end_id=1, capacity=2048)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_vocabulary(filename: str) -> Vocabulary:
    return Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], filename)))


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % QUERY_EVERY == 0)


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 5 neighbours by cosine similarity for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        _select_query_vectors(embeddings), embeddings, NEIGHBOURS
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product for every 50th quantized embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.withColumn(
        "embedding", quantize(col("embedding"), QUANTIZATION_SCALE)
    )
    return top_inner_products(_select_query_vectors(quantized), quantized, NEIGHBOURS)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = _load_vocabulary("word_bpe_49k.json")
    encoded = encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    decoded = decode(encoded.withColumn("ids_sha256", sha2("ids", 256)), vocabulary)
    digest = sha2("text", 256).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", digest)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its seed identifier spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in SEED_KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping any that are a prefix of another."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    spans = transform(
        "loss_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return chats.withColumn("loss_spans", array_join(spans, ","))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches, their positions and detected notices."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether quality resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_labels(docs, labels).select("doc_id", "log_weight", "selected")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with its position, token ids and checksum."""
    pieces = explode_pieces(pack(docs, _load_vocabulary("byte_bpe_50k.json"), PACKING))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the 2,048-token training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the rest."""
    deduplicated = drop_shared_lines(read_table(spark, data_dir, "documents"))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
