"""Detect and redact personal data (PII) using bootstrapped context patterns.

Emails, IP addresses, card numbers and phone numbers that pass format validation are the seeds. The
surrounding words form patterns, and patterns and their identifiers form a bipartite graph. A
pattern is accepted if most of its identifiers are known to be of one kind. That kind propagates to
its other identifiers, which can in turn qualify more patterns (Agichtein and Gravano, 2000).

The texts are scanned once for mentions. The graph stores hashes of identifiers and patterns, so no
personal data is written to shared storage, and duplicate texts add no edges.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    inline_outer,
    lit,
    log1p,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from farelake.llm.documents import ROW_KEY, join_by_row_key, unique_column_name, row_key
from farelake.llm.identifiers import (
    SEED_KINDS,
    Span,
    find_candidate_spans,
    context_patterns,
    find_seed_spans,
)
from farelake.sources.scratch import Scratch, materialize

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for scoring patterns.

    A pattern's confidence for a kind is support / (support + penalty + `prior`). Support is the
    weight of its identifiers of that kind, and the penalty is the weighted total of those of other
    or unknown kinds. Each pass can drift further from the seeds, so `max_passes` caps the number.
    """

    min_confidence: float = 0.6
    prior: float = 3.0
    other_kind_weight: float = 2.0
    unknown_weight: float = 0.25
    max_passes: int = 4

    @property
    def min_identifiers(self) -> float:
        """The fewest identifiers that can reach `min_confidence`, if all are seeds of one kind."""
        return self.prior * self.min_confidence / (1 - self.min_confidence)


def _may_contain_identifier() -> Column:
    """Check for a digit or an at sign. Other texts have no identifiers and can skip Python UDFs."""
    return col("text").rlike("[0-9@]")


def _find_mentions_in_text(text: str) -> list[tuple]:
    seeds = find_seed_spans(text)
    return [
        (*span, text[span.start : span.end], context_patterns(text, span))
        for span in [*seeds, *find_candidate_spans(text, seeds)]
    ]


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate mention, with hashed `identifier` and `patterns`."""

    @arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_find_mentions_in_text(t.as_py()) if t.is_valid else [] for t in texts),
            _MENTIONS_TYPE,
        )

    scanned = docs.where(_may_contain_identifier()).select(
        *row_key(), scan("text").alias("mentions")
    )
    mentions = scanned.select(*ROW_KEY, inline_outer("mentions")).dropna(subset="start")
    hashes = {"identifier": xxhash64("value"), "patterns": transform("patterns", _hash)}
    return mentions.withColumns(hashes).drop("value")


def _hash(value: Column) -> Column:
    return xxhash64(value)


def _select_confident_patterns(
    graph: DataFrame, labelled: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    votes = graph.join(labelled, "identifier", "left").groupBy("pattern", "kind")
    votes = votes.agg(count("*").alias("n"), F.sum("confidence").alias("support"))
    unknown_penalty = col("n") * rules.unknown_weight
    kind_penalty = coalesce(col("support") * rules.other_kind_weight, unknown_penalty)
    stats = votes.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        F.sum(kind_penalty).alias("doubt"),
    )
    support = col("best.support")
    penalty = col("doubt") - support * rules.other_kind_weight + rules.prior
    scored = stats.select(
        "pattern", "best.kind", (support / (support + penalty)).alias("trust")
    )
    return scored.where(F.round("trust", 9) >= rules.min_confidence)


def _infer_identifier_kinds(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each identifier's most likely kind, combining pattern confidences with noisy-OR."""
    error_probability = exp(F.sum(log1p(-col("trust"))))
    kinds = graph.join(patterns, "pattern").groupBy("identifier", "kind")
    kinds = kinds.agg(F.round(1 - error_probability, 9).alias("confidence"))
    best = kinds.groupBy("identifier").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("identifier", "best.kind", "best.confidence")


def _bootstrap_identifiers(
    mentions: DataFrame, rules: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return the `kind` and `confidence` of each seed and each discovered identifier."""
    seeds = (
        mentions.dropna(subset="kind")
        .groupBy("identifier")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = scratch.materialize(seeds.withColumn("confidence", lit(1.0)))
    edges = mentions.select(
        "identifier", explode("patterns").alias("pattern")
    ).distinct()
    frequent = (
        edges.groupBy("pattern").count().where(col("count") >= rules.min_identifiers)
    )
    graph = scratch.materialize(edges.join(frequent, "pattern", "left_semi"))
    labelled, n_discovered = seeds, 0
    for _ in range(rules.max_passes):
        inferred = _infer_identifier_kinds(
            graph, _select_confident_patterns(graph, labelled, rules)
        )
        discovered = scratch.materialize(
            inferred.join(seeds, "identifier", "left_anti")
        )
        labelled = seeds.unionByName(discovered)
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return labelled


def _spans_by_row(
    docs: DataFrame, rules: BootstrapConfig, with_seeds: bool
) -> DataFrame:
    """Return the `ROW_KEY` and sorted `spans` of each row with at least one span."""
    with Scratch() as scratch:
        mentions = scratch.materialize(_extract_mentions(docs))
        labelled = _bootstrap_identifiers(mentions, rules, scratch)
        mentions = mentions.withColumn("is_seed", col("kind").isNotNull())
        seeds = mentions.where("is_seed").withColumn("confidence", lit(1.0))
        discovered = (
            mentions.where(~col("is_seed")).drop("kind").join(labelled, "identifier")
        )
        span = struct("kind", "start", "end", "is_seed", "confidence").alias("span")
        sort_key = struct(
            "start", array_position(lit(list(SEED_KINDS)), col("kind")), span
        )
        spans = sort_array(collect_set(sort_key))["span"].alias("spans")
        pii_mentions = seeds.unionByName(discovered) if with_seeds else discovered
        return materialize(pii_mentions.groupBy(*ROW_KEY).agg(spans))


def find_personal_data(
    docs: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, sorted by start and then in `SEED_KINDS` order.

    A span has `kind`, `start` and `end` (code points, end exclusive), `is_seed` and `confidence`.
    All seeds are reported, and discovered spans never overlap another span.

    Texts are scanned in full. Null or empty texts have no spans. Duplicate rows and null ids are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    spans = _spans_by_row(docs, rules, with_seeds=True)
    with_spans = docs.select("doc_id", *row_key()).join(spans, ROW_KEY, "left")
    return with_spans.select("doc_id", coalesce("spans", array()).alias("spans"))


def _mask_text(text: str, discovered: list[dict]) -> str:
    spans = find_seed_spans(text) + [
        Span(s["start"], s["end"], s["kind"]) for s in discovered
    ]
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(
    docs: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with its kind, such as <EMAIL>.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, are unchanged, as are all other columns and the row count.

    Seeds are detected again map-side, so only the discovered spans are joined to the documents.
    No text is shuffled as long as Spark considers those spans small enough to broadcast.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array, discovered: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), spans.as_py() or [])
            for text, spans in zip(texts, discovered)
        )
        return pa.array(
            (text and _mask_text(text, spans) for text, spans in pairs), pa.string()
        )

    temp_col = unique_column_name(docs, "found")
    masked = mask(when(_may_contain_identifier(), col("text")), col(temp_col)["spans"])
    with_discovered = join_by_row_key(
        docs, _spans_by_row(docs, rules, with_seeds=False), temp_col
    )
    return with_discovered.withColumn("text", coalesce(masked, "text")).drop(temp_col)
