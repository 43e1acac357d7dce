"""Quality selection by importance resampling (Xie et al., 2023).

Fits two generative models over hashed n-grams: one on known good documents (the target) and one on
the whole corpus. A document's importance weight is its likelihood ratio under the two models. The
Gumbel top-k trick then samples k documents without replacement, in proportion to their weights.
Document text is only scanned, never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from farelake.llm.batches import flatten, iter_batch_slices
from farelake.llm.documents import row_key
from farelake.llm.sampling import hash_sample
from farelake.sources.scratch import Scratch

_BATCH_BYTES = 2 << 20
_BLOCK_BUCKETS = 1 << 14
_HISTOGRAM_BINS = 4096
_STEM_BYTES = (4, 6, 8)
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# The ASCII case bit, set in each of eight bytes.
_LOWERCASE_MASK = np.uint64(0x2020202020202020)
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLANK, _LETTER, _MARK = range(3)
_BYTE_CLASSES = np.array(
    [_LETTER if chr(n).isalnum() else _MARK for n in range(256)], np.uint8
)
_BYTE_CLASSES[:0x21], _BYTE_CLASSES[0x80:] = _BLANK, _LETTER
_ROLES = _UNLABELLED, _TARGET, _UNWANTED = range(3)
# A bucket is discriminative if it is at least this many times as frequent in all labelled text as
# in the target text alone.
_DISCRIMINATIVE_FACTOR = 3


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> np.uint64(32)) * _HASH_MULTIPLIER


def _hashed_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of each unigram, bigram and stem.

    Tokens are case-sensitive runs of either alphanumeric characters or punctuation. All bigrams of
    two identical tokens share a bucket, so repetition is detected regardless of the word. Stems are
    prefixes of longer tokens and let the model generalize to unseen word forms.
    """
    data, offsets = flatten(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != _BLANK)
    starts = boundaries[token_idx]
    lengths = np.diff(boundaries)[token_idx]
    # Hash each token from its first eight bytes, its last eight bytes and its length.
    windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    masks = _PREFIX_MASKS[np.minimum(lengths, 8)]
    heads = windows[starts] & masks
    tails = windows[starts + np.maximum(lengths - 8, 0)] & masks
    unigrams = _mix_hash(_mix_hash(heads) + tails + lengths.view(np.uint64))
    text_idx = np.repeat(np.arange(len(texts)), np.diff(starts.searchsorted(offsets)))
    same_text = text_idx[1:] == text_idx[:-1]
    left = unigrams[:-1][same_text]
    right = unigrams[1:][same_text]
    bigrams = np.where(
        left == right,
        np.uint64(0),
        (left * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER,
    )
    hashes = [unigrams, bigrams]
    text_idx_parts = [text_idx, text_idx[1:][same_text]]
    for stem_length in _STEM_BYTES:
        longer_idx = np.flatnonzero(lengths > stem_length)
        hashes.append(
            _mix_hash(
                (heads[longer_idx] | _LOWERCASE_MASK) & _PREFIX_MASKS[stem_length]
            )
        )
        text_idx_parts.append(text_idx[longer_idx])
    buckets = np.concatenate(hashes) >> np.uint64(64 - bucket_bits)
    return buckets.view(np.int64), np.concatenate(text_idx_parts)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target probability to raw corpus probability, one per n-gram bucket.

    Document weights are normalized to a length of `passage_ngrams` n-grams. Without length
    normalization, long documents would dominate both ends of the ranking.
    """

    log_ratios: np.ndarray
    passage_ngrams: int = 1024

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of the full text, or null if it has no tokens."""
        bucket_bits = len(self.log_ratios).bit_length() - 1

        @arrow_udf("double")
        def mean_log_ratio(texts: pa.Array) -> pa.Array:
            totals, counts = np.zeros((2, len(texts)))
            for batch_slice in iter_batch_slices(texts, _BATCH_BYTES):
                buckets, text_idx = _hashed_ngrams(texts[batch_slice], bucket_bits)
                n_texts = batch_slice.stop - batch_slice.start
                totals[batch_slice] = np.bincount(
                    text_idx, self.log_ratios[buckets], n_texts
                )
                counts[batch_slice] = np.bincount(text_idx, minlength=n_texts)
            return pa.array(totals / np.maximum(counts, 1), mask=counts == 0)

        return mean_log_ratio(text) * self.passage_ngrams


def _bucket_counts(docs: DataFrame, roles: DataFrame, bucket_bits: int) -> DataFrame:
    """Count n-grams per bucket in `raw`, `labelled` and `target` text. `roles` is broadcast.

    Each task sees most buckets, so partial counts are shuffled as compressed blocks, not as rows.
    """
    block_shape = min(1 << bucket_bits, _BLOCK_BUCKETS), len(_ROLES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(_ROLES) << bucket_bits, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                buckets, text_idx = _hashed_ngrams(
                    batch["text"][batch_slice], bucket_bits
                )
                text_roles = (
                    batch["role"][batch_slice].fill_null(_UNLABELLED).to_numpy()
                )
                np.add.at(counts, buckets * len(_ROLES) + text_roles[text_idx], 1)
        blocks = [
            pa.compress(b, "zstd", asbytes=True)
            for b in counts.reshape(-1, *block_shape)
        ]
        yield pa.record_batch({"block": np.arange(len(blocks)), "counts": blocks})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(block_shape, np.int64))
        for batch in batches:
            for block, compressed in zip(batch["block"].to_pylist(), batch["counts"]):
                counts = pa.decompress(
                    compressed.as_buffer(), totals[block].nbytes, "zstd"
                )
                totals[block] += np.frombuffer(counts, np.int64).reshape(block_shape)
        for block, counts in totals.items():
            nonzero_idx = np.flatnonzero(counts.any(axis=1))
            unlabelled, target, unwanted = counts[nonzero_idx].T
            buckets = block * len(counts) + nonzero_idx
            labelled = target + unwanted
            columns = [buckets, unlabelled + labelled, labelled, target]
            yield pa.record_batch(columns, ["bucket", "raw", "labelled", "target"])

    joined = docs.select("doc_id", "text").join(broadcast(roles), "doc_id", "left")
    partials = joined.mapInArrow(
        count_partition, "block long, counts binary"
    ).repartition("block")
    return partials.mapInArrow(
        merge_counts, "bucket long, raw long, labelled long, target long"
    )


def fit_importance_model(
    docs: DataFrame,
    target_ids: DataFrame,
    unwanted_ids: DataFrame | None = None,
    max_examples: int = 100_000,
    bucket_bits: int = 20,
    prior: float = 2.0,
) -> ImportanceModel:
    """Fit a model from the n-gram counts of the corpus and of the documents in `target_ids`.

    An n-gram can be more frequent in the corpus than in the target just because a good document is
    heavily duplicated. If `unwanted_ids` matches any text, only buckets that discriminate it from
    the target keep their ratio, and all others get a ratio of 1.

    Each set of ids is hash-sampled down to `max_examples` to bound the broadcast size. `prior`
    pseudo-counts smooth rare buckets towards a ratio of 1, and all ratios are 1 if there is no
    target text. Null and duplicate ids are ignored, and an id in both samples counts as unwanted.
    """

    def sample_with_role(ids: DataFrame, role: int) -> DataFrame:
        sample = hash_sample(
            ids.select("doc_id").dropna().distinct(), "doc_id", max_examples
        )
        return sample.withColumn("role", lit(role).cast("long"))

    def log_ratio_to(baseline_col: str) -> Column:
        expected = col(baseline_col) * (totals["target"] / max(totals[baseline_col], 1))
        return log((col("target") + prior) / (expected + prior))

    roles = sample_with_role(target_ids, _TARGET)
    if unwanted_ids is not None:
        roles = roles.union(sample_with_role(unwanted_ids, _UNWANTED))
    roles = roles.groupBy("doc_id").agg(F.max("role").alias("role"))
    with Scratch() as scratch:
        counts = scratch.materialize(_bucket_counts(docs, roles, bucket_bits))
        totals = (
            counts.agg(*(F.sum(c).alias(c) for c in counts.columns[1:]))
            .fillna(0)
            .first()
        )
        if totals["labelled"] > totals["target"]:
            counts = counts.filter(
                log_ratio_to("labelled") <= -math.log(_DISCRIMINATIVE_FACTOR)
            )
        buckets, ratios = counts.select("bucket", log_ratio_to("raw")).toArrow().columns
    log_ratios = np.zeros(1 << bucket_bits)
    log_ratios[buckets.to_numpy()] = ratios.to_numpy()
    return ImportanceModel(log_ratios)


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic per-row Gumbel noise, stable across task retries and recomputation."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *row_key()), 12) + 0.5) / 2**52
    return -log(-log(uniform))


def _find_kth_largest_key(keys: DataFrame, k: int) -> float:
    """Find the exact k-th largest `key` by iterative histogram refinement, avoiding a sort."""
    n_keys, low, high = keys.agg(count("key"), F.min("key"), F.max("key")).first()
    remaining = min(k, n_keys)
    if remaining <= 0:
        return math.inf
    while low < high:
        bin_idx = floor((col("key") - low) / (high - low) * _HISTOGRAM_BINS)
        bins = keys.filter(col("key").between(low, high)).groupBy(bin_idx)
        histogram = bins.agg(count("key"), F.min("key"), F.max("key")).collect()
        for _, bin_count, low, high in sorted(histogram, reverse=True):
            if remaining <= bin_count:
                break
            remaining -= bin_count
    return low


def _gumbel_top_k(
    docs: DataFrame,
    model: ImportanceModel,
    choose_k: Callable[[DataFrame], int],
    seed: int,
) -> DataFrame:
    """Mark k documents as `selected`. `choose_k` receives each `doc_id` with its `log_weight`."""
    weighted = docs.withColumn("log_weight", model.log_weight(col("text")))
    key = col("log_weight") + _gumbel_noise(seed)
    with Scratch() as scratch:
        keys = scratch.materialize(
            weighted.select("doc_id", "log_weight", key.alias("key"))
        )
        threshold = _find_kth_largest_key(keys, choose_k(keys.dropna(subset="key")))
    return weighted.withColumn("selected", coalesce(key >= threshold, lit(False)))


def resample(
    docs: DataFrame, model: ImportanceModel, fraction: float, seed: int = 0
) -> DataFrame:
    """Add `log_weight` and mark a `fraction` of the documents, rounded up, as `selected`.

    Texts that are null or have no tokens get a null weight, are never selected and do not count
    towards the fraction. Rows with the same id (including null) and text get the same noise and are
    selected together, so only duplicates can push the sample over the fraction. Empty input gives
    empty output. Other columns pass through unless an output column has the same name.
    """
    return _gumbel_top_k(
        docs, model, lambda weights: math.ceil(fraction * weights.count()), seed
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Aggregate labels to one `is_good` flag per `doc_id`. Any bad label makes it false."""
    is_good = col("quality") == 1
    if "toxic" in labels.columns:
        is_good &= ~col("toxic").eqNullSafe(1)
    return labels.groupBy("doc_id").agg(bool_and(is_good).alias("is_good")).dropna()


def _find_weight_threshold(
    labelled_weights: DataFrame, false_negative_cost: float
) -> float:
    """Find the log weight that separates good from bad documents at minimum misclassification cost.

    Uses all labelled documents. Weights are rounded, so the range of the model's ratios bounds the
    number of rows collected to the driver.
    """
    gain = when(col("is_good"), -false_negative_cost).otherwise(1.0)
    bins = labelled_weights.groupBy(F.round("log_weight").alias("level"))
    bins = bins.agg(F.sum(gain), bool_or("is_good")).toArrow().sort_by("level")
    weights, gains, has_good = (column.to_numpy() for column in bins.columns)
    last_dropped_bin = np.cumsum([0, *gains[:-1]]).argmax() - 1
    if last_dropped_bin < 0 or not has_good.any():
        return -math.inf
    return float(weights[last_dropped_bin : last_dropped_bin + 2].mean())


def select_by_labels(
    docs: DataFrame, labels: DataFrame, seed: int = 0, false_negative_cost: float = 4.0
) -> DataFrame:
    """Resample towards documents whose `quality` is 1 and whose `toxic`, if present, is not 1.

    The sample size is the number of documents at or above the weight threshold that best separates
    the labelled ones, where dropping a good document costs as much as keeping `false_negative_cost`
    bad ones. Documents with defects too rarely labelled to learn are therefore retained, and no
    good text is dropped in their place.

    Inconclusive (null) labels and labels with no matching document are ignored, and duplicates
    count once. Unless there are both good and bad labels, every text with tokens is selected.
    """

    def count_above_threshold(weights: DataFrame) -> int:
        threshold = _find_weight_threshold(
            weights.join(doc_labels, "doc_id"), false_negative_cost
        )
        return weights.filter(col("log_weight") >= threshold).count()

    with Scratch() as scratch:
        doc_labels = scratch.materialize(_aggregate_labels(labels))
        is_good = col("is_good")
        model = fit_importance_model(
            docs, doc_labels.filter(is_good), doc_labels.filter(~is_good)
        )
        return _gumbel_top_k(docs, model, count_above_threshold, seed)
