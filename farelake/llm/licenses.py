"""License scanning as an exact set-similarity join, with built-in expressions only.

A text is read in overlapping blocks of words. A block matches a template if it contains at least a
given share of the template's distinct words. Words are ordered by how few blocks of the corpus have
them, and length, prefix and positional filters (Xiao et al., 2008) discard pairs that cannot match
before the rest are counted. The filters lose no match.

The texts are scanned once. Of each block only the words that some template has are kept.
"""

import json
import math
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from farelake.llm.documents import lower_ascii, eval_once, text_or_empty
from farelake.llm.license_notices import PHRASES, TEMPLATES
from farelake.sources.scratch import materialize

# After lower-casing: digits, a to z, and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_TYPE = (
    "array<struct<word: string, template_place: int, template: array<string>, needed: int, "
    "label: string>>"
)


def _split_words(wording: str) -> list[str]:
    words = re.findall(_WORD, wording.encode().lower().decode())
    if not words:
        raise ValueError(f"{wording!r} has no words")
    return words


def _find_phrase_matches(words: Column, phrase: str, label: str) -> Column:
    """Where the phrase's words stand consecutively, as structs of `start` and `label`."""
    wanted = _split_words(phrase)

    def place(word: Column, start: Column) -> Column:
        stands = word == wanted[0]
        for step, other in enumerate(wanted[1:], 1):
            stands &= get(words, start + step) == other
        labelled = struct(start.cast("long").alias("start"), lit(label).alias("label"))
        return when(stands, labelled)

    found = array_compact(transform(words, place))
    return when(array_contains(words, wanted[0]), found).otherwise(array())


def _build_word_blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """For each two consecutive strides of words, the set of those that are in the vocabulary."""

    def known_words(start: Column) -> Column:
        own = transform(sequence(start, start + stride - 1), lambda n: get(words, n))
        return F.filter(own, lambda word: word.isin(vocabulary))

    def paired(strides: Column) -> Column:
        blocks = transform(
            strides, lambda own, n: array_union(own, coalesce(get(strides, n + 1), own))
        )
        return F.slice(blocks, 1, greatest(F.size(strides) - 1, lit(1)))

    starts = sequence(lit(0), greatest(F.size(words) - 1, lit(0)), lit(stride))
    return eval_once(transform(starts, known_words), paired)


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of blocks that have them, over the whole corpus."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


class _Posting(NamedTuple):
    """A word of a template's prefix. Every block that matches the template has one such word."""

    word: str
    template_place: int
    template: list[str]
    needed: int
    label: str


def _build_postings(
    templates: Mapping[str, str], order: list[str], threshold: float
) -> list[_Posting]:
    rank = {word: n for n, word in enumerate(order)}
    postings = []
    for wording, label in templates.items():
        template = sorted(set(_split_words(wording)), key=rank.get)
        needed = max(math.ceil(round(threshold * len(template), 9)), 1)
        for place, word in enumerate(template[: len(template) - needed + 1]):
            postings.append(_Posting(word, place, template, needed, label))
    return postings


def _containment_join(
    blocks: DataFrame, postings: list[_Posting], order: list[str]
) -> DataFrame:
    """The `row`, `label` and `containment` of each pair of block and template that matches."""
    listed = lit(json.dumps([posting._asdict() for posting in postings]))
    index = blocks.sparkSession.range(1).select(
        inline(from_json(listed, _POSTINGS_TYPE))
    )
    indexed_words = sorted({posting.word for posting in postings})
    least_needed = min(posting.needed for posting in postings)

    size, needed = F.size("words"), col("needed")
    meets_a_prefix = exists("words", lambda word: word.isin(indexed_words))
    hopeful = blocks.filter((size >= least_needed) & meets_a_prefix)
    # An intersection has the order of its first argument.
    ordered = hopeful.select("row", array_intersect(lit(order), "words").alias("words"))
    prefix = F.slice("words", 1, size - least_needed + 1)
    pairs = ordered.select("*", posexplode(prefix).alias("place", "word")).join(
        broadcast(index), "word"
    )
    # A pair is judged at its first common word, so only the words from there on can be shared.
    earlier = F.slice("words", 1, col("place")), F.slice(
        "template", 1, col("template_place")
    )
    left = least(size - col("place"), F.size("template") - col("template_place"))
    candidates = pairs.filter(
        (size >= needed) & (left >= needed) & ~arrays_overlap(*earlier)
    )
    overlap = F.size(array_intersect("words", "template"))
    containment = (overlap / F.size("template")).alias("containment")
    return candidates.filter(overlap >= needed).select("row", "label", containment)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Each row's license labels, from exact `phrases` and from blocks that contain a template.

    Both arguments map wordings to labels. Blocks are twice as long as the longest template and
    overlap by half, so every notice lies whole in some block, whatever its line breaks.

    The result has `doc_id`, `n_words`, `places` (each phrase's `start`, counted in words from 0,
    and `label`, in order), `labels` (of phrases and templates, distinct and sorted) and `score`
    (the highest containment of a matching template, else 0).

    Whole texts are scanned, and a null or empty one has no words and no labels. Repeated rows and
    null ids are returned as they came. Other columns are ignored, and an empty table stays empty.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "A scan needs templates, and a threshold above 0 and at most 1"
        )
    vocabulary = sorted(
        {word for wording in templates for word in _split_words(wording)}
    )
    stride = max(len(_split_words(wording)) for wording in templates)

    words = col("words")
    places = concat(
        array().cast("array<struct<start: long, label: string>>"),
        *(
            _find_phrase_matches(words, phrase, label)
            for phrase, label in phrases.items()
        ),
    )
    split = regexp_extract_all(lower_ascii(text_or_empty()), lit(_WORD), 0)
    # Row numbers are stable once they are written.
    scanned = materialize(
        docs.select("doc_id", split.alias("words")).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("long").alias("n_words"),
            sort_array(places).alias("places"),
            _build_word_blocks(words, vocabulary, stride).alias("blocks"),
        )
    )
    blocks = scanned.select("row", explode("blocks").alias("words"))
    order = _sort_by_block_frequency(blocks, vocabulary)
    matches = _containment_join(
        blocks, _build_postings(templates, order, threshold), order
    )
    found = matches.groupBy("row").agg(
        collect_set("label").alias("matched"), F.max("containment").alias("score")
    )
    labels = array_union("places.label", coalesce("matched", array()))
    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        "places",
        sort_array(labels).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )
