import random
import re

import pytest

from farelake.llm import queries
from farelake.llm.license_notices import PHRASES, TEMPLATES
from farelake.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents_df,
    generate_text,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, values


def split_words(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_license_matches(text, templates=TEMPLATES, threshold=0.9):
    """Return the containment score and label for each block-template pair that meets the threshold."""
    words = split_words(text)
    stride = max(len(split_words(template)) for template in templates)
    blocks = [
        set(words[start : start + 2 * stride]) for start in range(0, len(words), stride)
    ]
    template_terms = [
        (set(split_words(template)), label) for template, label in templates.items()
    ]
    scores = [
        (len(block & terms) / len(terms), label)
        for block in blocks
        for terms, label in template_terms
    ]
    return [(score, label) for score, label in scores if score >= threshold]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(4)
    vocab = [f"w{n}" for n in range(25)]
    templates = {" ".join(rng.sample(vocab, 2 + n % 9)): f"t{n}" for n in range(20)}
    texts = [" ".join(rng.choices(vocab + ["x"] * 20, k=n % 46)) for n in range(300)]
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)), {}, templates, threshold
    )
    results = values(scanned_df, "doc_id", "labels", "score")
    for text, (_, labels, score) in zip(texts, results, strict=True):
        matches = reference_license_matches(text, templates, threshold)
        assert labels == sorted({label for _, label in matches})
        assert score == max(matches, default=[0])[0]


def test_handles_edge_cases_and_reworded_notices(spark):
    bsd_notice = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# changes, are permitted provided that the following conditions are met:"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "CC-BY, cc by. ÀLL rights reserved; cc byé"),
        (4, bsd_notice),
    ]
    rows += [
        (4, bsd_notice),
        (5, generate_text(1, 200_000) + " Released under the MIT License."),
    ]
    rows.append((None, "all\nRIGHTS_reserved"))
    scanned_df = scan_licenses(add_conflicting_columns(make_documents_df(spark, rows)))
    assert values(
        scanned_df, "doc_id", "n_words", "places.start", "labels", "score"
    ) == [
        (1, 0, [], [], 0),
        (2, 0, [], [], 0),
        (3, 9, [0, 2], ["cc-by"], 0),
        (4, 21, [], ["bsd"], 18 / 19),
        (4, 21, [], ["bsd"], 18 / 19),
        (5, 200_005, [], ["mit"], 1),
        (None, 3, [0], ["reserved"], 0),
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(scanned_df))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_implementation(spark, data_dir):
    expected = []
    for doc_id, text in sorted(stored_rows(data_dir, "documents", "doc_id", "text")):
        words, matches = split_words(text), reference_license_matches(text)
        phrase_hits = {
            start: PHRASES[phrase]
            for size in (2, 3)
            for start in range(len(words))
            if (phrase := " ".join(words[start : start + size])) in PHRASES
        }
        hit_bounds = min(phrase_hits, default=None), max(phrase_hits, default=None)
        label_sets = set(phrase_hits.values()), {
            *phrase_hits.values(),
            *(label for _, label in matches),
        }
        label_strings = [",".join(sorted(labels)) for labels in label_sets]
        score = max(matches, default=[0])[0]
        expected.append(
            (doc_id, len(words), len(phrase_hits), *hit_bounds, *label_strings, score)
        )
    assert values(queries.license_report(spark, data_dir)) == expected
