"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.identifiers import find_candidate_spans, find_seed_spans
from farelake.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    count_row_occurrences,
    make_documents_df,
    stored_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, values

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..-+ ()a0é😀٣",
    "x.y",
    "255",
    "256",
    "1.2.",
    "0007",
    "4242 4242",
    "424242424242",
]


def is_valid_pii(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (*match.span(), kind)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_pii(kind, match[0])
    ]


def collect_discovered_pii(spark, texts, config=BootstrapConfig()):
    pii_rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), config
    ).collect()
    return {
        texts[doc_id][span.start : span.end]: span.kind
        for doc_id, spans in pii_rows
        for span in spans
        if not span.is_seed
    }


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_seed_spans_match_reference_and_do_not_overlap_candidates(text):
    seeds = find_seed_spans(text)
    assert seeds == reference_pii_spans(text)
    for span in find_candidate_spans(text, seeds):
        assert all(span.end <= seed.start or seed.end <= span.start for seed in seeds)


def test_bootstrapping_discovers_more_identifiers_in_later_passes(spark):
    texts = [f"Please call +1 202 555 01{n:02} today" for n in range(30)]
    texts += [
        f"Please call 555-02{n:02} today. Our hotline 555-02{n:02} is free"
        for n in range(9)
    ]
    texts += ["Our hotline (202) 555-0399 is free", "Order 555-9999 has shipped"]
    first_pass = {f"555-02{n:02}": "phone" for n in range(9)}
    assert (
        collect_discovered_pii(spark, texts, BootstrapConfig(max_passes=1))
        == first_pass
    )
    assert collect_discovered_pii(spark, texts) == {
        **first_pass,
        "(202) 555-0399": "phone",
    }
    redacted_rows = values(
        redact_personal_data(make_documents_df(spark, enumerate(texts)))
    )
    assert redacted_rows[-2:] == [(39, "Our hotline <PHONE> is free"), (40, texts[40])]


def test_ambiguous_contexts_and_duplicate_seeds_yield_no_new_pii(spark):
    texts = [
        f"see {seed} here"
        for n in range(12)
        for seed in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    texts += ["ring +1 202 555 0100 now"] * 50 + [
        "see 2026-03-01 here",
        "ring A-123456 now",
    ]
    assert collect_discovered_pii(spark, texts) == {}


def test_redaction_handles_edge_cases_and_preserves_clean_rows(spark):
    long_text = (
        "a" * 300_000 + " " + "1" * 300_000 + " " + "@" * 50_000 + " " + "0" * 5000
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "Version 3.1 costs 1200000 coins", "Version 3.1 costs 1200000 coins"),
        (4, "😀 ada@example.org, 10.0.0.1!", "😀 <EMAIL>, <IP>!"),
        (4, "😀 ada@example.org, 10.0.0.1!", "😀 <EMAIL>, <IP>!"),
        (4, "Both +4242 4242 4242 kinds", "Both <PHONE> kinds"),
        (None, "Card 4242-4242-4242-4242", "Card <CARD>"),
        (5, long_text + ".1.2.3", long_text[:-5000] + "<IP>"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    redacted_df = redact_personal_data(docs_df)
    assert (
        redacted_df.columns == docs_df.columns
        and "hashpartitioning" not in get_physical_plan(redacted_df)
    )
    assert count_row_occurrences(redacted_df, "doc_id", "text") == Counter(
        (i, text) for i, _, text in cases
    )
    span_counts = [len(row.spans) for row in find_personal_data(docs_df).collect()]
    assert sorted(span_counts) == [0, 0, 0, 1, 1, 2, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_report_counts_and_digests_match_reference(spark, data_dir):
    rows = sorted(stored_rows(data_dir, "documents", "doc_id", "text"))
    report = values(queries.personal_data_report(spark, data_dir))
    for (doc_id, text), (*actual, all_spans) in zip(rows, report, strict=True):
        spans = sorted(reference_pii_spans(text or ""), key=lambda span: span[0])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = [sum(span[2] == kind for span in spans) for kind in PII_PATTERNS]
        assert actual == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        ]
        assert set(serialized_spans) <= set(all_spans.split(","))
