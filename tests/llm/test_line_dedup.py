import random
from collections import Counter

import duckdb

from farelake.llm import queries, statements
from farelake.llm.line_dedup import drop_shared_lines, build_keep_bitmaps
from tests.llm.support import (
    count_row_occurrences,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, values


def reference_dedupe_lines(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_ids, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or first_ids.setdefault(normalize(x), doc_id) == doc_id
        ]
        results[
            doc_id, text and "\n".join(retained), len(lines), len(lines) - len(retained)
        ] += 1
    return results


def test_drops_duplicate_lines_meeting_min_length_from_later_documents_only(spark):
    rows = [
        (2, " ACCEPT all cookies\t\r\nown line of two\nshort one\nÉtude in blue"),
        (1, "Accept all cookies\nshort one\nAccept all cookies\nétude in blue"),
        (3, "accept all cookies"),
    ]
    assert values(drop_shared_lines(make_documents_df(spark, rows))) == [
        (1, rows[1][1], 4, 0),
        (2, "own line of two\nshort one\nÉtude in blue", 4, 1),
        (3, "", 1, 1),
    ]


def test_matches_reference_for_edge_cases_and_frequent_lines_spanning_ranges(
    spark, fragmented
):
    rng = random.Random(5)
    lines = ["the line that all have"] * 30 + [f"line number {n}" for n in range(40)]
    lines += ["", "😀" * 9]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(-3, 80)
    ]
    rows += [
        (80, None),
        (81, ""),
        rows[9],
        (7, "the line that all have\nonly in the other 7"),
    ]
    rows += [
        (None, "line number 3\nonly without an id"),
        (-9, "\n".join(["line number 8"] * 200)),
    ]
    deduped_df = drop_shared_lines(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert count_row_occurrences(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == reference_dedupe_lines(rows)
    assert count_row_occurrences(deduped_df, "found", "keep", "doc") == {
        ("extra",) * 3: len(rows)
    }


def test_keep_bitmap_is_sparse_for_long_documents(spark):
    lines = [f"line number {n}" for n in range(100_000)]
    rows = [(1, "line number 63\nline number 70000"), (2, "\n".join(lines))]
    (bitmap,) = build_keep_bitmaps(make_documents_df(spark, rows)).collect()
    assert (bitmap.doc, bitmap.keep) == (2, {0: 2**63 - 1, 1093: ~(1 << 48)})
    assert count_row_occurrences(
        drop_shared_lines(make_documents_df(spark, rows))
    ) == reference_dedupe_lines(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(statements.SHARED_LINE_REPORT).to_arrow_table()
    assert_same_rows(queries.shared_line_report(spark, data_dir).toArrow(), expected)
