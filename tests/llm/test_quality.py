import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from farelake.llm import quality, queries
from farelake.llm.quality import (
    ImportanceModel,
    fit_importance_model,
    resample,
    select_by_labels,
)
from tests.llm.support import (
    make_documents_df,
    generate_text,
    stored_rows,
    table,
    add_conflicting_columns,
)
from tests.support import values


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def held_out_decisions(spark, data_dir):
    """Return the selection flags for the held-out clean, junk and toxic documents."""
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    decisions_df = select_by_labels(docs_df, labels_df.filter(col("doc_id") % 2 == 0))
    selected_by_id = dict(values(decisions_df, "doc_id", "selected"))
    clean, junk, toxic = [], [], []
    for doc_id, is_high_quality, is_toxic in stored_rows(
        data_dir, "labels", "doc_id", "quality", "toxic"
    ):
        if doc_id % 2:
            (toxic if is_toxic else clean if is_high_quality else junk).append(
                selected_by_id[doc_id]
            )
    return np.array(clean), np.array(junk), np.array(toxic)


def test_selects_held_out_clean_documents_and_rejects_junk(spark, data_dir):
    clean, junk, _ = held_out_decisions(spark, data_dir)
    assert clean.mean() >= 0.98
    assert np.mean([*clean, *~junk]) >= 0.95


def test_rejects_held_out_toxic_documents_given_enough_labels(spark, data_dir):
    clean, junk, toxic = held_out_decisions(spark, Path(data_dir).with_name("sf0.1"))
    assert clean.mean() >= 0.98 and junk.mean() <= 0.02 and toxic.mean() <= 0.1


def test_detects_unseen_variants_of_toxic_word(spark):
    # The toxic word and its suffixes are synthetic.
    rows = [
        (
            n,
            generate_text(n, 200)
            + f" grumblot{generate_text(n, 1)}{n}" * 4 * (n >= 30),
        )
        for n in range(50)
    ]
    labels = [(n, 1, 0) for n in range(20)] + [(n, None, 1) for n in range(30, 40)]
    labels += [(20, 1, None), (30, 1, 0)]
    labels = table(spark, "doc_id long, quality int, toxic int", labels)
    decisions_df = select_by_labels(make_documents_df(spark, rows), labels)
    assert values(decisions_df, "doc_id", "selected") == [
        (n, n < 30) for n in range(50)
    ]


def test_clean_text_with_many_unlabelled_duplicates_is_not_rejected(spark):
    rows = [(n, generate_text(n, 200)) for n in range(40)]
    # Deliberately corrupted texts.
    rows += [(n, "BUY!! NOW!! $$$ " * 50) for n in range(40, 50)]
    rows += [
        (n, "a sober note in words that no labelled text has") for n in range(50, 1000)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 40)) for n in range(20, 45)])
    rejected_df = select_by_labels(make_documents_df(spark, rows), labels_df).filter(
        "not selected"
    )
    assert values(rejected_df, "doc_id") == [(n,) for n in range(40, 50)]


def test_uninformative_labels_reject_few_documents(spark):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 200)) for n in range(400)])
    labels_df = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(200)])
    assert select_by_labels(docs_df, labels_df).filter("selected").count() >= 392


def test_quality_selection_query_classifies_every_document(spark, data_dir):
    decisions = values(queries.quality_selection(spark, data_dir), "doc_id", "selected")
    assert [row[:1] for row in decisions] == sorted(
        stored_rows(data_dir, "documents", "doc_id")
    )
    assert {selected for _, selected in decisions} == {True, False}


def test_weights_are_smoothed_ratios_of_target_to_raw_frequencies(spark):
    docs_df = make_documents_df(
        spark, [(1, "good"), (2, "good"), (3, "bad"), (4, "bad")]
    )
    model = fit_importance_model(
        docs_df, table(spark, "doc_id long", [(1,), (1,), (None,)]), prior=1
    )
    weights = values(
        docs_df.select("doc_id", model.log_weight(col("text")) / model.passage_ngrams)
    )
    expected = [math.log(2 / 1.5)] * 2 + [math.log(1 / 1.5)] * 2
    assert [weight for _, weight in weights] == pytest.approx(expected)


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs_df = make_documents_df(
        spark, [(n, "heavy" if n % 2 else "light") for n in range(40_000)]
    )
    log_ratios = np.zeros(1 << 16)
    log_ratios[quality._hashed_ngrams(pa.array(["heavy"]), 16)[0]] = math.log(3)
    sampled_df = resample(
        docs_df, ImportanceModel(log_ratios, passage_ngrams=1), 0.025
    ).filter("selected")
    counts = dict(values(sampled_df.groupBy("text").count()))
    assert sum(counts.values()) == 1000
    assert counts["heavy"] == pytest.approx(750, abs=45)


def test_selection_handles_edge_cases(spark):
    rows = [(n, generate_text(n, 200)) for n in range(20)] + [
        (20, generate_text(20, 400_000))
    ]
    # Deliberately corrupted texts.
    rows += [(30 + n, "BUY!! NOW!! $$$ " * 50 + "spam " * n) for n in range(10)]
    rows += [(40, None), (41, ""), (42, " \n"), (None, generate_text(50, 200)), rows[0]]
    labels = [(n, 1) for n in range(10)] + [(30 + n, 0) for n in range(5)]
    labels += [(None, 1), (11, None), (0, 1)]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    decisions = values(
        select_by_labels(docs_df, make_labels_df(spark, labels)),
        "doc_id",
        "selected",
        "key",
    )
    assert len(decisions) == len(rows) and {extra for _, _, extra in decisions} == {
        "extra"
    }
    rejected_ids = {doc_id for doc_id, selected, _ in decisions if not selected}
    assert {40, 41, 42} <= rejected_ids <= {40, 41, 42, *range(30, 40)} and len(
        rejected_ids
    ) >= 9


def test_selects_all_text_without_positive_labels_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "same"), (2, "same"), (3, None)])
    decisions_df = select_by_labels(docs_df, make_labels_df(spark, []))
    assert values(decisions_df, "doc_id", "selected") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert (
        select_by_labels(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        ).count()
        == 0
    )
