import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from farelake.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

FOOTER = "\nkeli mo rase banu tiba"
# The email address and the corrupted texts are synthetic.
TEXTS = {
    **{n: generate_text(n, 300) for n in range(20)},
    20: generate_text(20, 300) + FOOTER,
    21: generate_text(21, 300) + FOOTER,
    22: generate_text(22, 20_000),
    23: generate_text(22, 20_000) + " ba",
    24: generate_text(24, 300) + " ada@example.org",
    None: generate_text(25, 300),
    **{n: f"BUY!! NOW!! $$$ {n} " * 200 for n in range(30, 45)},
    50: None,
    51: "",
}


@pytest.fixture
def labelled_folder(spark, tmp_path):
    labels = [(n, 1) for n in range(17)] + [(n, 0) for n in range(30, 45)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_applies_its_transform_and_preserves_clean_documents(
    spark, labelled_folder
):
    docs_df = make_documents_df(spark, [*TEXTS.items(), (0, TEXTS[0])])
    docs_df = add_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    outputs, expected_dtypes = {}, docs_df.dtypes
    for name, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, labelled_folder))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert all(
            (r.n_chars, r.selected, r.rest) == (len(r.text), "extra", "extra")
            for r in rows
        )
        outputs[name] = {row.doc_id: row.text for row in rows}
    assert outputs["quality"] == {n: TEXTS[n] for n in [*range(25), None]}
    assert outputs["line_dedup"] == {**outputs["quality"], 21: generate_text(21, 300)}
    assert outputs["near_dedup"] == {
        n: text for n, text in outputs["line_dedup"].items() if n != 23
    }
    assert outputs["personal_data"] == {
        **outputs["near_dedup"],
        24: generate_text(24, 300) + " <EMAIL>",
    }
    assert len(rows) == 25
    packed_rows = packing_stage(spark, docs_df, labelled_folder).collect()
    assert {packed_row.doc_id for packed_row in packed_rows} == outputs[
        "personal_data"
    ].keys()


def test_empty_corpus_returns_no_rows(spark, labelled_folder):
    make_documents_df(spark, []).write.parquet(f"{labelled_folder}/documents.parquet")
    assert corpus_pipeline.run(spark, labelled_folder).count() == 0


def test_end_to_end_pipeline_packs_most_documents(spark, data_dir):
    packed_doc_count = (
        corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().count()
    )
    assert (
        0.6
        < packed_doc_count / spark.read.parquet(f"{data_dir}/documents.parquet").count()
        < 0.95
    )
