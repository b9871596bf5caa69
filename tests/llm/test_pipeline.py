"""Tests for each pipeline stage on a synthetic corpus with one injected case of each kind."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns

ITEM = generate_text(-1, 30)
PASSAGE = generate_text(-2, 60)
CLEAN_DOCS = {id_: generate_text(id_, 80) for id_ in range(30)}
LOW_QUALITY_DOCS = {
    id_: generate_text(id_, 80).replace(" ", "$$ ") for id_ in range(30, 45)
}
INJECTED_DOCS = {
    50: None,
    51: "too short",
    52: CLEAN_DOCS[0],
    53: CLEAN_DOCS[1].encode().upper().decode(),
    54: f"{generate_text(54, 30)} [{PASSAGE}]",
    55: f"{generate_text(55, 30)} ({PASSAGE})",
    56: PASSAGE,
    57: f"{generate_text(57, 3_000)} {ITEM}",
    None: generate_text(58, 40),
}


def run_pipeline_on_docs(spark, data_dir, docs):
    """Run the pipeline and return the input DataFrame and each stage's output."""
    extra_columns = ["kept", "n_words", "leaks", "n_removed", "fingerprint", "offset"]
    input_df = with_clashing_columns(create_documents_df(spark, docs), *extra_columns)
    input_df = input_df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    labels = [(id_, int(id_ in CLEAN_DOCS)) for id_ in range(40)]
    tables = {
        "documents": input_df,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": create_documents_df(spark, [(1, ITEM), (None, None)]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return input_df, [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    docs = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (2, CLEAN_DOCS[2]),
    ]
    input_df, (*filtered_dfs, packed_df) = run_pipeline_on_docs(spark, tmp_path, docs)
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in filtered_dfs)
    stage_rows = [stage_df.collect() for stage_df in filtered_dfs]
    assert [
        {row.doc_id for row in rows} - CLEAN_DOCS.keys() for rows in stage_rows
    ] == [
        {52, 53, 54, 55, 56, 57, None},
        {54, 55, 56, 57, None},
        {54, 55, 57, None},
        {54, 55, None},
    ]
    expected = CLEAN_DOCS | {
        54: INJECTED_DOCS[54],
        55: f"{generate_text(55, 30)} ()",
        None: INJECTED_DOCS[None],
    }
    assert len(stage_rows[-1]) == len(expected)
    for row in stage_rows[-1]:
        assert (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        assert row.kept == row.leaks == row.n_removed == row["a.b"] == "mine"
    assert {chunk.doc_id for chunk in packed_df.collect()} == expected.keys()


@pytest.mark.parametrize(
    "docs", [[], [(1, None)]], ids=["no documents", "all rejected"]
)
def test_all_stages_are_empty_without_valid_documents(spark, tmp_path, docs):
    assert all(
        stage_df.isEmpty()
        for stage_df in run_pipeline_on_docs(spark, tmp_path, docs)[1]
    )
