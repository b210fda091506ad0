"""Test that each pipeline stage drops only its target documents. All text is synthetic; "grolb" is a mock insult."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from policyframe.llm.packing import unpack_pieces
from policyframe.workspace import materialize
from tests.building import make_df_from_columns
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    generate_text,
    count_occurrences,
)

FOOTER = "Subscribe to our newsletter."
QUESTION = generate_text(500, 30)
CLEAN = [
    Doc(i, generate_text(i, 2000 if i == 0 else 60), source=f"site{i}")
    for i in range(60)
]
TOXIC = [
    Doc(100 + i, f"{generate_text(100 + i, 60)} grolb, you grolb") for i in range(20)
]
INJECTED_DOCS = [
    Doc(200, f"{FOOTER}\n"),
    Doc(201, CLEAN[1].text),
    Doc(202, f"{CLEAN[0].text} postscript"),
    Doc(203, f"{generate_text(203, 60)} {QUESTION}"),
]


def write_tables(spark, data_dir, docs):
    docs_df = make_corpus_df(spark, docs).withColumns(
        {"n_chars": F.length("text").cast("long"), "lines_removed": F.lit("extra")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id BETWEEN 100 AND 199) AS toxic")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    make_df_from_columns(spark, item_id=[1], text=[QUESTION]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(at_scale, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    docs_with_footers = [doc._replace(text=f"{doc.text}\n{FOOTER}") for doc in CLEAN]
    data_dir = write_tables(
        at_scale,
        tmp_path_factory.mktemp("corpus"),
        [*docs_with_footers, *TOXIC, *INJECTED_DOCS, *EDGE_CASE_DOCS],
    )
    stage_dfs = [at_scale.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(at_scale, stage_dfs[-1], data_dir), name))
    return stage_dfs


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (0, range(100, 120)),
        (1, [200]),
        (2, [201, 202, 9002, 9003, 9006, None]),
        (3, [203]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_stage_drops_expected_rows_and_preserves_schema(tables, stage, dropped):
    input_df, output_df = tables[stage : stage + 2]
    assert output_df.dtypes == input_df.dtypes
    dropped_counts = count_occurrences(input_df, "doc_id")
    dropped_counts.subtract(count_occurrences(output_df, "doc_id"))
    assert {
        doc_id: count for (doc_id,), count in dropped_counts.items() if count
    } == dict.fromkeys(dropped, 1)


def test_packed_sequences_contain_cleaned_texts(tables, plain_ids):
    assert tables[-2].filter("n_chars <> length(text)").isEmpty()
    pieces = (
        unpack_pieces(tables[-1])
        .filter("doc_id BETWEEN 0 AND 999")
        .orderBy("doc_id", "start")
        .collect()
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert packed_ids == [token for doc in CLEAN for token in (*plain_ids(doc.text), 1)]


def test_keeps_one_copy_of_page_duplicated_across_sites(spark, tmp_path, plain_ids):
    article = "\n".join(generate_text(600 + i, 400) for i in range(5))
    duplicates = [
        Doc(300 + i, article + " update" * (i % 2), source=f"mirror{i}")
        for i in range(24)
    ]
    docs = [doc._replace(text=f"{doc.text}\n{FOOTER}") for doc in (*CLEAN, *duplicates)]
    sequences_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs))
    pieces = (
        unpack_pieces(sequences_df)
        .filter("doc_id >= 300")
        .orderBy("doc_id", "start")
        .collect()
    )
    assert {piece.doc_id for piece in pieces} == {300}
    assert np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist() == [
        *plain_ids(article),
        1,
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(spark, tmp_path, CLEAN)
    input_counts = []

    def drop_last_doc(_spark, docs_df, _data_dir):
        input_counts.append(docs_df.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs_df.filter(F.col("doc_id") != input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_last_doc), ("second", drop_last_doc)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "output"))
    assert corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "output")
    ).count() == 58 and input_counts == [60, 59, 59]
