"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from pyspark.sql.functions import length

import corpus_pipeline
from tenantry import scratch
from tenantry.scratch import materialize
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 60)


def write_data_dir(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, "quality", []).write.parquet(f"{data_dir}/labels.parquet")
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, token_ids):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 160)}
    texts |= {
        200: "too short",
        201: f"{generate_text(201, 100)}\n{PASSAGE}",
        202: f"{generate_text(202, 100)}\n{PASSAGE}",
        203: texts[100],
        204: replace_words(texts[101], [50], "near"),
        205: f"{generate_text(205, 100)} {ITEM}",
        206: generate_text(206, 200, 50),
        207: replace_words(generate_text(206, 200, 50), [20, 120], "near"),
        208: f"{generate_text(208, 49)}\n{PASSAGE}",
        209: f"{generate_text(209, 50)}\n{PASSAGE}",
    }
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), *EDGE_CASE_ROWS])
    ).withColumn("n_chars", length("text"))
    data_dir = write_data_dir(spark, tmp_path, docs)
    schema = docs.dtypes
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == schema
        dropped_ids.append(
            set(values(input_docs, "doc_id")) - set(values(docs, "doc_id"))
        )
    assert dropped_ids == [{1, 2, 3, 6, 8, 200}, {4, 203, 207, 208}, {204}, {205}]
    assert values(docs.where("doc_id = 202"), "text", "n_chars") == [
        (generate_text(202, 100), len(generate_text(202, 100)))
    ]

    packed = corpus_pipeline.run(spark, data_dir)
    assert sum(values(packed, "length")) == sum(
        len(token_ids(text)) for text in values(docs, "text")
    )


def test_only_final_output_remains_in_scratch_space(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        documents(spark, [generate_text(seed, 80) for seed in range(5)]),
    )
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: data_dir)
    packed = corpus_pipeline.run(spark, data_dir)
    (output_dir,) = tmp_path.glob("step-*")
    assert (
        values(packed, "doc_id")
        == values(spark.read.parquet(str(output_dir)), "doc_id")
        == [0, 1, 2, 3, 4]
    )


def test_empty_input_produces_no_sequences(spark, tmp_path, no_docs):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, no_docs)).count()
        == 0
    )
