"""End-to-end pipeline tests on a synthetic corpus, with "zorblax" as a placeholder for toxic language."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycast.llm.jobs import TOKENIZER_FILE
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    row_counts,
    with_conflicting_columns,
    apply_random_edits,
)

CLEAN_DOCS = {doc_id: generate_text(120, doc_id) for doc_id in range(100, 300)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(120, doc_id)} zorblax" for doc_id in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[100],
    401: apply_random_edits(CLEAN_DOCS[101], 1, seed=0),
}
UNIQUE_PASSAGES = {doc_id: generate_text(150, doc_id) for doc_id in (500, 501, 502)}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{text}{doc_id % 10}{generate_text(51, seed=0)}"
    for doc_id, text in UNIQUE_PASSAGES.items()
}
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [
            *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
            *edge_case_rows(),
        ],
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4
    ]
    spark.createDataFrame([*labels, (None, None, None)], LABEL_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(folder), output_dir=str(folder))
    return folder


def read_stage_texts(spark, folder, stage: str) -> dict:
    return {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{folder}/{stage}").collect()
    }


def test_stages_remove_toxic_and_duplicate_content_and_preserve_clean_documents(
    spark, folder
):
    raw = read_stage_texts(spark, folder, "documents.parquet")
    non_toxic, deduplicated, trimmed = (
        read_stage_texts(spark, folder, name) for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert raw.keys() - non_toxic.keys() == TOXIC_DOCS.keys()
    assert non_toxic.keys() - deduplicated.keys() == {5, *DUPLICATE_DOCS}
    assert all(
        trimmed[doc_id] == f"{text}{doc_id % 10}"
        for doc_id, text in UNIQUE_PASSAGES.items()
    )
    assert CLEAN_DOCS.items() <= trimmed.items()


def test_intermediate_stages_preserve_schema(spark, folder):
    input_dtypes = spark.read.parquet(f"{folder}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{folder}/{name}")
        assert stage_df.dtypes == input_dtypes
        assert stage_df.filter("n_chars != length(text) OR size != 'mine'").isEmpty()


def test_rerun_skips_completed_stages_and_returns_tokenized_mix(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    encoded_df = corpus_pipeline.run(spark, str(folder), output_dir=str(folder))
    mix_counts = row_counts(
        spark.read.parquet(f"{folder}/source_mix"), "doc_id", "text"
    )
    assert max(mix_counts.values()) == 3
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = Counter(
        (doc_id, tuple(reference.encode(text or "").ids))
        for doc_id, text in mix_counts.elements()
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_df.collect())
        == expected
    )


def test_empty_corpus_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
