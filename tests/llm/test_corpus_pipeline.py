"""Tests for the pipeline from raw documents to packed sequences. "blarg" is a made-up insult."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.brute_force import words_of
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_rows,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
    add_conflicting_columns,
)

_PASSAGE = generate_text(-1000, 60)
_CLEAN_DOCS = [
    (n, generate_text(n, 80).replace(" ", "\n", 3), "en", f"s{n % 3}")
    for n in range(100)
]
_CLEAN_DOCS += [
    (100, f"{generate_text(100, 40)} {_PASSAGE}"),
    (101, generate_text(101, 20_000), None, None),
]
_CLEAN_DOCS += [(102, None), (103, ""), (None, generate_text(104, 30))]
_TOXIC_DOCS = [(n, f"blarg {generate_text(n, 80)} blarg") for n in range(200, 220)]
_DUPLICATE_DOCS = [
    _CLEAN_DOCS[0],
    (300, _CLEAN_DOCS[1][1]),
    (301, apply_random_edits(_CLEAN_DOCS[2][1], 0, 1)),
]
_REPEATED_PASSAGE_DOCS = [
    (400, f"{_PASSAGE} {generate_text(400, 70)}"),
    (401, _PASSAGE),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(
        _CLEAN_DOCS + _TOXIC_DOCS + _DUPLICATE_DOCS + _REPEATED_PASSAGE_DOCS
    ).write.parquet(f"{path}/documents.parquet")
    labels_df = create_df(
        [(n, int(n >= 200)) for n in range(220)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_produce_expected_output_and_preserve_clean_documents(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage_outputs[name] = stage(
            spark, add_conflicting_columns(create_df(rows, DOCUMENT_SCHEMA)), folder
        ).collect()

    assert collect_sorted_rows(stage_outputs["toxicity"]) == collect_sorted_rows(
        documents(_CLEAN_DOCS + _DUPLICATE_DOCS + _REPEATED_PASSAGE_DOCS).collect()
    )
    assert collect_sorted_rows(stage_outputs["near_duplicates"]) == collect_sorted_rows(
        documents(_CLEAN_DOCS + _REPEATED_PASSAGE_DOCS).collect()
    )
    expected = documents([*_CLEAN_DOCS, (400, generate_text(400, 70))]).collect()
    assert collect_sorted_rows(
        stage_outputs["repeated_passages"]
    ) == collect_sorted_rows(expected)

    def count_words(stage_name):
        return Counter(
            (row.doc_id, word)
            for row in stage_outputs[stage_name]
            for word in words_of(row.text)
        )

    input_counts = count_words("repeated_passages")
    mixed_counts = count_words("source_mix")
    assert mixed_counts.total() == pytest.approx(1.5 * input_counts.total(), abs=3)
    assert mixed_counts <= input_counts + input_counts
    assert all(row.n_chars == len(row.text) for row in stage_outputs["source_mix"])
    assert count_words("packing") == mixed_counts


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    create_df([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "sequence_id", "position"} <= set(packed_df.columns)
    assert packed_df.collect() == []
