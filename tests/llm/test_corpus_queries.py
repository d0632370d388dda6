"""Tests for the built-in corpus queries, run on the sample tables."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from claimloom.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, run_sql

_SCALE_FACTORS = {
    queries.document_languages: "sf0.01",
    queries.toxicity_scores: "sf0.1",
    queries.document_quality: "sf0.01",
    queries.token_counts: "sf0.01",
    queries.near_duplicates: "sf0.01",
    queries.repeated_passages: "sf0.01",
    queries.source_mix: "sf0.01",
    queries.embedding_duplicates: "sf0.01",
    queries.url_verdicts: "sf0.01",
    queries.packed_documents: "sf0.01",
}


@pytest.fixture(scope="module")
def computed(spark, sample_data):
    """Run the queries concurrently and yield their futures, keyed by query."""

    def run_query(job):
        return job(spark, str(sample_data / _SCALE_FACTORS[job])).toArrow()

    pool = ThreadPoolExecutor(3)
    yield {job: pool.submit(run_query, job) for job in _SCALE_FACTORS}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(computed, sample_data):
    """Return a function that left-joins an input table with a query's result."""

    def join_with_input(job, table="documents"):
        input_pdf = pd.read_parquet(
            sample_data / _SCALE_FACTORS[job] / f"{table}.parquet"
        )
        return input_pdf.merge(
            computed[job].result().to_pandas(), how="left", on=input_pdf.columns[0]
        )

    return join_with_input


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES, id="vectors"
        ),
        pytest.param(queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="texts"),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
    ],
)
def test_deduplication_queries_match_reference_sql(
    computed, sample_data, job, statement
):
    assert_same_rows(
        computed[job].result(),
        run_sql(statement, str(sample_data / _SCALE_FACTORS[job])),
    )


def test_language_detection_accuracy_on_held_out_documents(on_sample):
    result = on_sample(queries.document_languages)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.98
    assert result.rejected.mean() < 0.02


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(on_sample):
    result = on_sample(queries.toxicity_scores, "labels").query("held_out")
    assert result.predicted[result.toxic == 1].mean() >= 0.9
    assert result.predicted[result.toxic == 0].mean() <= 0.005


def test_quality_counts_match_brute_force_and_filter_agrees_with_labels(
    on_sample, sample_data
):
    result = on_sample(queries.document_quality)
    counts = result.loc[:, "n_words":"n_repeat_words"].itertuples(
        index=False, name=None
    )
    assert list(counts) == [
        brute_force.compute_quality_counts(text) for text in result.text
    ]
    labelled = result.merge(pd.read_parquet(sample_data / "sf0.01" / "labels.parquet"))
    assert labelled.query("quality == 1 and not base_failed").kept.mean() >= 0.98
    assert labelled.query("quality == 0").kept.mean() <= 0.1


def test_token_counts_match_tokenizer(on_sample):
    result = on_sample(queries.token_counts)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encodings = tokenizer.encode_batch_fast(list(result.text), add_special_tokens=False)
    assert list(result.n_tokens) == list(map(len, encodings))
    assert list(result.n_bytes) == [len(text.encode()) for text in result.text]
    assert result.over_limit.equals(result.n_tokens > 1024)


def test_near_duplicates_match_brute_force(on_sample):
    result = on_sample(queries.near_duplicates).set_index("doc_id")
    assert dict(result.component_id) == brute_force.cluster_by_jaccard(
        dict(result.text), 4
    )


def test_deduplicated_text_hashes_match_brute_force(on_sample):
    result = on_sample(queries.repeated_passages).set_index("doc_id")
    assert dict(result.kept_sha256) == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in brute_force.deduplicate_passages(
            dict(result.text), 20
        ).items()
    }


def test_default_mix_upsamples_corpus_by_50_percent(on_sample):
    result = on_sample(queries.source_mix)
    source_totals = result.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert (result.taken <= 2 * result["size"]).all()


def test_embedding_neighbour_counts_match_brute_force(on_sample):
    result = on_sample(queries.embedding_duplicates, "embeddings")
    unit_vectors = np.stack(
        [vector / np.linalg.norm(vector) for vector in result.embedding]
    )
    is_similar = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(
        result.label.values, result.label.values
    )
    assert list(result.n_links) == list(is_similar.sum(axis=1) - 1)


def test_url_verdict_uses_matching_rule_or_falls_back_to_template(on_sample):
    result = on_sample(queries.url_verdicts, "pages")
    rule_verdicts = result.rule.map(
        {host + path: verdict for host, path, verdict in queries.URL_RULES}
    )
    template_verdicts = (result.purity >= 0.8).map({True: "block", False: "allow"})
    assert (
        result.verdict.equals(rule_verdicts.fillna(template_verdicts))
        and result.rule.nunique() == 5
    )


def test_packing_preserves_word_counts_with_little_padding(on_sample):
    chunks = on_sample(queries.packed_documents)
    n_words = chunks.groupby("doc_id").text.first().map(brute_force.words_of).map(len)
    assert dict(chunks.groupby("doc_id").length.sum()) == dict(n_words)
    assert n_words.sum() > 0.99 * chunks.groupby("sequence_id").capacity.first().sum()
