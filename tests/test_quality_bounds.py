"""Approximate and ML queries meet their error bounds on the largest sample dataset.

Run with -s to print the measured metrics.
"""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from claimloom.queries.cleaning_sql import BRONZE_TO_SILVER
from claimloom.queries.discovery_sql import SCHEMA_VALIDATE
from claimloom.queries.index import all_queries
from claimloom.queries.ingest_sql import POSTS_DEDUP_LATEST, STREAM_TO_BRONZE
from claimloom.queries.shared_sql import (
    TRIPLE_KEY_SQL,
    cosine_similarity,
    tokenize,
    is_valid_vector,
)

_QUERIES_WITH_QUALITY_BOUNDS = """posts_to_graph student_extraction unique_id_rate_approx claim_asserters_approx
    score_thresholds_approx stream_dedup language_model student_relation_model sentiment_model
    stance_model topic_clusters posts_enriched entity_neighbours_approx vector_index_search"""


@pytest.fixture(scope="module")
def measure(spark, sample_data):
    """Run queries concurrently and yield a function that runs single-row SQL on a query's ``result``."""
    data_dir = sample_data / "sf0.1"
    executor = ThreadPoolExecutor(4)

    def run_query(query_name: str):
        return all_queries()[query_name](spark, str(data_dir)).toArrow()

    def compute_metrics(query_name: str, sql: str) -> tuple:
        with duckdb.connect() as connection:
            for path in data_dir.glob("*.parquet"):
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
            connection.register("result", futures[query_name].result())
            (metrics,) = connection.execute(sql).fetchall()
        print(
            query_name, [metric for metric in metrics if not isinstance(metric, list)]
        )
        return metrics

    futures = {
        name: executor.submit(run_query, name)
        for name in _QUERIES_WITH_QUALITY_BOUNDS.split()
    }
    yield compute_metrics
    executor.shutdown(cancel_futures=True)


def _exceeds_tolerance(estimate: str, exact: str) -> str:
    return f"abs({estimate} - {exact}) > greatest(2, 0.05 * {exact})"


def test_approx_distinct_counts_are_within_tolerance(measure):
    assert (
        measure(
            "unique_id_rate_approx",
            f"""SELECT count(*) FROM result JOIN (
                SELECT subreddit, count(DISTINCT id) AS ids,
                       count(DISTINCT lower(nullif(author, '[deleted]'))) AS authors
                FROM bronze_posts WHERE id IS NOT NULL GROUP BY 1) USING (subreddit)
            WHERE {_exceeds_tolerance("approx_posts", "ids")} OR {_exceeds_tolerance("approx_authors", "authors")}""",
        )
        == (0,)
    )
    assert (
        measure(
            "claim_asserters_approx",
            f"""SELECT count(*) FROM result JOIN (
                SELECT {TRIPLE_KEY_SQL}, count(DISTINCT asserter_hash) AS people,
                       count(DISTINCT source_post_id) AS posts
                FROM claims GROUP BY ALL) USING ({TRIPLE_KEY_SQL})
            WHERE {_exceeds_tolerance("approx_asserters", "people")} OR {_exceeds_tolerance("approx_posts", "posts")}""",
        )
        == (0,)
    )


def test_approx_score_thresholds_are_within_rank_tolerance(measure):
    assert (
        measure(
            "score_thresholds_approx",
            f"""SELECT count(*) FROM (
                SELECT pct * n_scores / 100 AS goal, 0.002 * n_scores + 1 AS slack,
                       count(*) FILTER (score < cutoff) + 1 AS low,
                       count(*) FILTER (score <= cutoff) AS high
                FROM result JOIN ({POSTS_DEDUP_LATEST}) USING (subreddit)
                GROUP BY subreddit, pct, n_scores)
            WHERE low > high OR low > goal + slack OR high < goal - slack""",
        )
        == (0,)
    )


def test_stream_dedup(measure):
    assert (
        measure(
            "stream_dedup",
            f"""SELECT (SELECT count(*) FROM ({STREAM_TO_BRONZE}) ANTI JOIN result USING (subreddit, id)
                    WHERE subreddit IS NOT NULL AND id IS NOT NULL),
                   (SELECT count(*) FROM (
                        SELECT epoch(log_ts) - lag(epoch(log_ts))
                               OVER (PARTITION BY subreddit, id ORDER BY log_ts) AS gap FROM result)
                    WHERE gap < 86400)""",
        )
        == (0, 0)
    )


def test_language_model_accuracy(measure):
    (accuracy,) = measure(
        "language_model",
        """SELECT avg((predicted_lang = result.lang)::INT) FROM result JOIN documents USING (doc_id)
           WHERE held_out AND length(text) >= 200""",
    )
    assert accuracy >= 0.9


def test_relation_model_accuracy(measure):
    sql = "SELECT avg((predicted_rel = teacher_rel)::INT) FROM result WHERE held_out"
    assert measure("student_relation_model", sql)[0] >= 0.7


def test_sentiment_model_beats_mean_baseline(measure):
    (mse_ratio,) = measure(
        "sentiment_model",
        """WITH scored AS (FROM result WHERE predicted_sentiment IS NOT NULL)
           SELECT avg((predicted_sentiment - sentiment) ** 2) / avg((mean - sentiment) ** 2)
           FROM scored, (SELECT avg(sentiment) AS mean FROM scored WHERE NOT held_out)
           WHERE held_out""",
    )
    assert mse_ratio <= 0.8


def test_stance_model_beats_majority_class_baseline(measure):
    accuracy, baseline = measure(
        "stance_model",
        """WITH scored AS (FROM result WHERE probability IS NOT NULL)
           SELECT avg((predicted_stance = stance)::INT), avg((commonest = stance)::INT)
           FROM scored, (SELECT mode(stance) AS commonest FROM scored WHERE NOT held_out)
           WHERE held_out""",
    )
    assert accuracy >= baseline + 0.1


def test_topic_purity_beats_community_baseline(measure):
    min_topics, topic_purity, community_purity = measure(
        "topic_clusters",
        """WITH large AS (FROM result QUALIFY count(*) OVER (PARTITION BY subreddit) >= 500)
           SELECT min(n_topics), avg((flair = of_topic)::INT), avg((flair = of_community)::INT)
           FROM (SELECT flair, count(DISTINCT topic) OVER (PARTITION BY subreddit) AS n_topics,
                        mode(flair) OVER (PARTITION BY subreddit, topic) AS of_topic,
                        mode(flair) OVER (PARTITION BY subreddit) AS of_community FROM large)""",
    )
    assert min_topics >= 3
    assert topic_purity >= community_purity + 0.05


def test_post_embedding_similarity_reflects_token_overlap(measure):
    overlapping_similarity, disjoint_similarity = measure(
        "posts_enriched",
        f"""WITH posts AS (
                SELECT row_number() OVER () AS n, * FROM (
                    SELECT embedding, list_distinct({tokenize("body")}) AS words FROM result
                    ORDER BY subreddit, post_id LIMIT 1200)
            ), pairs AS (
                SELECT {cosine_similarity("a.embedding", "b.embedding")} AS similarity,
                       len(list_intersect(a.words, b.words))
                           / len(list_distinct(a.words || b.words)) AS shared
                FROM posts a JOIN posts b ON a.n < b.n)
            SELECT avg(similarity) FILTER (shared >= 0.5 AND shared < 1),
                   avg(similarity) FILTER (shared = 0) FROM pairs""",
    )
    assert overlapping_similarity >= disjoint_similarity + 0.2


def test_lsh_neighbour_recall(measure):
    n_found, vectors = measure(
        "entity_neighbours_approx",
        f"""SELECT (SELECT count(DISTINCT (left_id, right_id)) FROM result), list(embedding)
            FROM entities WHERE {is_valid_vector("embedding", 384)}""",
    )
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_expected = np.triu((unit_vectors @ unit_vectors.T).round(6) >= 0.75, 1).sum()
    print("true pairs", n_expected)
    assert 0.9 * n_expected <= n_found <= n_expected


def test_vector_index_approximates_exact_search(measure):
    n_invalid_hits, *within_tolerance_rates = measure(
        "vector_index_search",
        f"""WITH points AS (
                FROM (SELECT subreddit, kind AS target, text_id AS id, embedding FROM text_vectors
                      UNION ALL
                      SELECT subreddit, 'entity', entity_id::TEXT, embedding FROM entities)
                WHERE {is_valid_vector("embedding", 384)}
            ), exact AS (
                SELECT subreddit, q.id AS question_id, p.target,
                       {cosine_similarity("q.embedding", "p.embedding")} AS best,
                       row_number() OVER (PARTITION BY subreddit, q.id, p.target ORDER BY best DESC)
                           AS hit_rank
                FROM points q JOIN points p USING (subreddit)
                WHERE q.target = 'question' AND p.target <> 'question' QUALIFY hit_rank <= 5)
            SELECT count(*) FILTER (best IS NULL OR similarity IS NULL OR similarity > best + 2e-6),
                   avg((similarity >= best - 0.05)::INT) FILTER (target = 'post'),
                   avg((similarity >= best - 0.05)::INT) FILTER (target = 'entity')
            FROM exact FULL JOIN result USING (subreddit, question_id, target, hit_rank)""",
    )
    assert n_invalid_hits == 0
    assert min(within_tolerance_rates) >= 0.8


def test_student_extraction_f1_and_stance_coverage(measure):
    def build_triples_sql(source: str) -> str:
        return f"""SELECT DISTINCT subreddit, post_id, lower(trim(head_name)), rel_type,
                lower(trim(tail_name))
            FROM {source} SEMI JOIN read USING (subreddit, post_id) WHERE rel_type IS NOT NULL"""

    f1, n_stances = measure(
        "student_extraction",
        f"""WITH read AS MATERIALIZED (
                FROM raw_triples
                SEMI JOIN (SELECT subreddit, id AS post_id FROM ({BRONZE_TO_SILVER}))
                    USING (subreddit, post_id)
                SEMI JOIN (FROM ({SCHEMA_VALIDATE}) WHERE is_active) USING (subreddit)
                WHERE extractor = 'teacher' AND sha256(post_id) < '3'
            ), taught AS ({build_triples_sql("(FROM read)")}), found AS ({build_triples_sql("result")})
            SELECT 2 * (SELECT count(*) FROM (FROM taught INTERSECT FROM found))
                   / (SELECT count(*) FROM (FROM taught UNION ALL FROM found)),
                   (SELECT count(DISTINCT stance) FROM result)""",
    )
    assert f1 >= 0.7 and n_stances == 3
