"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.claims import aggregate_claims, rank_consensus
from claimloom.operators.entities import to_entity_points
from claimloom.operators.frames import count_by, join_summary, key_filter, join_lookup
from claimloom.operators.pictures import extract_image_urls
from claimloom.operators.similarity import find_similar_pairs
from claimloom.queries.inputs import Inputs
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, TEXT_DIMENSIONS
from claimloom.sources.store import Append
from tests.support.rows import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def inputs(spark, sample_data) -> Inputs:
    return Inputs(spark, str(sample_data / "sf0.001"))


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_silver_shuffles_once_after_partial_dedup_without_python_udfs(inputs, plan_of):
    plan = plan_of(extract_image_urls(inputs.silver()))
    operators = _parse_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert not re.search("Join|Python|Arrow", " ".join(operators))
    assert "IsNotNull(created_utc)" in re.search("PushedFilters.*", plan)[0]


def test_consensus_ranking_prunes_source_post_id_column(inputs, plan_of):
    plan = plan_of(
        rank_consensus(aggregate_claims(inputs["claims"]), inputs["entities"])
    )
    assert "source_post_id" not in plan


def test_similarity_join_shuffles_once_even_when_groups_are_split(inputs, plan_of):
    points_df = to_entity_points(inputs["entities"])
    operators = _parse_operators(
        plan_of(find_similar_pairs(points_df, TEXT_DIMENSIONS, 0.75, max_block_rows=2))
    )
    assert operators.count("Exchange") == 1
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_community_filter_prunes_partitions(inputs, store, plan_of):
    store.commit({"posts": Append(inputs["bronze_posts"], COMMUNITY_PARTITION_COLUMNS)})
    plan = plan_of(store.read("posts").filter("subreddit = 'baking'"))
    assert "baking" in re.search("PartitionFilters.*", plan)[0]


def test_join_summary_does_not_shuffle_large_side(inputs, plan_of):
    posts_df = inputs["bronze_posts"]
    joined_df = join_summary(
        posts_df,
        count_by(posts_df, COMMUNITY_PARTITION_COLUMNS, "n"),
        COMMUNITY_PARTITION_COLUMNS,
    )
    assert "Exchange" not in _parse_operators(plan_of(joined_df))


def test_skewed_partition_is_split_when_lookup_is_too_large_to_broadcast(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(90_000).withColumn(
        "key", F.expr("if(id % 3 > 0, -1, id)")
    )
    joined_df = join_lookup(skewed_df, count_by(skewed_df, ["key"], "n"), "key")
    aggregated_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("n"))
    assert aggregated_df.toArrow().num_rows == 30_001
    assert "skew=true" in plan_of(aggregated_df)


def test_batch_with_one_old_post_prunes_partitions_and_pushes_down_id_ranges(
    store, plan_of
):
    key_schema = "subreddit string, id string"
    history_df = create_df(
        key_schema, [(name, f"{n:05d}") for name in ("a", "b") for n in range(20_000)]
    )
    store.commit({"posts": Append(history_df, COMMUNITY_PARTITION_COLUMNS, ["id"])})
    batch_df = create_df(
        key_schema, [("a", f"{n:05d}") for n in [7, *range(19_900, 20_000)]]
    )
    filtered_df = key_filter(batch_df, batch_df.columns)(store.read("posts"))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(batch_df)
    plan = plan_of(filtered_df)
    assert re.search(r"PartitionFilters: .*subreddit#\d+ <= a\)", plan)
    assert "And(GreaterThanOrEqual(id,00007),LessThanOrEqual(id,00007))" in plan
