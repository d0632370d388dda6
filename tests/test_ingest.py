"""Tests for bronze ingestion from dump files and API objects. All test data is synthetic."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.operators.bronze import get_latest_posts, estimate_unique_ids
from claimloom.operators.frames import align_to_schema
from claimloom.schemas import BRONZE_SCHEMA
from claimloom.sources.dumps import read_dumps, write_dumps
from claimloom.sources.message_log import KafkaLog, from_kafka_records, open_log
from tests.support.rows import NOON, create_df, table, collect_sorted_rows

BRONZE_TYPES = [(field.name, field.dataType.simpleString()) for field in BRONZE_SCHEMA]


def _write_dump(path: Path, lines: list[str | dict]) -> None:
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )


@pytest.fixture
def dumps(tmp_path) -> str:
    common = {"subreddit": "baking", "created_utc": 1_741_600_000}
    posts = [
        {**common, "id": f"p{n}", "title": f"Loaf {n}", "score": n} for n in range(20)
    ]
    comments = [
        {**common, "id": "c1", "body": "nice", "gilded": 1},
        "  ",
        '{"id": "cut',
    ]
    _write_dump(tmp_path / "dumps" / "posts.jsonl.gz", posts)
    _write_dump(tmp_path / "dumps" / "comments.jsonl", comments)
    return str(tmp_path / "dumps")


def test_dump_lines_round_trip(spark, tmp_path):
    lines = [("_a b+%41=.gz", '{"é": "\u2028"}'), ("b", "twice"), ("b", "twice")]
    write_dumps(
        create_df("file_name string, line string", lines), str(tmp_path / "out")
    )
    assert collect_sorted_rows(read_dumps(spark, str(tmp_path / "out"))) == lines


def test_kafka_records_convert_to_message_log_schema(spark):
    kafka_df = create_df(
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
        [(b"k", b"v", "raw", 3, 9, NOON)],
    )
    assert from_kafka_records(kafka_df).dtypes == table("log_messages", [{}]).dtypes
    assert open_log(spark, "kafka://a:1,b:2/raw") == KafkaLog(spark, "a:1,b:2", "raw")
    with pytest.raises(ValueError, match="topic"):
        open_log(spark, "kafka://a:1")


@given(
    st.dictionaries(
        st.sampled_from([*BRONZE_SCHEMA.names, "unknown"]), st.text(), min_size=1
    )
)
def test_bronze_schema_alignment_accepts_any_columns_and_is_idempotent(row):
    aligned_df = align_to_schema(
        create_df(", ".join(f"{name} string" for name in row), [row]), BRONZE_SCHEMA
    )
    assert aligned_df.dtypes == BRONZE_TYPES
    assert align_to_schema(aligned_df, BRONZE_SCHEMA).toArrow() == aligned_df.toArrow()


def test_deduplication_keeps_entire_latest_record_regardless_of_row_order():
    post_versions = [
        {
            "id": "a",
            "score": 9,
            "title": "older",
            "ingest_ts": NOON - timedelta(seconds=1),
        },
        {"id": "a", "score": None, "title": "unscored"},
        {"id": "a", "score": 1, "title": None},
        {"id": "a", "score": 1, "title": "winner"},
        {"id": "a", "subreddit": "chess", "title": "another post"},
    ]
    for rows in (post_versions, post_versions[::-1] * 2):
        latest_df = get_latest_posts(table("bronze_posts", rows))
        assert collect_sorted_rows(latest_df, "title", "score") == [
            ("another post", 5),
            ("winner", 1),
        ]


def test_approx_distinct_counts_are_within_tolerance_regardless_of_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "if(id < 3, 'small', 'large') AS subreddit",
        "if(id = 0, '', string(id % 60000)) AS id",
        "decode(id % 3, 0, '[deleted]', 1, concat('User', id % 900), concat('user', id % 900 - 1))"
        " AS author",
    )
    columns = ("subreddit", "n_rows", "approx_posts", "approx_authors")
    large, small = collect_sorted_rows(estimate_unique_ids(df), *columns)
    assert large == ("large", 89_997, pytest.approx(60_000, rel=0.05), 300)
    assert small == ("small", 3, 3, 1)
    assert collect_sorted_rows(
        estimate_unique_ids(df.repartition(7, "author")), *columns
    ) == [large, small]
