"""Tests for versioned tables and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, SchemaMismatchError
from claimloom.sources.files import Folder
from claimloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    materialise,
    scratch_path,
    scratch_scope,
)
from claimloom.sources.store import Append, CommitConflictError, Replace, Store, Upsert
from tests.support.rows import create_df, collect_as_dict, collect_sorted_rows


def _create_key_value_df(**values_by_key: int | None) -> DataFrame:
    return create_df("key string, value int", values_by_key.items())


def _read_stored_values(store, version=None) -> dict:
    return collect_as_dict(store.read("t", version), "key", "value")


def test_earlier_versions_stay_readable(store):
    store.commit({"t": Replace(_create_key_value_df(a=1))}, notes={"why": "first"})
    store.commit({"t": Append(_create_key_value_df(b=2))})
    store.commit({"t": Replace(_create_key_value_df(c=3))})
    assert [_read_stored_values(store, v) for v in (1, 2, None)] == [
        {"a": 1},
        {"a": 1, "b": 2},
        {"c": 3},
    ]
    first_commit = collect_sorted_rows(
        store.history(), "version", "n_rows", "code_version", "notes"
    )[0]
    assert first_commit == (1, 1, "0.1.0", '{"why": "first"}')
    with pytest.raises(LookupError):
        store.read("t", 4)


def test_multi_table_commit_is_atomic_on_failure(store):
    store.commit({"t": Replace(_create_key_value_df(a=1))})
    failing_df = _create_key_value_df(b=2).withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            {"t": Replace(_create_key_value_df(b=2)), "other": Replace(failing_df)}
        )
    assert _read_stored_values(store) == {"a": 1}
    assert not store.has("other")


def test_commit_is_idempotent_per_writer_and_step(store):
    for step in (0, 1, 1, 0):
        store.commit(
            {"t": Append(_create_key_value_df(a=step))}, writer="stream", step=step
        )
    assert collect_sorted_rows(store.read("t"), "value") == [(0,), (1,)]


def test_latest_version_matches_commit_count(store):
    for n_commits in range(20):
        assert store.version().number == n_commits
        store.commit({})


def test_replace_raises_conflict_after_concurrent_write(spark, store):
    class ConflictingStore(Store):
        def _write(self, *args):
            store.commit({"t": Append(_create_key_value_df(b=2))})
            return super()._write(*args)

    with pytest.raises(CommitConflictError):
        ConflictingStore(spark, store.root).commit(
            {"t": Replace(_create_key_value_df(a=1))}
        )
    assert _read_stored_values(store) == {"b": 2}


def test_concurrent_appends_are_all_committed(spark, store):
    appends = [{"t": Append(_create_key_value_df(**{key: 1}))} for key in "abcd"]
    run_concurrently(
        spark, *[lambda writes=writes: store.commit(writes) for writes in appends]
    )
    assert _read_stored_values(store) == dict.fromkeys("abcd", 1)
    assert store.version().number == 4


def test_upserts_keep_latest_value_per_key_across_merges_and_compaction(store):
    expected = {}
    for step in range(11):
        changes = {
            f"k{step % 4}": step,
            f"k{(step * 3 + 1) % 5}": None if step % 3 else -step,
        }
        store.commit(
            {
                "t": Upsert(
                    _create_key_value_df(**changes),
                    ["key"],
                    delete_where=F.isnull("value"),
                )
            }
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        if step in (0, 7, 8, 10):
            assert _read_stored_values(store) == expected
    assert store.compact("t").table_rows() == {"t": len(expected)}
    assert _read_stored_values(store) == expected


def test_append_allows_missing_columns_but_rejects_type_mismatch(store):
    store.commit({"t": Append(_create_key_value_df(a=1))})
    with pytest.raises(SchemaMismatchError):
        store.commit({"t": Append(create_df("key string, value string", [("b", "2")]))})
    store.commit({"t": Append(create_df("key string", [("c",)]))})
    assert _read_stored_values(store) == {"a": 1, "c": None}


def test_edge_case_partition_values_round_trip(store):
    null_like_names = [None, "", " ", "NULL", "__HIVE_DEFAULT_PARTITION__"]
    names = [*null_like_names, "007", "1e3", "a/b", "x" * 300, "é"]
    df = create_df("subreddit string, n int", zip(names, range(len(names))))
    store.commit({"t": Append(df, COMMUNITY_PARTITION_COLUMNS)})
    assert collect_sorted_rows(store.read("t")) == collect_sorted_rows(df)


def test_empty_table_preserves_schema(store):
    store.commit({"t": Replace(_create_key_value_df(a=1).filter("value > 1"), ["key"])})
    assert store.read("t").dtypes == [("key", "string"), ("value", "int")]
    assert store.read("t").count() == 0


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR_KEY: str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert scratch_path(session, "links").startswith(f"{tmp_path}/")


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(
            urlparse(
                materialise(_create_key_value_df(a=1), "values").inputFiles()[0]
            ).path
        )

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, create_scratch_file, create_scratch_file)
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and create_scratch_file().exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "links")


def test_compaction_preserves_sort_order_and_concurrent_appends(store):
    def append(*ids: int) -> None:
        df = create_df("subreddit string, id int", [("s", n) for n in ids])
        store.commit({"t": Append(df, ["subreddit"], sort_by=["id"])})

    append(5, 1)
    append(4, 2)
    store.rewrite("t")
    pending_rewrite = store.rewrite("t")
    append(3)
    assert collect_sorted_rows(store.read("t"), "id") == [(n,) for n in range(1, 6)]
    compacted_part, _ = store.compact("t", pending_rewrite).tables["t"].parts
    assert collect_sorted_rows(store.read("t"), "id") == [(n,) for n in range(1, 6)]
    (path,) = Path(store.root, "t", f"part={compacted_part['id']}").rglob("*.parquet")
    assert pq.read_table(path)["id"].to_pylist() == [1, 2, 4, 5]
    append(6)
    assert collect_sorted_rows(store.appended("t", after=2, up_to=5), "id") == [
        (3,),
        (6,),
    ]


def test_incremental_compaction_skips_full_parts(spark, store):
    def compact() -> int:
        return store.compact("t", store.rewrite("t", 10_000, keep_full=True)).written[
            "t"
        ]

    store.commit({"t": Append(spark.range(20_000, numPartitions=1))})
    full_part_files = set(store.read("t").inputFiles())
    assert compact() == 0
    for start_id in (20_000, 20_002):
        store.commit({"t": Append(spark.range(start_id, start_id + 2))})
    assert compact() == 4
    files = set(store.read("t").inputFiles())
    assert full_part_files < files and len(files) == 2
    assert sorted(store.read("t").toArrow()["id"].to_pylist()) == list(range(20_004))
    assert store.appended("t", after=1, up_to=5).count() == 4


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "1.json").write_text("theirs")
    assert not Folder(spark.sparkContext, str(tmp_path)).create_text("1.json", "ours")
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("1.json", "theirs")
    ]
