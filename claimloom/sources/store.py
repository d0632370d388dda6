"""Versioned Parquet tables with atomic multi-table commits.

Spark writes each table change to a new folder. A small manifest, written last, lists the
folders that make up the next version. Readers only follow manifests, so a job that fails midway
leaves the previous version current. Files are never overwritten or deleted.

    <root>/_versions/<number>.json
    <root>/<table>/part=<id>/subreddit=<name>/*.parquet
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom import __version__
from claimloom.schemas import SchemaMismatchError
from claimloom.sources.files import Folder
from claimloom.sources.parts import Part, read_parts, write_part
from claimloom.sources.scratch import (
    run_concurrently,
    materialise_with_metric,
    scratch_path,
)

_log = logging.getLogger(__name__)

# Optional delete marker for ``Upsert.delete_where``; it is not part of the table schema.
DELETED_COLUMN = "_deleted"

TARGET_FILE_BYTES = 128 << 20

_SEQUENCE_COLUMN = "_sequence"
# Upserts are compacted once there are this many and they hold more rows than the base table,
# so the rewrite cost stays proportional to the number of changed rows.
_MIN_UPSERTS_TO_COMPACT = 8


@dataclass(frozen=True)
class Append:
    """Append rows to a table. Missing columns are null, and concurrent appends do not conflict."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()


@dataclass(frozen=True)
class Replace:
    """Replace a table's contents. Set ``arranged`` to skip the shuffle for pre-partitioned rows."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    arranged: bool = False


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by non-null ``keys``; rows matching ``delete_where`` are deleted.

    Keys must be unique in ``rows``. Only these rows are written; they are merged on read.
    """

    rows: DataFrame
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    delete_where: Column | None = None


@dataclass(frozen=True)
class Compaction:
    """Replace the source parts with the compacted part produced by :meth:`Store.rewrite`."""

    merged: Part
    replaced: list[Part]
    upserts: list[Part]


Write = Append | Replace | Upsert | Compaction


@dataclass(frozen=True)
class _Table:
    schema: dict[str, Any]
    partition_by: list[str]
    parts: list[Part] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    upserts: list[Part] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)

    def compacted(self, compaction: Compaction) -> "_Table":
        if self.upserts != compaction.upserts or any(
            part not in self.parts for part in compaction.replaced
        ):
            raise CommitConflictError(
                "the table was replaced or upserted during its compaction"
            )
        remaining_parts = [
            part for part in self.parts if part not in compaction.replaced
        ]
        return replace(self, parts=[compaction.merged, *remaining_parts], upserts=[])


@dataclass(frozen=True)
class Version:
    """A commit's manifest. ``written`` holds row counts per table and ``notes`` holds lineage."""

    number: int = 0
    committed_at: str = ""
    code_version: str = __version__
    written: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    tables: dict[str, _Table] = field(default_factory=dict, repr=False)

    def includes(self, writer: str | None, step: int) -> bool:
        """Return whether ``writer`` had committed ``step`` or a later one as of this version."""
        return writer in self.progress and self.progress[writer] >= step

    def table_rows(self) -> dict[str, int]:
        """Return the row count per table, counting every stored revision of an upserted row."""
        return {
            name: sum(part["rows"] for part in [*table.parts, *table.upserts])
            for name, table in self.tables.items()
        }


class CommitConflictError(RuntimeError):
    """Raised when a concurrent commit conflicts with this one. Retry against the new version."""


class Store:
    """A folder of named tables that share one version history."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark.sparkContext, f"{self.root}/_versions")

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> "Store":
        """Create an empty store in the scratch folder."""
        return cls(spark, scratch_path(spark, label))

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream that writes to this store."""
        return f"{self.root}/_checkpoint"

    def version_numbers(self) -> range:
        """Return all version numbers. They run from 1, so exponential search finds the latest."""

        def is_unused(number: int) -> bool:
            return not self._manifests.exists(f"{number}.json")

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return range(
            1,
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            ),
        )

    def version(self, number: int | None = None) -> Version:
        """Load a version, by default the latest. A store with no commits has an empty version 0."""
        number = len(self.version_numbers()) if number is None else number
        if number == 0:
            return Version()
        if not self._manifests.exists(f"{number}.json"):
            raise LookupError(f"{self.root} has no version {number}")
        manifest = json.loads(self._manifests.read_text(f"{number}.json"))
        tables = {
            name: _Table(**table) for name, table in manifest.pop("tables").items()
        }
        return Version(**manifest, tables=tables)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the latest version."""
        return name in self.version().tables

    def has_applied(self, writer: str, step: int = 0) -> bool:
        """Return whether ``writer`` has committed ``step`` or a later one."""
        return self.version().includes(writer, step)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table snapshot, by default the latest. Later commits do not affect it."""
        tables = self.version(version).tables
        if name not in tables:
            raise LookupError(f"{self.root} has no table {name!r}")
        return self._read(name, tables[name])

    def history(self) -> DataFrame:
        """Return one row per version and written table, with row count, code version and notes."""
        entries = [
            (
                v.number,
                v.committed_at,
                v.code_version,
                name,
                n_rows,
                json.dumps(v.notes),
            )
            for v in map(self.version, self.version_numbers())
            for name, n_rows in v.written.items()
        ]
        return self.spark.createDataFrame(
            entries,
            "version int, committed_at string, code_version string, table_name string, "
            "n_rows bigint, notes string",
        )

    def commit(
        self,
        writes: Mapping[str, Write],
        *,
        notes: Mapping[str, Any] | None = None,
        writer: str | None = None,
        step: int = 0,
    ) -> Version:
        """Atomically apply ``writes``, keyed by table name, as one new version.

        The commit is idempotent when ``writer`` and ``step`` are given (e.g. a stream and its
        batch id): repeating it writes nothing.
        """
        base = self.version()
        if base.includes(writer, step):
            return replace(base, written=dict.fromkeys(writes, 0))

        jobs = [
            partial(self._write, name, w, base.tables.get(name))
            for name, w in writes.items()
        ]
        changes = dict(zip(writes, run_concurrently(self.spark, *jobs)))
        current = base
        while True:
            tables = dict(current.tables)
            for name, (table, part) in changes.items():
                if current.tables.get(name) == base.tables.get(name):
                    tables[name] = table
                elif isinstance(writes[name], Append):
                    tables[name] = replace(
                        tables[name], parts=[*tables[name].parts, part]
                    )
                elif isinstance(writes[name], Compaction):
                    tables[name] = tables[name].compacted(writes[name])
                else:
                    raise CommitConflictError(
                        f"{name} in {self.root} changed during the write"
                    )
            version = Version(
                number=current.number + 1,
                committed_at=datetime.now(timezone.utc).isoformat(),
                written={name: part["rows"] for name, (_, part) in changes.items()},
                notes=dict(notes or {}),
                progress=(
                    current.progress
                    if writer is None
                    else {**current.progress, writer: step}
                ),
                tables=tables,
            )
            if self._manifests.create_text(
                f"{version.number}.json", json.dumps(asdict(version))
            ):
                _log.info(
                    "%s: version %d wrote %s",
                    self.root,
                    version.number,
                    version.written,
                )
                return version
            current = self.version()
            if current.includes(writer, step):
                raise CommitConflictError(
                    f"another run made the same commit to {self.root}"
                )

    def appended(self, name: str, after: int, up_to: int) -> DataFrame:
        """Return the rows added to an append-only table between two versions."""
        table = self.version(after).tables[name]
        new_parts = []
        for version in map(self.version, range(after + 1, up_to + 1)):
            if version.notes.get("compacted") != name:
                new_parts += version.tables[name].parts[len(table.parts) :]
            table = version.tables[name]
        return self._read(name, replace(table, parts=new_parts))

    def files(self, name: str, parts: Sequence[Part]) -> DataFrame:
        """Return ``n_files`` and ``n_bytes`` per partition for the given parts of a table."""
        table = self.version().tables[name]
        schema = StructType.fromJson(table.schema)
        df = read_parts(
            self.spark, f"{self.root}/{name}", parts, schema, with_files=True
        )
        files = df.select(*table.partition_by, "file", "file_bytes").distinct()
        aggregates = F.count("*").alias("n_files"), F.sum("file_bytes").alias("n_bytes")
        return files.groupBy(table.partition_by).agg(*aggregates)

    def rewrite(
        self, name: str, target_bytes: int = TARGET_FILE_BYTES, keep_full: bool = False
    ) -> Compaction:
        """Rewrite a table in its sort order into as few files per partition as ``target_bytes``
        allows. The result is not visible to readers until :meth:`compact` commits it.

        With ``keep_full``, appended parts whose files average at least half the target are skipped.
        Routine compaction cost then scales with the small files, not with the table's history.
        """
        table = self.version().tables[name]
        if keep_full and not table.upserts:
            mean_size = Folder(
                self.spark.sparkContext, f"{self.root}/{name}"
            ).mean_file_size
            small_parts = [
                p
                for p in table.parts
                if mean_size(f"part={p['id']}") < target_bytes / 2
            ]
            table = replace(table, parts=small_parts)
        partition_hash = F.xxhash64(F.lit(0), *table.partition_by).alias("_partition")
        target_files = F.greatest(
            F.least(F.ceil(F.col("n_bytes") / target_bytes), "n_files"), F.lit(1)
        )
        file_plan = self.files(name, table.parts).select(
            partition_hash, target_files.alias("_n_files")
        )
        file_plan, n_files = materialise_with_metric(
            file_plan, "file-plan", F.sum("_n_files")
        )
        df = self._read(name, table)
        row_hash = F.xxhash64(*table.sort_by or df.columns)
        file_index = F.pmod(row_hash, F.coalesce("_n_files", F.lit(1)))
        joined = df.select("*", partition_hash).join(file_plan, "_partition", "left")
        df = joined.repartition(n_files or 1, "_partition", file_index).select(
            df.columns
        )
        destination = f"{self.root}/{name}", f"p{uuid.uuid4().hex}"
        merged = write_part(
            df, *destination, table.partition_by, table.sort_by, arranged=True
        )
        return Compaction(merged, table.parts, table.upserts)

    def compact(self, name: str, compaction: Compaction | None = None) -> Version:
        """Replace a table's small files with their :meth:`rewrite`, keeping concurrent appends."""
        return self.commit(
            {name: compaction or self.rewrite(name)}, notes={"compacted": name}
        )

    def _read(self, name: str, table: _Table) -> DataFrame:
        folder = f"{self.root}/{name}"
        schema = StructType.fromJson(table.schema)
        df = read_parts(self.spark, folder, table.parts, schema)
        if not table.upserts:
            return df
        upsert_schema = (
            StructType(list(schema))
            .add(_SEQUENCE_COLUMN, "integer")
            .add(DELETED_COLUMN, "boolean")
        )
        upserts = read_parts(self.spark, folder, table.upserts, upsert_schema)
        rank = F.row_number().over(
            Window.partitionBy(table.keys).orderBy(F.desc(_SEQUENCE_COLUMN))
        )
        latest = upserts.withColumn("_age", rank).filter(
            (F.col("_age") == 1) & ~F.col(DELETED_COLUMN)
        )
        unchanged = df.join(upserts, table.keys, "left_anti")
        return unchanged.select(schema.names).union(latest.select(schema.names))

    def _write(
        self, name: str, write: Write, table: _Table | None
    ) -> tuple[_Table, Part]:
        """Stage a write and return the uncommitted table metadata and the new part."""

        def create_part(
            df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]
        ) -> Part:
            folder = f"{self.root}/{name}"
            arranged = isinstance(write, Replace) and write.arranged
            return write_part(
                df, folder, f"p{uuid.uuid4().hex}", partition_by, sort_by, arranged
            )

        if isinstance(write, Compaction):
            return table.compacted(write), write.merged
        df = write.rows
        payload = write.rows.drop(DELETED_COLUMN)
        is_upsert = isinstance(write, Upsert)
        sort_by = write.keys if is_upsert else write.sort_by
        is_deleted = F.lit(False)
        if is_upsert and write.delete_where is not None:
            is_deleted = F.coalesce(write.delete_where, is_deleted)

        if table is None or isinstance(write, Replace):
            part = create_part(
                df.filter(~is_deleted).drop(DELETED_COLUMN), write.partition_by, sort_by
            )
            schema = payload.schema.jsonValue()
            return (
                _Table(schema, list(write.partition_by), [part], sort_by=list(sort_by)),
                part,
            )

        table_dtypes = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(table.schema)
        }
        if not set(payload.dtypes) <= table_dtypes.items():
            raise SchemaMismatchError(
                f"{name} holds {table_dtypes}, not {dict(payload.dtypes)}"
            )
        if not is_upsert:
            part = create_part(df, table.partition_by, sort_by)
            return (
                replace(table, parts=[*table.parts, part]) if part["rows"] else table
            ), part

        upserts = df.withColumns(
            {_SEQUENCE_COLUMN: F.lit(len(table.upserts)), DELETED_COLUMN: is_deleted}
        )
        part = create_part(upserts, (), sort_by)
        if part["rows"]:
            table = replace(
                table, keys=list(write.keys), upserts=[*table.upserts, part]
            )
        exceeds_base = sum(p["rows"] for p in table.upserts) > sum(
            p["rows"] for p in table.parts
        )
        if exceeds_base and len(table.upserts) >= _MIN_UPSERTS_TO_COMPACT:
            compacted_part = create_part(
                self._read(name, table), table.partition_by, sort_by
            )
            table = replace(table, parts=[compacted_part], upserts=[])
        return table, part
