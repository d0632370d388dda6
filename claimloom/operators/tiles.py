"""Tiled pairwise comparison of the rows in each group, with bounded task sizes.

Each group is hash-partitioned into blocks according to its size. A tile is a pair of blocks, which
one numpy kernel call reduces to a few result rows (links, top matches or counts). A small group is
a single tile and is shuffled once; a skewed group is distributed across the cluster. Every pair is
compared, but a pair is never shuffled as a row unless it is part of the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimloom.functions.basics import any_of
from claimloom.operators.frames import (
    combine_counts,
    count_by,
    join_lookup,
    union_by_name,
)
from claimloom.sources.scratch import materialise_with_count

MAX_BLOCK_ROWS = 16_384

# Between the two bounds, block size grows with the square root of the group size. Small blocks
# increase parallelism; large ones replicate each row to fewer tiles.
_MIN_BLOCK_ROWS = 4_096
_BLOCK_GROWTH_FACTOR = 32
# Number of rows that a kernel compares against a whole block at a time.
_STRIP_ROWS = 256
_ROWS_PER_TASK = 2 * MAX_BLOCK_ROWS
_MAX_TASKS_PER_CORE = 64
_LEFT, _BOTH, _RIGHT = -1, 0, 1

Columns = dict[str, np.ndarray | pa.Array]
# Takes a row slice and a column slice, and returns their score matrix.
ScoreFn = Callable[[slice, slice], np.ndarray]


class Tile:
    """The rows of two blocks, left block first, or of one block that is compared with itself."""

    def __init__(self, table: pa.Table) -> None:
        sides = table["_side"].to_numpy()
        self.is_diagonal = bool(sides[0] == _BOTH)
        self.n_left = int((sides != _RIGHT).sum())
        self._rows = (
            table if self.is_diagonal else table.take(np.argsort(sides, kind="stable"))
        )

    def __len__(self) -> int:
        return self._rows.num_rows

    def __getitem__(self, name: str) -> pa.Array:
        return self._rows[name].combine_chunks()

    def strips(self) -> Iterator[tuple[slice, slice]]:
        """Yield row and column slices that together cover every pair in the tile."""
        for start in range(0, self.n_left, _STRIP_ROWS):
            rows = slice(start, min(start + _STRIP_ROWS, self.n_left))
            yield rows, slice(start if self.is_diagonal else self.n_left, len(self))

    def pairs(
        self,
        score_fn: ScoreFn,
        min_score: float,
        component_ids: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices and scores of the unique pairs scoring at least ``min_score``, per strip.

        Dense strips skip pairs with equal ``component_ids``, which may be updated between strips.
        """
        for rows, columns in self.strips():
            scores = score_fn(rows, columns)
            mask = scores >= min_score
            if component_ids is not None and np.count_nonzero(mask) > len(self):
                mask &= component_ids[rows, None] != component_ids[None, columns]
            row_idx, col_idx = np.unravel_index(np.flatnonzero(mask), mask.shape)
            if self.is_diagonal:
                row_idx, col_idx = (
                    row_idx[row_idx < col_idx],
                    col_idx[row_idx < col_idx],
                )
            yield row_idx + rows.start, col_idx + columns.start, scores[
                row_idx, col_idx
            ]


Kernel = Callable[[Tile], Iterator[Columns]]


def _num_blocks(size_column: str, max_rows: int) -> Column:
    target_rows = F.greatest(
        F.sqrt(size_column) * _BLOCK_GROWTH_FACTOR, F.lit(_MIN_BLOCK_ROWS)
    )
    return F.greatest(
        F.ceil(F.col(size_column) / F.least(target_rows, F.lit(max_rows))), F.lit(1)
    ).cast("int")


def _assign_block(key: str, count_column: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(count_column)).cast("int")


def _explode_blocks(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


class _TileLayout:
    """Block counts for the groups that need splitting, and the task count for all tiles."""

    def __init__(
        self,
        sizes: DataFrame,
        scope: Sequence[str],
        count_columns: list[str],
        n_tiled_rows: Column,
    ):
        self._scope = list(scope)
        self._blocks = count_columns
        observation = Observation()
        sizes = sizes.observe(
            observation, F.coalesce(F.sum(n_tiled_rows), F.lit(0)).alias("rows")
        )
        split_groups = sizes.filter(
            any_of(F.col(name) > 1 for name in count_columns)
        ).select(*scope, *count_columns)
        self._split, self.n_split_groups = materialise_with_count(
            split_groups, "split-groups"
        )
        cores = sizes.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(observation.get["rows"] / _ROWS_PER_TASK / cores)
        self._n_tasks = cores * min(max(waves, 1), _MAX_TASKS_PER_CORE)

    def with_block_counts(self, df: DataFrame) -> DataFrame:
        if not self.n_split_groups:
            return df.withColumns(dict.fromkeys(self._blocks, F.lit(1)))
        return join_lookup(df, self._split, self._scope).fillna(1, self._blocks)

    def run(
        self, tiled: DataFrame, tile_index: Column, kernel: Kernel, schema: str
    ) -> DataFrame:
        def run_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns in kernel(Tile(pa.Table.from_batches(batches))):
                batch = pa.record_batch(columns)
                if batch.num_rows:
                    yield batch

        # Tiles are compute-heavy for their byte size, so their partitions must not be coalesced.
        # A group's tiles are assigned round-robin, because hashing would skew the load per task.
        first_task = F.hash(F.concat_ws("|", *self._scope))
        task = F.pmod(first_task + F.col("_tile"), F.lit(self._n_tasks)).cast("int")
        return (
            tiled.withColumn("_tile", tile_index)
            .withColumn("_task", task)
            .repartitionById(self._n_tasks, "_task")
            .groupBy("_tile", *self._scope, "_task")
            .applyInArrow(run_tile, schema)
        )


class SelfJoinTiles:
    """A tiled self-join that compares each pair of rows within a ``scope`` exactly once.

    Group sizes are computed from the scope columns of ``population`` only, so an expensive filter
    on wide columns can be deferred to :meth:`map`.
    """

    def __init__(
        self,
        population: DataFrame,
        scope: Sequence[str],
        max_block_rows: int = MAX_BLOCK_ROWS,
    ) -> None:
        sizes = count_by(population, scope, "_size")
        sizes = sizes.withColumn("_blocks", _num_blocks("_size", max_block_rows))
        self._layout = _TileLayout(
            sizes, scope, ["_blocks"], F.col("_size") * F.col("_blocks")
        )

    @property
    def hold_whole_groups(self) -> bool:
        """Whether every group fits in a single tile."""
        return not self._layout.n_split_groups

    def map(self, points: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on the population or a subset of it. Rows must have a unique ``id``."""
        own_block = _assign_block("id", "_blocks")
        other_block = F.col("_other")
        tiled = (
            self._layout.with_block_counts(points)
            .withColumn("_other", _explode_blocks("_blocks"))
            .select(
                *points.columns,
                F.least(own_block, other_block).alias("_row"),
                F.greatest(own_block, other_block).alias("_column"),
                F.signum(own_block - other_block).cast("byte").alias("_side"),
            )
        )
        column = F.col("_column").cast("long")
        triangular_index = F.shiftright(column * (column + 1), 1) + F.col("_row")
        return self._layout.run(tiled, triangular_index, kernel, schema)


def map_cross_join_tiles(
    left: DataFrame,
    right: DataFrame,
    scope: Sequence[str],
    kernel: Kernel,
    schema: str,
    predicate: Column | None = None,
    max_block_rows: int = MAX_BLOCK_ROWS,
    split_right: bool = True,
) -> DataFrame:
    """Run ``kernel`` on a tiled cross join, covering each pair within a ``scope`` exactly once.

    Rows are identified by ``left_id`` and ``right_id``. ``predicate`` filters both sides after the
    groups are counted, so counting does not read its columns. With ``split_right=False``, every
    tile holds all right rows of its scope, so there must be few of them.
    """
    sizes = combine_counts(
        scope,
        left.select(*scope, F.lit(1).alias("_n_left")),
        right.select(*scope, F.lit(1).alias("_n_right")),
    ).withColumns(
        {
            "_rows": _num_blocks("_n_left", max_block_rows),
            "_columns": (
                _num_blocks("_n_right", max_block_rows) if split_right else F.lit(1)
            ),
        }
    )
    n_tiled_rows = F.col("_n_left") * F.col("_columns") + F.col("_n_right") * F.col(
        "_rows"
    )
    layout = _TileLayout(sizes, scope, ["_rows", "_columns"], n_tiled_rows)

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, side: int
    ) -> DataFrame:
        return layout.with_block_counts(
            df if predicate is None else df.filter(predicate)
        ).select(
            *df.columns,
            "_columns",
            row.alias("_row"),
            column.alias("_column"),
            F.lit(side).cast("byte").alias("_side"),
        )

    sides = [
        assign_tiles(
            left, _assign_block("left_id", "_rows"), _explode_blocks("_columns"), _LEFT
        ),
        assign_tiles(
            right,
            _explode_blocks("_rows"),
            _assign_block("right_id", "_columns"),
            _RIGHT,
        ),
    ]
    grid_index = F.col("_row").cast("long") * F.col("_columns") + F.col("_column")
    return layout.run(union_by_name(sides), grid_index, kernel, schema)
