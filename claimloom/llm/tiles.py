"""Partition groups of any size into bounded tiles for pairwise row comparison within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.words import find_runs
from claimloom.operators.components import spanning_edges, union_sets
from claimloom.operators.frames import join_summary


def assign_tiles(
    df: DataFrame,
    group_keys: Sequence[str],
    id_columns: Sequence[str],
    block_rows: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Assign tiles so each ``core`` row is paired with every other row in its group exactly once.

    Core and non-core rows are hashed into separate blocks of about ``block_rows`` rows. A tile is
    a pair of blocks, at least one of which is core. Use ``weight`` to count a large row as several
    rows. Read the result with :func:`read_tiles`.
    """
    is_core = F.col("core")
    block_counts_df = df.groupBy(*group_keys).agg(
        F.ceil(F.sum(is_core.cast("int") * weight) / block_rows).alias("n_core"),
        F.ceil(F.sum((~is_core).cast("int") * weight) / block_rows).alias("n_other"),
    )
    n_core = F.col("n_core")
    n_other = F.col("n_other")
    row_hash = F.xxhash64(*id_columns)
    block_id = F.when(is_core, F.pmod(row_hash, n_core)).otherwise(
        n_core + F.pmod(row_hash, n_other)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_core, n_core + n_other).otherwise(n_core) - 1
    )
    replicated_df = join_summary(
        df, block_counts_df.filter("n_core > 0"), group_keys
    ).select(
        *df.columns, block_id.alias("block"), F.explode(paired_blocks).alias("partner")
    )
    tile_key = F.concat_ws(
        ":", *group_keys, F.least("block", "partner"), F.greatest("block", "partner")
    )
    side = F.signum(F.col("block") - F.col("partner")).cast("byte")
    tiled_df = replicated_df.withColumns({"tile": tile_key, "side": side}).drop(
        *group_keys, "block", "partner"
    )
    return tiled_df.repartition("tile").sortWithinPartitions("tile", "side")


def _split_tile(slices: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    tile = slices[0] if len(slices) == 1 else pa.concat_batches(slices)
    sides = tile["side"].to_numpy()
    n_left = int((sides < 0).sum())
    return (tile.slice(0, n_left), tile.slice(n_left)) if sides[0] else (tile, tile)


def read_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each tile's two blocks; one may be empty. A self-join yields the same block twice."""
    slices: list[pa.RecordBatch] = []
    for batch in batches:
        for start, length in zip(
            *find_runs(batch["tile"].dictionary_encode().indices.to_numpy())
        ):
            if slices and (start or slices[0]["tile"][0] != batch["tile"][0]):
                yield _split_tile(slices)
                slices = []
            slices.append(batch.slice(start, length))
    if slices:
        yield _split_tile(slices)


def spanning_forest(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Reduce a tile's adjacency matrix to a spanning forest, which has fewer edges than nodes."""
    ids = np.concatenate([left["id"], right["id"]])
    roots = np.arange(len(left) + len(right))
    left_indices, right_indices = np.nonzero(adjacency)
    union_sets(roots, left_indices, right_indices + len(left))
    return pa.record_batch(spanning_edges(ids, roots))
