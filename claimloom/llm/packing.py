"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Documents are split only if they exceed the maximum sequence length (Ding et al., 2024). Pieces are
hash-partitioned into shards, and each shard is packed independently, longest piece first. Each
piece goes into the open sequence with the smallest remaining capacity that fits it. If there is
none, a new sequence is opened with the lowest cost per token among the lengths that fit. Finally,
each sequence is shrunk to the cheapest length that fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.documents import (
    div,
    replicate_rows,
    deduplicate_with_row_key,
    compute_row_sizes,
    split_words,
)

# Sequence cost in tokens: fixed overhead + sequence length + a quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

_PIECE_SCHEMA = (
    "doc_id long, row_key string, copy long, size long, start long, length long"
)
_PLACEMENT_SCHEMA = "sequence_id long, position long, capacity long, fill long"


def best_fit(lengths: list[int], costs: Mapping[int, float]) -> dict[str, np.ndarray]:
    """Pack pieces in order and return the sequence id, position, capacity and fill for each."""
    capacities = sorted(costs)
    eligible = [capacities[start:] for start in range(len(capacities))]
    initial_capacities = [
        min(sizes, key=lambda size: costs[size] / size) for sizes in eligible
    ]
    final_capacities = np.array([min(sizes, key=costs.get) for sizes in eligible])

    open_sequences: list[tuple[int, int]] = []
    sequence_ids, positions, fills = [], [], []
    for length in lengths:
        best_index = bisect_left(open_sequences, (length, 0))
        if best_index < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_index)
        else:
            remaining = initial_capacities[bisect_left(capacities, length)]
            sequence_id = len(fills)
            fills.append(0)
        sequence_ids.append(sequence_id)
        positions.append(fills[sequence_id])
        fills[sequence_id] += length
        if remaining > length:
            insort(open_sequences, (remaining - length, sequence_id))

    fill = np.array(fills)[sequence_ids]
    return {
        "sequence_id": np.array(sequence_ids),
        "position": np.array(positions),
        "capacity": final_capacities[np.searchsorted(capacities, fill)],
        "fill": fill,
    }


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "row_key", "copy", "start")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    placements = best_fit(pieces["length"].to_pylist(), costs)
    placements["sequence_id"] += pieces["shard"][0].as_py() << 32
    pieces = pieces.drop_columns("shard")
    return pa.table(dict(zip(pieces.column_names, pieces.columns)) | placements)


def pack(
    docs: DataFrame,
    size: str | None = None,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Return one row per piece with its ``start`` and ``length`` in the document and its placement.

    A placement consists of a ``sequence_id``, the ``position`` in that sequence, and the sequence's
    ``capacity`` and ``fill``. ``size`` names a token count column and defaults to the word count of
    ``text``. ``costs`` maps each allowed length to the cost of one sequence.

    Every token is packed exactly once, including in rows with a null id. Duplicate rows are all
    packed and numbered by ``copy``. Length ties are broken by id, so results are deterministic. A
    null or empty document produces one row with length 0 and a null placement. Other columns are
    dropped. Empty input produces empty output.
    """
    row_sizes = compute_row_sizes(docs, size)
    max_len = max(costs)
    n_pieces = row_sizes.agg(
        F.sum(F.col("n_copies") * div(F.col("size") + max_len - 1, max_len))
    )
    n_shards = math.ceil((n_pieces.first()[0] or 1) / shard_pieces)
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_len)
    )
    pieces = (
        replicate_rows(row_sizes, "n_copies", "copy")
        .select("doc_id", "row_key", "copy", "size", F.explode(starts).alias("start"))
        .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(max_len)))
    )
    packed = (
        pieces.filter("length > 0")
        .withColumn(
            "shard", F.pmod(F.xxhash64("row_key", "copy", "start"), F.lit(n_shards))
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, costs),
            f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}",
        )
    )
    return packed.unionByName(pieces.filter("length = 0"), allowMissingColumns=True)


def with_piece_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to the pieces that :func:`pack` produced from ``docs`` using word counts.

    Unsplit documents keep their original text. For split ones, words are joined by spaces.
    """
    by_row = pieces.groupBy("row_key", "copy").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    words = F.when(F.size("pieces") > 1, split_words("row.text"))
    joined = by_row.join(deduplicate_with_row_key(docs), "row_key")
    joined = joined.select("pieces", "row.text", words.alias("words"))
    piece_words = F.slice(
        "words", F.col("start").cast("int") + 1, F.col("length").cast("int")
    )
    return joined.select("text", "words", F.inline("pieces")).select(
        *pieces.columns,
        F.coalesce(F.array_join(piece_words, " "), "text").alias("text"),
    )
