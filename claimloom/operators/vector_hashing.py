"""Locality-sensitive hashing (LSH): bucket vectors so that similar ones are likely to collide.

Each hash digit is a cross-polytope hash: it identifies which of a few random directions, or their
opposites, is nearest to the vector. This needs several times fewer tables than one bit per
direction (Andoni et al., 2015), and every table adds one shuffled row per vector.

That row holds a sketch quantised to two bits per component. The full vector is shuffled only to
buckets where its sketch is close to one that it did not collide with in an earlier table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.vectors import min_unrounded_cosine, packed, to_unit_matrix
from claimloom.operators.frames import join_vectors
from claimloom.operators.tiles import MAX_BLOCK_ROWS, Columns, SelfJoinTiles, Tile
from claimloom.sources.scratch import materialise

BUCKET_KEY = ["table", "bucket"]
BUCKET_ROWS = 2_048

# With more directions per digit, hashing would cost more than the tables it saves.
_MAX_DIRECTIONS = 64
_NUM_TRIALS = 20_000
_SEED = 20_250_301
# Sketch similarity may fall below the threshold by this many standard errors, which gives a
# false negative rate of about one in a billion for pairs exactly at the threshold.
_SKETCH_MARGIN = 6
# Maps each possible sketch byte to the four 2-bit values it encodes.
_SKETCH_DECODE_TABLE = (
    (np.arange(256)[:, None] >> np.arange(6, -1, -2) & 3) - 1.5
).astype(np.float32)


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Return the index of the nearest signed direction, given projections along the last axis."""
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: the number of tables, digits per hash and directions per digit."""

    n_tables: int
    n_digits: int
    n_directions: int

    @classmethod
    def sized_for(
        cls,
        n_points: int,
        threshold: float,
        recall: float,
        bucket_rows: int = BUCKET_ROWS,
    ) -> "HashTables":
        """Choose parameters that find a pair at the threshold with probability ``recall``.

        The hash space grows with the data to keep bucket sizes near ``bucket_rows``. The per-digit
        collision probability has no closed form, so it is estimated by seeded Monte Carlo trials.
        """
        n_buckets = max(n_points / bucket_rows, 2)
        n_digits = math.ceil(math.log(n_buckets, 2 * _MAX_DIRECTIONS))
        n_directions = math.ceil(n_buckets ** (1 / n_digits) / 2)
        cosine = min(threshold, 0.999)
        first, noise = np.random.default_rng(_SEED).normal(
            size=(2, _NUM_TRIALS, n_directions)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        collision_prob = (
            np.mean(_cross_polytope_hash(first) == _cross_polytope_hash(second))
            ** n_digits
        )
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        return cls(n_tables, n_digits, n_directions)

    def buckets_in(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each row of ``vectors`` in the given hash table."""
        shape = (vectors.shape[1], self.n_digits * self.n_directions)
        projections = vectors @ np.random.default_rng([_SEED, table]).normal(size=shape)
        digits = _cross_polytope_hash(
            projections.reshape(-1, self.n_digits, self.n_directions)
        )
        return digits @ (2 * self.n_directions) ** np.arange(self.n_digits)


@cache
def _random_rotation(dimensions: int) -> np.ndarray:
    """Return a random rotation, with the output dimension padded so sketches are byte-aligned."""
    shape = (4 * math.ceil(dimensions / 4), dimensions)
    return np.linalg.qr(np.random.default_rng([_SEED, *shape]).normal(size=shape))[0].T


def _encode_sketches(column: pa.Array) -> pa.Array:
    """Quantise each vector to a scale factor and two bits per rotated component.

    Scaling makes the quantisation error orthogonal to the vector, and the rotation randomises its
    direction. The dot product of two sketches therefore estimates the cosine similarity of any two
    vectors (Gao and Long, 2024).
    """
    vectors = to_unit_matrix(column)
    rotated = vectors @ _random_rotation(vectors.shape[1])
    levels = np.clip(np.floor(rotated * math.sqrt(rotated.shape[1])) + 2, 0, 3)
    scales = (1 / np.einsum("ij,ij->i", levels - 1.5, rotated)).astype("<f4")
    codes = (levels.reshape(len(levels), -1, 4) @ [64, 16, 4, 1]).astype(np.uint8)
    rows = np.hstack([scales[:, None].view(np.uint8), codes])
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )
    values = _SKETCH_DECODE_TABLE.take(rows[:, 4:], axis=0).reshape(len(rows), -1)
    return values * rows[:, :4].copy().view("<f4")


def find_new_pairs_in_tile(
    tile: Tile, vectors: np.ndarray, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices and dot products of similar pairs that did not collide in an earlier table."""

    def compute_dot_products(rows: slice, columns: slice) -> np.ndarray:
        return vectors[rows] @ vectors[columns].T

    shape = (len(tile), tile["table"][0].as_py())
    earlier_tables = tile["earlier_buckets"].flatten().to_numpy().reshape(shape).T
    for a, b, scores in tile.pairs(
        compute_dot_products, min_similarity, next(iter(earlier_tables), None)
    ):
        for buckets in earlier_tables:
            is_new = buckets[a] != buckets[b]
            a = a[is_new]
            b = b[is_new]
            scores = scores[is_new]
        yield a, b, scores


def _filter_candidates(tile: Tile, threshold: float) -> Iterator[Columns]:
    """Yield the points in a bucket whose sketches indicate a new pair may reach ``threshold``."""
    sketches = _decode_sketches(tile["sketch"])
    cosine = min_unrounded_cosine(threshold)
    error = max(np.einsum("ij,ij->i", sketches, sketches).max() - 1, 1e-4)
    variance = (2 * error * max(1 - cosine**2, 0) + error**2) / (sketches.shape[1] - 1)
    is_candidate = np.zeros(len(tile), bool)
    for a, b, _ in find_new_pairs_in_tile(
        tile, sketches, cosine - _SKETCH_MARGIN * math.sqrt(variance)
    ):
        is_candidate[a] = is_candidate[b] = True
    yield {name: tile[name].filter(is_candidate) for name in ("id", "table")}


def hash_into_buckets(
    valid_vectors: DataFrame,
    tables: HashTables,
    threshold: float,
    scope: Sequence[str] = (),
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> tuple[SelfJoinTiles, DataFrame]:
    """Return self-join tiles for the buckets of each ``scope``, and the candidate vectors.

    A vector has one row for every ``table`` in which it may first collide with a similar vector,
    with its ``bucket`` in that table and its ``earlier_buckets``.
    """

    def hash_vectors(column: pa.Array) -> pa.Array:
        vectors = to_unit_matrix(column)
        buckets = [
            tables.buckets_in(table, vectors) for table in range(tables.n_tables)
        ]
        return pa.array(list(np.column_stack(buckets).astype(np.int32)))

    def explode_buckets(df: DataFrame) -> DataFrame:
        exploded = df.select("*", F.posexplode("buckets").alias(*BUCKET_KEY))
        earlier_buckets = F.slice("buckets", 1, F.col("table"))
        return exploded.withColumn("earlier_buckets", earlier_buckets).drop("buckets")

    derived_columns = {
        "buckets": F.arrow_udf(hash_vectors, "array<int>")("vector"),
        "sketch": F.arrow_udf(_encode_sketches, "binary")("vector"),
        "vector": packed("vector"),
    }
    hashed = materialise(valid_vectors.withColumns(derived_columns), "hashed-vectors")
    sketches = explode_buckets(hashed.select(*scope, "id", "sketch", "buckets"))
    tiles = SelfJoinTiles(sketches, [*scope, *BUCKET_KEY], max_block_rows)
    schema = f"id {dict(valid_vectors.dtypes)['id']}, table int"
    candidates = tiles.map(
        sketches, partial(_filter_candidates, threshold=threshold), schema
    )
    candidates = candidates.groupBy("id").agg(F.collect_set("table").alias("tables"))
    vectors = explode_buckets(join_vectors(hashed.drop("sketch"), candidates, "id"))
    return tiles, vectors.filter(F.array_contains("tables", F.col("table"))).drop(
        "tables"
    )
