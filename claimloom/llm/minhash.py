"""Near-duplicate detection with circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard.

Documents with identical shingle sets are merged first. Each member of an LSH bucket is then
verified against the bucket leader, which connects a cluster of any size in linear time. Members
that remain in different components are compared in bounded tiles that emit spanning forests. As a
result, buckets are never truncated and clusters never expand to one row per pair.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.documents import has_words, other_columns, with_text_fields
from claimloom.llm.staging import staged
from claimloom.llm.tiles import assign_tiles, read_tiles, spanning_forest
from claimloom.llm.words import TokenizedTexts, mix64, text_chunks, window_hashes
from claimloom.operators.components import connected_components
from claimloom.operators.frames import join_lookup
from claimloom.sources.scratch import materialise, materialise_with_count

# Shingles are hashed to positions 0 .. 2 ** _POSITION_BITS - 1, the domain of the permutations.
_POSITION_BITS = 20
_SHINGLE_BATCH_SIZE = 1024
# Texts larger than this count as multiple rows when sizing tiles.
_BYTES_PER_ROW = 8192
_EDGE_SCHEMA = "left_id long, right_id long"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 17,000 at exactly 80% similarity and 1
    in 4 million at 85%. ``block_rows`` bounds per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_width: int = 6
    seed: int = 0
    block_rows: int = 256

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_width

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature coordinates for a candidate pair.

        Set five standard deviations below the expected count at the similarity threshold.
        """
        prob = self.percent / 100
        return self.coordinates * prob - 5 * math.sqrt(
            self.coordinates * prob * (1 - prob)
        )


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash where coordinate ``k`` is the minimum ``second[(first[x] + k) mod D]`` over a set."""

    coordinates: int
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def drawn(cls, coordinates: int, seed: int) -> "CirculantMinHash":
        """Create a hasher from two random permutations.

        The second is padded with its own prefix so that shifts do not need to wrap around.
        """
        rng = np.random.default_rng(seed)
        first, second = (
            rng.permutation(1 << _POSITION_BITS).astype(np.int32) for _ in range(2)
        )
        return cls(
            coordinates, first, np.concatenate([second, second[: coordinates - 1]])
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set. A shingle's shifts are contiguous in memory."""
        shifts = sliding_window_view(self.second, self.coordinates)
        signatures = np.full(
            (len(sets), self.coordinates), 1 << _POSITION_BITS, np.int32
        )
        for signature, shingles in zip(signatures, sets):
            positions = self.first[shingles >> (64 - _POSITION_BITS)]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                batch_min = shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                )
                np.minimum(signature, batch_min, out=signature)
        return signatures


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    A text shorter than ``width`` words produces a single shingle, or none if it has no words.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    for hashes in np.split(words.hashes(), words.bounds[1:-1]):
        shingles = np.sort(window_hashes(hashes, min(width, max(len(hashes), 1))))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _compute_signatures(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    # The two broadcast permutations take 8 MB regardless of corpus size.
    hasher = CirculantMinHash.drawn(similarity.coordinates, similarity.seed)
    broadcast = docs.sparkSession.sparkContext.broadcast(vars(hasher))

    def hash_batch(texts: list[bytes]) -> dict[str, list]:
        sets = list(shingle_sets(texts, similarity.shingle_words))
        signatures = CirculantMinHash(**broadcast.value).signatures(sets)
        buckets = mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
        for values in np.split(
            signatures.astype(np.uint64), similarity.band_width, axis=1
        ):
            buckets = mix64(buckets + values)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_key": [hashlib.sha256(shingles).hexdigest()[:32] for shingles in sets],
            "buckets": list(buckets.view(np.int64)),
            "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
        }

    schema = "n_shingles long, set_key string, buckets array<long>, sketch binary"
    return with_text_fields(docs, hash_batch, schema).drop("text")


def _iter_shingle_sets(texts: pa.Array, rule: MinHashConfig) -> Iterator[np.ndarray]:
    for chunk in text_chunks(texts):
        yield from shingle_sets(chunk, rule.shingle_words)


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], rule: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        is_similar = []
        for left, right in zip(
            *(
                _iter_shingle_sets(pairs[name], rule)
                for name in ("text", "partner_text")
            )
        ):
            intersection = len(np.intersect1d(left, right, assume_unique=True))
            union = len(left) + len(right) - intersection
            is_similar.append(100 * intersection >= rule.percent * union)
        yield pairs.select(["left_id", "right_id"]).filter(is_similar)


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return distinct ``(left_id, right_id)`` pairs whose exact Jaccard meets the threshold."""
    pairs = join_lookup(
        pairs.distinct(), texts.toDF("right_id", "text"), "right_id", "inner"
    )
    pairs = join_lookup(
        pairs, texts.toDF("left_id", "partner_text"), "left_id", "inner"
    )
    return pairs.mapInArrow(
        partial(_filter_similar_pairs, rule=similarity), _EDGE_SCHEMA
    )


def _find_candidate_edges(
    batches: Iterator[pa.RecordBatch], rule: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests of cross-component pairs that pass the size and signature filters."""

    def unpack(block: pa.RecordBatch) -> list[np.ndarray]:
        sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8)
        numeric_columns = [
            block[name].to_numpy() for name in ("component", "n_shingles")
        ]
        return [*numeric_columns, sketches.reshape(-1, rule.coordinates)]

    for left, right in read_tiles(batches):
        components, sizes, sketches = zip(unpack(left), unpack(right))
        is_candidate = 100 * np.minimum.outer(
            *sizes
        ) >= rule.percent * np.maximum.outer(*sizes)
        is_candidate &= np.not_equal.outer(*components)
        rows, columns = np.nonzero(is_candidate)
        n_matches = (sketches[0][rows] == sketches[1][columns]).sum(
            axis=1, dtype=np.uint16
        )
        is_candidate[rows, columns] = n_matches >= rule.least_agreement
        if is_candidate.any():
            yield spanning_forest(left, right, is_candidate)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between left and right sets as a matrix product."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def to_incidence(sets: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
        is_member = [
            hashes[np.searchsorted(hashes[:-1], shingles)] == shingles
            for hashes in sets
        ]
        return np.array(is_member, np.float32)

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _SHINGLE_BATCH_SIZE):
        shingles = shared[start : start + _SHINGLE_BATCH_SIZE]
        sizes += (
            to_incidence(left, shingles) @ to_incidence(right, shingles).T
        ).astype(np.int64)
    return sizes


def _find_exact_edges(
    batches: Iterator[pa.RecordBatch], rule: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for left, right in read_tiles(batches):
        if len(left) and len(right):
            sets = [
                list(_iter_shingle_sets(block["text"], rule)) for block in (left, right)
            ]
            intersection = _intersection_sizes(*sets)
            union = (
                np.add.outer(*(list(map(len, side)) for side in sets)) - intersection
            )
            yield spanning_forest(
                left, right, 100 * intersection >= rule.percent * union
            )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(df, components, "id").withColumn(
        "component", F.coalesce("component", "id")
    )


def _filter_multi_component_buckets(members: DataFrame, key: str) -> DataFrame:
    """Keep members of buckets, identified by ``key``, that contain multiple components.

    ``core`` is false for a bucket's largest component, which need not be compared with itself.
    """
    sizes = members.groupBy(key, "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    buckets = (
        sizes.groupBy(key)
        .agg(largest, F.count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    is_core = (F.col("component") != F.col("largest")).alias("core")
    return join_lookup(members, buckets, key, "inner").select(*members.columns, is_core)


def _find_cross_component_edges(
    non_leaders: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    rule: MinHashConfig,
) -> DataFrame:
    """Find edges between components that share a bucket but were not connected via its leader.

    Members are first grouped into candidate clusters by signature. Full shingle sets are then
    compared once per cluster, regardless of how many bands its members collided in.
    """
    members = _filter_multi_component_buckets(
        _with_component(non_leaders, components), "bucket"
    )
    members = join_lookup(
        members, sets.select("id", "n_shingles", "sketch"), "id", "inner"
    )
    tiles = assign_tiles(
        materialise(members, "mixed"), ["bucket"], ["id"], rule.block_rows
    )
    candidates = tiles.mapInArrow(
        partial(_find_candidate_edges, rule=rule), _EDGE_SCHEMA
    ).distinct()

    clusters = materialise(
        connected_components(candidates).toDF("id", "area"), "neighbourhoods"
    )
    members = _filter_multi_component_buckets(
        _with_component(clusters, components), "area"
    )
    members = materialise(join_lookup(members, texts, "id", "inner"), "neighbours")
    weight = F.greatest(F.length("text") / _BYTES_PER_ROW, F.lit(1))
    tiles = assign_tiles(members, ["area"], ["id"], rule.block_rows, weight)
    return tiles.mapInArrow(partial(_find_exact_edges, rule=rule), _EDGE_SCHEMA)


def _cluster_shingle_sets(
    sets: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return ``(id, component)`` for each distinct shingle set that has a near duplicate."""
    banded = sets.select("id", F.explode("buckets").alias("bucket"))
    id_range = banded.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    members = join_lookup(
        banded, id_range.filter("leader < last").drop("last"), "bucket", "inner"
    )
    members = materialise(members, "members")
    texts = join_lookup(texts, members.select("id").distinct(), "id", "left_semi")
    texts = materialise(texts.distinct(), "candidates")
    texts = texts.filter(has_words()).withColumn("text", F.col("text").cast("binary"))

    non_leaders = members.filter("id != leader")
    pairs = non_leaders.select(
        F.col("leader").alias("left_id"), F.col("id").alias("right_id")
    )
    edges = materialise(_verify_candidate_pairs(pairs, texts, similarity), "links")
    components = materialise(connected_components(edges), "components")
    cross_edges = _find_cross_component_edges(
        non_leaders.drop("leader"), components, sets, texts, similarity
    )
    cross_edges, n_cross_edges = materialise_with_count(cross_edges, "bridges")
    return (
        connected_components(edges.union(cross_edges)) if n_cross_edges else components
    )


@staged
def duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    Two texts match if the Jaccard similarity of their ASCII-lowercased word shingles is at least
    ``similarity.percent``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. Texts are never truncated; those that are null or have no words
    match nothing. Rows sharing an id are treated as one document that can match on any of its
    texts. Rows with a null id are kept, with a null component. Other columns are ignored. Empty
    input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = materialise(_compute_signatures(docs, similarity), "signatures")
    signatures = signatures.withColumn(
        "set_key", F.when(F.isnotnull("doc_id"), F.col("set_key"))
    )
    set_attributes = [
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    ]
    sets = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
    sets = materialise(sets.agg(F.min("doc_id").alias("id"), *set_attributes), "sets")

    texts = docs.select(F.col("doc_id").alias("id"), "text")
    labels = _with_component(
        sets.select("set_key", "id"), _cluster_shingle_sets(sets, texts, similarity)
    )
    component = F.coalesce("component", "doc_id")
    return join_lookup(signatures, labels, "set_key").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one full row per group from :func:`duplicate_groups`, plus all rows with a null id.

    If multiple rows share a retained id, keep the one whose JSON representation sorts first.
    """
    status = duplicate_groups(docs, similarity).groupBy("doc_id")
    status = status.agg(
        F.bool_and("kept").alias("kept"), F.count("doc_id").alias("n_rows")
    )
    duplicates = status.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    duplicates = materialise(duplicates, "verdicts")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = join_lookup(rows, duplicates.select("doc_id"), "doc_id", "left_anti")
    if not duplicates.filter("kept").isEmpty():
        by_id = join_lookup(
            rows, duplicates.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(by_id.agg(F.min_by("row", F.to_json("row"))))
    return deduplicated.select(other_columns(docs, [], within="row"))
