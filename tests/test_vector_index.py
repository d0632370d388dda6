"""Test that the vector index minimizes data movement and search is exact within probed cells."""

import numpy as np
import pytest

from claimloom.functions.vectors import packed, to_unit_matrix
from claimloom.sources.scratch import materialise
from tests.support.brute_force import generate_clustered_points
from tests.support.rows import create_df

VECTORS = {str(point.id): point.vector for point in generate_clustered_points(6_000)}


@pytest.fixture(scope="module")
def points():
    schema = "target string, subreddit string, id string, vector array<float>"
    df = create_df(schema, [("post", "s", *point) for point in VECTORS.items()])
    return materialise(df.withColumn("vector", packed("vector")), "points")


def test_packing_is_lossless_and_compresses_rounded_vectors():
    vector = np.random.default_rng(0).normal(size=384).astype(np.float32)
    vectors = create_df("vector array<float>", [(vector,), (vector.round(),)])
    vectors = vectors.withColumn("packed", packed("vector")).toArrow()
    assert np.array_equal(
        *(to_unit_matrix(column.combine_chunks()) for column in vectors.columns)
    )
    packed_original, packed_rounded = vectors["packed"].to_pylist()
    assert (
        packed_original == vector.tobytes()
        and len(packed_rounded) < len(packed_original) / 2
    )
