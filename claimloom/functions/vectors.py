"""Validation, serialisation and similarity of embedding vectors from external models."""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities are rounded to six places before they are compared or ranked, so that results do
# not depend on floating-point summation order.
SIMILARITY_PLACES = 6
SIMILARITY_SCALE = 10**SIMILARITY_PLACES

_PACKED_DTYPE = "<f4"
# Compressed vectors are prefixed with this NaN bit pattern, which no valid vector contains.
_COMPRESSION_MARKER = b"\xff\xff\xff\x7f"
# Raw deflate with the smallest window, which minimises the setup cost per vector.
_WINDOW_BITS = -9


def is_valid_vector(column: str, dimensions: int) -> Column:
    """Check that the vector has ``dimensions`` finite values, not all zero. Never returns null."""
    infinity = F.lit(math.inf).cast("float")
    # This also rejects NaN, which sorts above infinity, and null elements, for which
    # array_contains returns null when there is no match.
    is_finite = (F.array_max(column) < infinity) & ~F.array_contains(column, -infinity)
    is_valid = (
        (F.size(column) == dimensions) & is_finite & F.exists(column, lambda x: x != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def fingerprint(column: str) -> Column:
    """Compute a 128-bit digest for grouping equal vectors without element-wise comparison."""
    return F.concat_ws(
        ":", F.hex(F.xxhash64(column)), F.hex(F.xxhash64(F.lit(1), column))
    )


def cosine(left: str, right: str) -> Column:
    """Compute the rounded cosine similarity of two valid vectors in the same row."""

    def dot(first: str, second: str) -> Column:
        products = F.zip_with(first, second, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    similarity = F.try_divide(
        dot(left, right), F.sqrt(dot(left, left) * dot(right, right))
    )
    return F.round(similarity, SIMILARITY_PLACES)


def _serialise_vector(vector: np.ndarray) -> bytes:
    """Serialise a vector losslessly, byte-shuffled and deflated if that at least halves it."""
    values = vector.astype(_PACKED_DTYPE)
    compressor = zlib.compressobj(
        1, wbits=_WINDOW_BITS, memLevel=3, strategy=zlib.Z_RLE
    )
    deflated = (
        compressor.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes())
        + compressor.flush()
    )
    return (
        _COMPRESSION_MARKER + deflated
        if 2 * len(deflated) <= values.nbytes
        else values.tobytes()
    )


def _decompress_vector(row: bytes) -> bytes:
    if not row.startswith(_COMPRESSION_MARKER):
        return row
    byte_planes = zlib.decompress(row[len(_COMPRESSION_MARKER) :], _WINDOW_BITS)
    return np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.copy().tobytes()


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy()
    else:
        values = np.frombuffer(
            b"".join(map(_decompress_vector, vectors.to_pylist())), _PACKED_DTYPE
        )
    return values.reshape(len(vectors), -1)


def packed(column: str) -> Column:
    """Pack valid vectors as binary, which Spark stores and shuffles faster than arrays.

    Vectors that are already packed are returned unchanged.
    """

    def pack(vectors: pa.Array) -> pa.Array:
        if not pa.types.is_list(vectors.type):
            return vectors
        rows = vectors.to_numpy(zero_copy_only=False)
        return pa.array([_serialise_vector(row) for row in rows], pa.binary())

    return F.arrow_udf(pack, "binary")(column)


def to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors, packed or not, to L2-normalised matrix rows."""
    matrix = _as_matrix(vectors).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1)[:, None]
    return matrix


def quantise_similarity(cosines: np.ndarray) -> np.ndarray:
    """Round cosines to integer millionths, half away from zero, even if one ULP short of a tie."""
    return (cosines * SIMILARITY_SCALE + np.copysign(0.5 + 1e-8, cosines)).astype(
        np.int64
    )


def min_unrounded_cosine(threshold: float) -> float:
    """Return the smallest cosine that rounds to at least ``threshold``, which must be positive."""
    return (round(threshold * SIMILARITY_SCALE) - 0.5 - 1e-8) / SIMILARITY_SCALE
