"""NumPy-based word tokenization and sliding windows for small batches of texts within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of about this size to keep temporary arrays small.
_CHUNK_BYTES = 1 << 19

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of whole texts as UTF-8 bytes, treating nulls as empty texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
    for start, count in zip(*find_runs(chunk_ids)):
        yield texts.slice(start, count).to_pylist()


def row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches on ``text`` with :func:`text_chunks`, yielding ``(other columns, texts)``."""
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in text_chunks(batch["text"]):
            yield remaining.slice(0, len(texts)), texts
            remaining = remaining.slice(len(texts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _GOLDEN_RATIO
        hashes += word_hashes[offset : offset + n_windows]
    return hashes


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``i`` has ``counts[i]`` words."""

    def __init__(self, texts: list[bytes], word_bytes: bytes = _NOT_SPACE) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * _GOLDEN_RATIO)

        long_words = np.flatnonzero(lengths > 8)
        word_indices, block_indices = expand_counts((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        offsets = 8 * block_indices + 8
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        tails = blocks[self.starts[word_indices] + offsets] & masks
        np.add.at(hashes, word_indices, mix64(mix64(tails) + offsets.view(np.uint64)))
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each window contained in a single text."""
        text_indices, offsets = expand_counts(np.maximum(self.counts - width + 1, 0))
        return text_indices, self.bounds[text_indices] + offsets

    def passages(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the bytes of each span of ``counts[i]`` words from word ``start_indices[i]``."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())
