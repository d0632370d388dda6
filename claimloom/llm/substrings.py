"""Exact substring deduplication using matching statistics over one FM-index per shard.

Searching every shard for every document would be quadratic, so text is routed only to shards where
it can match. Each word window has an *anchor* (its minimizer): the n-gram in it with the smallest
hash. Identical windows have identical anchors, and one of the regions containing an anchor is
chosen as its *owner*. Passages are partitioned by owner, so a duplicate lands in the same shard as
its original, and text whose anchors are unique is skipped. Hashes are used only for routing. The
index confirms each repeat by comparing the actual words.

A skewed owner is split across several shards. Text that remains unmatched in those shards is routed
again, with full windows as anchors, until no owner needs splitting.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.documents import div, limit_text_batches, other_columns
from claimloom.llm.fm_index import FMIndex
from claimloom.llm.staging import staged
from claimloom.llm.words import (
    TokenizedTexts,
    row_chunks,
    find_runs,
    mix64,
    expand_counts,
    window_hashes,
)
from claimloom.operators.frames import join_summary, join_lookup, union_by_name
from claimloom.sources.scratch import materialise, materialise_with_metric

WINDOW_WORDS = 50
SHARD_WORDS = 300_000

# Passages are searched in lockstep, so long runs are split into chunks of this many windows.
_PASSAGE_WINDOWS = 128

# A fragment is a piece of text plus its location: document id, document digest and word offset.
_LOCATION_COLUMNS = ["doc_id", "digest", "offset"]
_LOCATION_SCHEMA = "doc_id long, digest long, offset long"


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor of ``width`` words."""
    for locations, texts in row_chunks(batches):
        words = TokenizedTexts(texts)
        text_indices, starts = words.windows(window)
        hashes = mix64(window_hashes(words.hashes(), width))
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        n_covered = 1
        while step := min(n_covered, window - width + 1 - n_covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered = n_covered + step
        anchor_positions = rolling_min[starts].astype(np.uint32)
        run_starts, run_lengths = find_runs(anchor_positions)
        yield (
            locations.take(text_indices[run_starts])
            .append_column(
                "first",
                pa.array(starts[run_starts] - words.bounds[text_indices[run_starts]]),
            )
            .append_column("n_windows", pa.array(run_lengths))
            .append_column(
                "anchor", pa.array(hashes[anchor_positions[run_starts]].view(np.int64))
            )
        )


@staged
def _routes(
    fragments: DataFrame, window: int, anchor_words: int, owned_windows: int
) -> DataFrame:
    """Return each fragment's window runs whose anchor also occurs elsewhere, with their owners."""
    schema = f"{_LOCATION_SCHEMA}, first long, n_windows long, anchor long"
    anchors_df = fragments.mapInArrow(
        partial(_extract_anchors, window=window, width=anchor_words), schema
    )
    anchors_df = materialise(anchors_df, "anchors")
    region = F.xxhash64(
        "doc_id", "digest", div(F.col("offset") + F.col("first"), owned_windows)
    )
    owners_df = anchors_df.groupBy("anchor").agg(
        F.min(region).alias("owner"), F.count("*").alias("n")
    )
    shared_anchors_df = join_lookup(
        anchors_df, owners_df.filter("n > 1"), "anchor", "inner"
    )
    routes = F.sort_array(F.collect_set(F.struct("first", "n_windows", "owner")))
    return shared_anchors_df.groupBy(*_LOCATION_COLUMNS).agg(routes.alias("routes"))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of routed windows, merging adjacent runs that have the same owner."""
    for rows, texts in row_chunks(batches):
        words, routes = TokenizedTexts(texts), rows["routes"].flatten()
        row_indices, _ = expand_counts(pc.list_value_length(rows["routes"]).to_numpy())
        route_starts, n_windows, owners = (
            field.to_numpy() for field in routes.flatten()
        )
        run_starts, _ = find_runs(
            row_indices, owners, route_starts + n_windows - np.cumsum(n_windows)
        )
        run_sizes = np.add.reduceat(n_windows, run_starts)

        run_indices, chunk_indices = expand_counts(-(-run_sizes // _PASSAGE_WINDOWS))
        route_indices = run_starts[run_indices]
        chunk_offsets = chunk_indices * _PASSAGE_WINDOWS
        n_words = (
            np.minimum(run_sizes[run_indices] - chunk_offsets, _PASSAGE_WINDOWS)
            + window
            - 1
        )
        row_indices = row_indices[route_indices]
        starts = route_starts[route_indices] + chunk_offsets
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_indices),
                "digest": rows["digest"].take(row_indices),
                "offset": rows["offset"].to_numpy()[row_indices] + starts,
                "text": words.passages(words.bounds[row_indices] + starts, n_words),
                "n_words": n_words,
                "owner": owners[route_indices],
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return intervals that repeat earlier text (null ``text``) or need another search pass."""
    shard = shard.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
    shard = shard.take(
        find_runs(*(shard[name].to_numpy() for name in _LOCATION_COLUMNS))[0]
    )
    words = TokenizedTexts(shard["text"].to_pylist())
    tokens = pc.ascii_split_whitespace(shard["text"].cast(pa.string(), safe=False))
    token_ids = tokens.combine_chunks().flatten().dictionary_encode().indices.to_numpy()
    encoded = np.insert(token_ids + 1, words.bounds[1:], 0)
    match_lengths = FMIndex(encoded).matching_statistics(
        encoded, np.arange(len(encoded))
    )[encoded != 0]

    row_indices, starts = words.windows(window)
    is_repeated = match_lengths[starts] >= window
    run_starts, run_lengths = find_runs(row_indices, is_repeated)
    row_indices = row_indices[run_starts]
    starts = starts[run_starts]
    is_repeated = is_repeated[run_starts]
    n_words = run_lengths + window - 1
    intervals = {
        "doc_id": shard["doc_id"].take(row_indices),
        "digest": shard["digest"].take(row_indices),
        "offset": shard["offset"].to_numpy()[row_indices]
        + starts
        - words.bounds[row_indices],
        "text": pc.if_else(is_repeated, None, words.passages(starts, n_words)),
        "n_words": n_words,
    }
    return pa.table(intervals).filter(
        is_repeated | shard["crowded"].to_numpy()[row_indices]
    )


def _search_repeats(
    fragments: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    # With full windows as anchors, an owner's distinct windows fill at most a quarter of a split,
    # so each additional pass shrinks a skewed owner by a factor of at least four.
    split_words = max(shard_words // 4, 4 * window)
    routes_df = _routes(fragments, window, anchor_words, split_words // (4 * window))
    interval_schema = f"{_LOCATION_SCHEMA}, text binary, n_words long"
    passages_df = join_lookup(
        fragments, routes_df, _LOCATION_COLUMNS, "inner"
    ).mapInArrow(
        partial(_extract_passages, window=window), f"{interval_schema}, owner long"
    )
    passages_df, total_words = materialise_with_metric(
        passages_df, "passages", F.sum("n_words")
    )

    split_counts_df = passages_df.groupBy("owner").agg(
        F.ceil(F.sum("n_words") / split_words).alias("n_parts")
    )
    salt = F.pmod(F.xxhash64(*_LOCATION_COLUMNS), F.col("n_parts"))
    shard_id = F.pmod(
        F.xxhash64("owner", salt), F.lit(math.ceil((total_words or 1) / shard_words))
    )
    return (
        join_summary(
            passages_df, split_counts_df.filter("n_parts > 1"), ["owner"], "left"
        )
        .select(
            *_LOCATION_COLUMNS,
            "text",
            F.isnotnull("n_parts").alias("crowded"),
            shard_id.alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _search_shard(shard, window), interval_schema)
    )


@staged
def repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return ``(doc_id, digest, spans)`` for documents that repeat an earlier ``window`` of words.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    ``spans`` holds sorted, possibly overlapping ``(start, end)`` word offsets. ``digest`` is the
    text's ``xxhash64``, which distinguishes and orders different texts that share an id. Each index
    holds about ``shard_words`` words, which bounds memory per task and never affects the result.
    """
    limit_text_batches(docs.sparkSession)
    fragments = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.lit(0).cast("long").alias("offset"),
        F.col("text").cast("binary").alias("text"),
    )
    matched_dfs = []
    anchor_words = math.ceil(0.4 * window)
    n_unresolved = 1
    while n_unresolved:
        intervals_df = _search_repeats(fragments, window, anchor_words, shard_words)
        intervals_df, n_unresolved = materialise_with_metric(
            intervals_df, "intervals", F.count("text")
        )
        matched_dfs.append(intervals_df.filter(F.isnull("text")))
        fragments = intervals_df.filter(F.isnotnull("text")).drop("n_words")
        anchor_words = window

    span = F.struct(
        F.col("offset").alias("start"), F.expr("offset + n_words").alias("end")
    )
    spans = F.sort_array(F.collect_list(span)).alias("spans")
    return union_by_name(matched_dfs).groupBy("doc_id", "digest").agg(spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for rows, chunk in row_chunks([pa.record_batch({"text": texts, "spans": spans})]):
        words = TokenizedTexts(chunk)
        for i, (text, text_spans) in enumerate(zip(chunk, rows["spans"].to_pylist())):
            n_kept = n_words = words.counts[i]
            if text_spans:
                starts = np.array([0, *(span["end"] for span in text_spans)])
                lengths = (
                    np.array([*(span["start"] for span in text_spans), n_words])
                    - starts
                )
                starts = starts[lengths > 0] + words.bounds[i]
                lengths = lengths[lengths > 0]
                text = b"\n".join(words.passages(starts, lengths).to_pylist())
                n_kept = lengths.sum()
            results.append((text, n_words, n_words - n_kept))
    fields = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove :func:`repeated_spans` from each ``text`` and join the remaining parts with newlines.

    Adds or replaces ``n_words`` (before removal) and ``n_removed``. Texts without repeats are
    unchanged, including null and empty ones. Duplicate rows count as one document: they do not
    match each other and all get the same result. A row with a null id cannot be ordered, so it is
    neither modified nor matched against. Long texts are searched in full across multiple shards.
    Empty input produces empty output.
    """
    keyed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )
    with_spans_df = join_lookup(
        keyed_df, repeated_spans(docs, window, shard_words), ["doc_id", "digest"]
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text binary, n_words long, n_removed long"
    )
    deduplicated_df = with_spans_df.select(
        "row", remove_spans_udf(F.col("row.text").cast("binary"), "spans").alias("cut")
    )
    return deduplicated_df.select(
        *other_columns(docs, ["text", "n_words", "n_removed"], within="row"),
        F.when(F.isnotnull("row.text"), F.col("cut.text").cast("string")).alias("text"),
        "cut.n_words",
        "cut.n_removed",
    )
