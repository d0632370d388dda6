"""Exact token counts, with large documents encoded in overlapping chunks across executors.

A tokenizer first splits a text into pre-tokens, scanning left to right without lookbehind, and
then encodes each independently. Once two scans end a pre-token at the same offset, they agree from
there on. The first chunk starts at the beginning of the document, so its boundaries match those of
the full text, except near its truncated end. A boundary shared with the next chunk, away from both
chunk edges, is therefore also correct, and counting continues from there in the next chunk. If two
adjacent chunks share no boundary, the document is split again with a larger overlap, eventually
falling back to a single chunk.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimloom.llm.documents import other_columns, with_text_fields
from claimloom.llm.words import row_chunks
from claimloom.operators.frames import join_lookup, union_by_name
from claimloom.sources.scratch import materialise_with_count, materialise_with_metric

_OVERLAP_GROWTH_FACTOR = 8

# Maximum lookahead of the split pattern past the end of a pre-token, e.g. for "'ll".
_LOOKAHEAD = 4

_WORD_END = re.compile(r" (?<=\S )")
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32

_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether a space after a word always starts a pre-token, as in byte-level BPE."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and tokenizer.pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )


def _count_by_words(
    texts: list[str], tokenizer: Tokenizer, cache: dict[str, int]
) -> list[int]:
    """Sum the per-word token counts of each text, using ``cache`` to avoid re-encoding words."""
    heads, tails = zip(*((head, tail) for head, *tail in map(_WORD_END.split, texts)))
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()
    uncached = [word for word in set().union(*tails) if word not in cache]
    counts = _count_by_full_text(
        [*heads, *(f" {word}" for word in uncached)], tokenizer
    )
    cache.update(zip(uncached, counts[len(texts) :]))
    totals = [count + sum(map(cache.get, tail)) for count, tail in zip(counts, tails)]
    for word in uncached:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            del cache[word]
    return totals


def _count_by_full_text(texts: list[str], tokenizer: Tokenizer) -> list[int]:
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split texts every ``stride`` characters, extending each chunk by ``reach`` on both sides."""
    for rows, texts in row_chunks(batches):
        for row_no, raw_text in zip(rows["row_no"].to_pylist(), texts):
            text = raw_text.decode(errors="replace")
            splits = range(0, max(len(text) - reach, 1), stride)
            starts = [max(split - reach, 0) for split in splits]
            yield pa.record_batch(
                {
                    "row_no": [row_no] * len(splits),
                    "start": starts,
                    "text": [
                        text[start : split + stride + reach]
                        for start, split in zip(starts, splits)
                    ],
                }
            )


def _find_boundaries(
    text: str, encoding: Encoding, search_range: range
) -> Iterator[tuple[int, int]]:
    """Yield each pre-token end offset in ``search_range`` with its cumulative token count.

    Boundaries after whitespace are skipped because they depend on the text that follows.
    """
    token_to_chars = encoding.token_to_chars
    token_to_word = encoding.token_to_word
    ends = range(1, len(encoding))
    for count in ends[
        bisect_left(ends, search_range.start, key=lambda n: token_to_chars(n - 1)[1]) :
    ]:
        offset = token_to_chars(count - 1)[1]
        if offset >= search_range.stop:
            return
        if (
            token_to_word(count - 1) != token_to_word(count)
            and not text[offset - 1].isspace()
        ):
            yield offset, count


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, reach: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's token count and the boundaries in its head and tail overlaps."""
    for chunks, texts in row_chunks(batches):
        counts, heads, tails = [], [], []
        for start, text in zip(chunks["start"].to_pylist(), map(bytes.decode, texts)):
            encoding = shared.value.encode(text, add_special_tokens=False)
            counts.append(len(encoding))
            for boundaries, overlap_start in (heads, 0), (tails, len(text) - 2 * reach):
                search_range = range(
                    overlap_start + margin, overlap_start + 2 * reach - margin
                )
                boundaries.append(
                    {
                        start + offset: n
                        for offset, n in _find_boundaries(text, encoding, search_range)
                    }
                )
        yield (
            chunks.append_column("n_tokens", pa.array(counts))
            .append_column("head", pa.array(heads, _BOUNDARIES_TYPE))
            .append_column("tail", pa.array(tails, _BOUNDARIES_TYPE))
        )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Aggregate to ``(row_no, n_tokens)``; the count is null if adjacent chunks share no boundary."""
    next_head = F.lead("head").over(Window.partitionBy("row_no").orderBy("start"))
    chunks = encoded.withColumn("next_head", next_head)
    boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    net_count = F.try_element_at("tail", boundary) - F.try_element_at(
        "next_head", boundary
    )
    contribution = F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(net_count)
    total = F.when(F.count("share") == F.count("*"), F.sum("share"))
    return (
        chunks.withColumn("share", contribution)
        .groupBy("row_no")
        .agg(total.alias("n_tokens"))
    )


def _count_in_chunks(
    texts: DataFrame, shared: Broadcast, stride: int, reach: int
) -> DataFrame:
    """Return ``(row_no, n_tokens)`` for long texts, retrying alignment failures with more overlap."""
    special_tokens = shared.value.get_added_tokens_decoder().values()
    margin = _LOOKAHEAD + max(
        (len(token.content) for token in special_tokens), default=0
    )
    schema = "row_no long, start long, n_tokens long, head map<long, long>, tail map<long, long>"
    results, n_failed = [], 1
    while n_failed:
        split = partial(_split_into_chunks, stride=max(stride, 2 * reach), reach=reach)
        chunks = texts.mapInArrow(split, "row_no long, start long, text string")
        encode = partial(_encode_chunks, shared=shared, reach=reach, margin=margin)
        counts = _merge_chunk_counts(
            chunks.repartition("row_no", "start").mapInArrow(encode, schema)
        )
        failed = F.isnull("n_tokens")
        counts, n_failed = materialise_with_metric(
            counts, "spliced", F.count_if(failed)
        )
        results.append(counts.filter(~failed))
        texts = join_lookup(texts, counts.filter(failed), "row_no", "left_semi")
        reach *= _OVERLAP_GROWTH_FACTOR
    return union_by_name(results)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add or replace ``n_tokens``, the exact token count of the full ``text``.

    No special tokens are added; those already in a text are counted as the tokenizer parses them.
    Null or empty texts have 0 tokens. Texts longer than ``chunk_chars`` bytes are encoded in chunks
    of that many characters, which does not affect the count. All rows are preserved, including
    duplicates, and empty input gives empty output.
    """
    # The vocabulary has a fixed size. Broadcast it so executors do not need a copy of the file.
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    # Workers reuse broadcast values between tasks, so this acts as a per-worker token count cache.
    word_cache = docs.sparkSession.sparkContext.broadcast({})
    can_count_by_words = _splits_before_spaces(shared.value)

    def count_short_texts(raw_texts: list[bytes]) -> dict[str, list[int]]:
        texts = [text.decode(errors="replace") for text in raw_texts]
        if can_count_by_words:
            return {"n_tokens": _count_by_words(texts, shared.value, word_cache.value)}
        return {"n_tokens": _count_by_full_text(texts, shared.value)}

    is_long = F.zeroifnull(F.octet_length("text")) > chunk_chars
    short_docs = with_text_fields(
        docs.filter(~is_long), count_short_texts, "n_tokens long"
    )
    id_and_row = F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias(
        "row"
    )
    long_docs, n_long = materialise_with_count(
        docs.filter(is_long).select(*id_and_row), "long-texts"
    )
    if not n_long:
        return short_docs
    texts = long_docs.select("row_no", F.col("row.text").cast("binary").alias("text"))
    counts = _count_in_chunks(texts, shared, chunk_chars, max(overlap_chars // 2, 1))
    columns = other_columns(docs, ["n_tokens"], within="row")
    return short_docs.union(
        join_lookup(long_docs, counts, "row_no").select(*columns, "n_tokens")
    )
