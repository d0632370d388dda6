"""Mix sources to target weights in token blocks, using only DataFrame operations.

Each source's documents are concatenated in random order and split into fixed-length blocks. Each
output shard samples how many blocks to take from each source. A source's slots are indexed across
all shards and mapped to its blocks by a pseudorandom permutation that changes every epoch. Slots
and blocks are then joined on the block index. Planning a mixture does not shuffle any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.documents import (
    div,
    replicate_rows,
    other_columns,
    deduplicate_with_row_key,
    compute_row_sizes,
    split_words,
)
from claimloom.operators.frames import compute_once, join_lookup
from claimloom.sources.scratch import run_concurrently, materialise

_SHUFFLE_ROUNDS = 48
_ROW_KEY_COLUMNS = ["row_key", "copy"]


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights, token budget and layout settings for a mixture.

    ``weights`` are assigned cyclically to sources in code-point order, nulls last. The token budget
    is ``budget`` times the total token count and is split by weight. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others. Documents are bucketed
    in groups of ``bucket_rows`` or, for large sources, the square root of the row count.
    """

    weights: Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    block_tokens: int = 1024
    shard_blocks: int = 4096
    bucket_rows: int = 256
    seed: int = 0


def _exclusive_running_sum(column: str, window: Window) -> Column:
    """Sum a column over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def permute(index: Column, count: Column, key: Column) -> Column:
    """Map each index independently through a pseudorandom permutation of ``0 .. count - 1``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any ``count``.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), count) - current, count)
        should_swap = F.xxhash64(key, round_no, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(row_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's token target. The global windows only process one row per source."""
    all_sources = Window.partitionBy(F.lit(0))
    sources = row_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_copies")).alias("source_size"),
        F.sum("n_copies").alias("n_rows"),
    )
    source_no = F.row_number().over(all_sources.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.lit([float(weight) for weight in config.weights])
    sources = sources.withColumn("source_no", source_no).withColumns(
        {
            "weight": weights[F.col("source_no") % len(config.weights)],
            "most": F.col("source_size") * float(config.max_epochs),
        }
    )
    # Water-filling allocation: sources reach their cap in order of most / weight. Each row computes
    # the tokens per unit weight assuming all earlier sources are capped; the true level is the max.
    cap_order = all_sources.orderBy(F.col("most") / F.col("weight"), "source_no")
    remaining_budget = config.budget * F.sum("source_size").over(
        all_sources
    ) - _exclusive_running_sum("most", cap_order)
    remaining_weight = F.sum("weight").over(
        cap_order.rowsBetween(0, Window.unboundedFollowing)
    )
    target = F.least("most", F.col("weight") * F.max("level").over(all_sources))
    block = config.block_tokens
    size = F.greatest("source_size", F.lit(1))
    quota = F.col("quota")
    n_slots = div(quota, size) * div(size + block - 1, block) + div(
        quota % size + block - 1, block
    )
    return (
        sources.withColumn("level", remaining_budget / remaining_weight)
        .withColumn("target", target)
        .withColumn("quota", F.least(F.round("target").cast("long"), F.floor("most")))
        .withColumn("n_slots", n_slots)
        .withColumn(
            "slots_before",
            _exclusive_running_sum("n_slots", all_sources.orderBy("source_no")),
        )
        .withColumn("all_slots", F.sum("n_slots").over(all_sources))
        .drop("most", "level")
    )


def _assign_offsets(
    row_sizes: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each row's ``offset`` in its source using prefix sums within and across buckets."""
    join_key = F.to_json(F.struct("source")).alias("name")
    stats = sources.select(join_key, "source_no", "source_size", "target", "n_rows")
    rows = join_lookup(
        replicate_rows(row_sizes, "n_copies", "copy").select("*", join_key),
        stats,
        "name",
    )
    n_buckets = F.least(
        F.ceil(F.col("n_rows") / config.bucket_rows), F.ceil(F.sqrt("n_rows"))
    )
    rows = rows.withColumn("lot", F.xxhash64(F.lit(config.seed), *_ROW_KEY_COLUMNS))
    rows = rows.withColumn("bucket", F.pmod("lot", n_buckets))

    bucket_keys = ["source_no", "bucket"]
    totals = rows.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offset = _exclusive_running_sum(
        "size", Window.partitionBy("source_no").orderBy("bucket")
    )
    local_offset = _exclusive_running_sum(
        "size", Window.partitionBy(*bucket_keys).orderBy("lot", *_ROW_KEY_COLUMNS)
    )
    joined = rows.join(
        totals.select(*bucket_keys, bucket_offset.alias("base")), bucket_keys
    )
    offset = (F.col("base") + local_offset).alias("offset")
    return joined.select(
        "doc_id",
        *_ROW_KEY_COLUMNS,
        "size",
        "source_no",
        "source_size",
        "target",
        offset,
    )


def _sample_source_counts(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Sample multinomial source counts per shard as ``(source_no, shard, first_slot, n_taken)``.

    Each shard position samples a source with probability proportional to the source's slot count.
    Counts are then rescaled to remove sampling error, so each source's total equals its slot count.
    """
    slot_ranges = sources.select("source_no", "n_slots", "slots_before", "all_slots")
    slots = replicate_rows(slot_ranges, "n_slots", "n").withColumn(
        "ticket", F.expr("slots_before + n")
    )
    # Materialise so that joins are planned using the exploded size rather than that of the sources.
    slots = materialise(slots, "tickets")
    draw = F.pmod(F.xxhash64(F.lit(config.seed), "ticket"), F.col("all_slots"))
    shard = div(F.col("ticket"), config.shard_blocks)
    draws = slots.select(shard.alias("shard"), draw.alias("ticket"))
    sampled = draws.join(slots, "ticket").select("source_no", "n_slots", "shard")
    # Add one draw per source so that small sources always have a nonzero count to rescale.
    guaranteed = slots.filter("n = 0").select(
        "source_no", "n_slots", div(draw, config.shard_blocks)
    )
    counts = sampled.union(guaranteed).groupBy("source_no", "n_slots", "shard").count()

    by_source = Window.partitionBy("source_no")
    offset = _exclusive_running_sum("count", by_source.orderBy("shard"))
    scale = F.col("n_slots") / F.sum("count").over(by_source)
    start, end = (
        F.round(n * scale).cast("long") for n in (offset, offset + F.col("count"))
    )
    return counts.select(
        "source_no", "shard", start.alias("first_slot"), (end - start).alias("n_taken")
    )


def _fill_slots(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``(shard, position, source_no, epoch, block, n_tokens)`` for every slot.

    A source's partial block comes last in each epoch. Its final slot is trimmed to meet the target.
    """
    quotas = sources.select("source_no", "source_size", "quota")
    slots = join_lookup(
        replicate_rows(_sample_source_counts(sources, config), "n_taken", "n"),
        quotas,
        "source_no",
    )
    block_tokens = config.block_tokens
    size = F.col("source_size")
    seed = F.lit(config.seed)
    slot = F.col("first_slot") + F.col("n")
    n_blocks = div(size + block_tokens - 1, block_tokens)
    slots = compute_once(
        slots,
        epoch=div(slot, n_blocks),
        index=slot % n_blocks,
        n_full=div(size, block_tokens),
        key=F.xxhash64(seed, "source_no", div(slot, n_blocks)),
    )
    epoch = F.col("epoch")
    index = F.col("index")
    n_full = F.col("n_full")
    permuted_index = permute(index, n_full, F.col("key"))
    remaining_tokens = (
        F.least(size, F.col("quota") - epoch * size) - index * block_tokens
    )
    slot_keys = ["source_no", "epoch", "index"]
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(*slot_keys, seed), *slot_keys
    )
    return slots.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
        "source_no",
        "epoch",
        F.when(index < n_full, permuted_index).otherwise(index).alias("block"),
        F.least(remaining_tokens, F.lit(block_tokens)).alias("n_tokens"),
    )


class Mixture:
    """Sampling plan for a weighted mixture of ``(doc_id, text, source)`` rows.

    ``size`` names a token count column and defaults to the word count of ``text``. Each source
    contributes its target, rounded to whole tokens. Null is treated as a separate source. Null or
    empty texts have size 0 and are never sampled; long texts span multiple blocks. Duplicate rows
    and null ids are handled like any other row. The plan is independent of row order and
    partitioning. Other columns pass through :meth:`documents` unchanged. Empty input produces empty
    output.
    """

    def __init__(
        self, docs: DataFrame, config: MixtureConfig, size: str | None = None
    ) -> None:
        if not config.weights or min(config.weights) <= 0:
            raise ValueError(
                "weights must be positive; filter out the sources that are not wanted"
            )
        row_sizes = compute_row_sizes(docs, size, "source")
        self._docs, self._recipe = docs, config
        self.sources = materialise(
            _compute_source_targets(row_sizes, config), "sources"
        )
        self._layout, self._slots = run_concurrently(
            docs.sparkSession,
            lambda: materialise(
                _assign_offsets(row_sizes, self.sources, config), "layout"
            ),
            lambda: materialise(_fill_slots(self.sources, config), "slots"),
        )

    def spans(self) -> DataFrame:
        """Return the document token ranges ``[start, start + length)`` assigned to each slot.

        A slot is identified by ``shard`` and ``position``; ``block_offset`` orders its spans.
        """
        block_tokens = self._recipe.block_tokens
        offset = F.col("offset")
        end = offset + F.col("size")
        blocks = F.explode(
            F.sequence(div(offset, block_tokens), div(end - 1, block_tokens))
        )
        doc_blocks = self._layout.filter("size > 0").withColumn("block", blocks)
        joined = doc_blocks.join(self._slots, ["source_no", "block"])
        block_start = F.col("block") * block_tokens
        span_start = F.greatest(offset, block_start)
        return joined.select(
            "shard",
            "position",
            (span_start - block_start).alias("block_offset"),
            "source_no",
            "epoch",
            "doc_id",
            *_ROW_KEY_COLUMNS,
            "size",
            (span_start - offset).alias("start"),
            (F.least(end, block_start + F.col("n_tokens")) - span_start).alias(
                "length"
            ),
        ).filter("length > 0")

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken)`` for every input row.

        ``taken`` is the number of tokens sampled from the row, summed over all epochs.
        """
        token_counts = (
            self.spans().groupBy(*_ROW_KEY_COLUMNS).agg(F.sum("length").alias("taken"))
        )
        return self._layout.join(token_counts, _ROW_KEY_COLUMNS, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return one input row per sampled document and epoch. Sizes must be word counts.

        A document sampled in full keeps its original text. Otherwise, the text is the sampled words
        joined by spaces.
        """
        span = F.expr("struct(int(start) + 1 AS first, int(length) AS n)")
        parts = F.when(
            F.sum("length") < F.max("size"), F.sort_array(F.collect_list(span))
        )
        doc_epochs = (
            self.spans().groupBy(*_ROW_KEY_COLUMNS, "epoch").agg(parts.alias("parts"))
        )
        rows = doc_epochs.join(deduplicate_with_row_key(self._docs), "row_key")
        rows = compute_once(
            rows, words=F.when(F.isnotnull("parts"), split_words("row.text"))
        )
        sampled = F.flatten(
            F.transform("parts", lambda part: F.slice("words", part.first, part.n))
        )
        text = F.coalesce(F.array_join(sampled, " "), "row.text")
        rewritten = rows.select(F.col("row").withField("text", text).alias("row"))
        return rewritten.select(other_columns(self._docs, [], within="row"))
