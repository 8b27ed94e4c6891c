"""Mix sources to target weights in blocks of tokens, using only DataFrame functions.

Each source's documents are concatenated and split into fixed-length blocks. Each output shard
samples how many of its slots each source fills. A source's slots are numbered across all shards,
mapped to block indices by a pseudorandom permutation that changes every epoch, and joined to the
blocks on that index. Blocks are therefore sampled without replacement within an epoch.
Tokens are words. Planning shuffles only word counts; only :func:`apply_mix` modifies the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from daybeam.llm.corpus import (
    ID,
    SOURCE,
    SPACE,
    TEXT,
    WORD,
    deduplicate_by_key,
    integer_divide,
    with_offsets,
    word_count,
)
from daybeam.runtime import (
    broadcast_if_small,
    get_cpu_bound_partition_count,
    materialise,
)

SHUFFLE_PASSES = 48
DRAWS_PER_ROW = 16_384

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `documents` has doc_id, source, size, source_size and the source's target. Each row of
    `segments` assigns `length` words of doc_id, beginning at word `start`, to `position` in
    block `slot` of `shard`, as part of `epoch` of `source`.
    """

    documents: DataFrame
    segments: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 1024,
    blocks_per_shard: int = 16_384,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of `volume` times the corpus word count across sources by weight.

    Each source is capped at `max_epochs` times its size, and any excess is redistributed.
    Targets are rounded to whole words when sampling. `weights` is either a mapping by source, where
    unlisted sources get zero, or a sequence cycled over all sources in code point order, null last.

    The result depends only on the rows and the seed. Null is treated as a regular source. Null and
    blank texts have size 0 and are never sampled; a long text spans several blocks. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the greatest text. Extra columns
    are ignored, and empty input produces an empty plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume, max_epochs) < 0
        or min(block_tokens, blocks_per_shard) < 1
    ):
        raise ValueError(
            "weights and amounts must not be negative, and lengths must be positive"
        )
    docs = deduplicate_by_key(docs.select(ID, TEXT, SOURCE), ID, TEXT, SOURCE)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(SOURCE).alias("stream")
    doc_sizes = materialise(docs.select(ID, source_key, word_count(TEXT).alias("size")))
    sources = materialise(
        _with_quotas(
            _compute_source_targets(doc_sizes, weights, volume, max_epochs),
            block_tokens,
        )
    )
    sources = broadcast_if_small(sources, sources.count())

    blocks = _pack_documents(doc_sizes, block_tokens, seed)
    slots = _assign_slots(
        _shard_counts(sources, blocks_per_shard, seed), sources, block_tokens, seed
    )
    length = least("length", col("tokens") - col("position")).alias("length")
    # Force a sort-merge join: Spark's estimates ignore exploded rows, so it would broadcast `slots`.
    segments = (
        slots.hint("merge")
        .join(blocks, ["stream", "block"])
        .select(
            "shard",
            "slot",
            "position",
            f"stream.{SOURCE}",
            "epoch",
            ID,
            "start",
            length,
        )
    )
    documents = doc_sizes.join(sources, "stream")
    return MixPlan(
        documents.select(ID, f"stream.{SOURCE}", "size", "source_size", "target"),
        segments.filter(col("length") > 0),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` once per epoch in which it is sampled.

    Fully sampled texts are unchanged. Other texts keep only the sampled words, in original order.
    """
    sampled = plan.segments.groupBy(ID, "epoch").agg(
        F.sum("length").alias("words"),
        sort_array(collect_list(struct("start", "length"))).alias("parts"),
    )
    parts = when(col("words") < col("size"), col("parts")).alias("parts")
    sampled = sampled.join(plan.documents, ID).select(col(ID).alias("taken"), parts)

    docs = deduplicate_by_key(docs, ID, TEXT, SOURCE)
    spaced_words = array(regexp_extract_all(docs[TEXT], lit(rf"\G{SPACE}*+{WORD}"), 0))

    def build_excerpt(words: Column) -> Column:
        slices = transform(
            sampled["parts"], lambda part: F.slice(words, part.start + 1, part.length)
        )
        return array_join(flatten(slices), "")

    # Bind the words to a lambda argument so the text is split once rather than once per part.
    excerpt = transform(spaced_words, build_excerpt)[0]
    text = when(sampled["parts"].isNull(), docs[TEXT]).otherwise(excerpt)
    joined = docs.join(sampled, docs[ID] == sampled["taken"])
    return joined.withColumn(TEXT, text).drop(sampled["taken"], sampled["parts"])


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to size - 1, determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(SHUFFLE_PASSES)), index, swap_or_not)


def _source_weight(weights: Weights) -> Column:
    source = col(f"stream.{SOURCE}")
    if isinstance(weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Compute source targets. Windows here and in `_with_quotas` see only one row per source."""
    sources = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    cap = col("source_size") * max_epochs
    weight = col("weight")
    all_rows = Window.orderBy()
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "stream"
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)

    # Water-filling: `level` is the budget left per unit of weight if preceding sources are capped.
    # Repeatedly redistributing the excess converges to the maximum of these levels.
    remaining_budget = F.sum("source_size").over(all_rows) * volume - zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    sources = sources.withColumn("weight", _source_weight(weights))
    sources = sources.withColumn(
        "level", when(weight > 0, try_divide(remaining_budget, remaining_weight))
    )
    level = zeroifnull(F.max("level").over(all_rows))
    return sources.select(
        "stream", "source_size", least(cap, level * weight).alias("target")
    )


def _with_quotas(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's word and block quotas, and its range of global draw indices (tickets)."""
    size = greatest("source_size", lit(1))
    target_tokens = F.round("target").cast("long")

    def count_blocks(tokens: Column) -> Column:
        return integer_divide(tokens + block_tokens - 1, block_tokens)

    draws = integer_divide(target_tokens, size) * count_blocks(size) + count_blocks(
        target_tokens % size
    )
    return sources.withColumns(
        {
            "wanted": target_tokens,
            "blocks": count_blocks(size),
            "draws": draws,
            "first_ticket": F.sum(draws).over(Window.orderBy("stream")) - draws,
            "tickets": F.sum(draws).over(Window.orderBy()),
        }
    )


def _pack_documents(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one segment per document and block."""
    non_empty_docs = doc_sizes.filter(col("size") > 0)
    doc_offsets = with_offsets(
        non_empty_docs, "stream", col("size"), doc_sizes.count(), seed
    )
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    block_ids = sequence(
        integer_divide(doc_start, block_tokens),
        integer_divide(doc_end - 1, block_tokens),
    )
    block_start = col("block") * block_tokens
    segment_start = greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", explode(block_ids)).select(
        "stream",
        "block",
        ID,
        (segment_start - block_start).alias("position"),
        (segment_start - doc_start).alias("start"),
        (least(doc_end, block_start + block_tokens) - segment_start).alias("length"),
    )


def _shard_counts(sources: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Count the slots that each source fills in each shard.

    Draw indices are permuted and split into shards, so each shard's counts are a multinomial draw
    conditioned on the totals. Independent draws would miss the targets and exceed the epoch limit.
    """
    first = col("first_ticket")
    last = col("first_ticket") + col("draws") - 1
    batch_start = explode(sequence(first, last, lit(DRAWS_PER_ROW)))
    batches = sources.filter(col("draws") > 0).withColumn("bundle", batch_start)
    batches = batches.repartition(
        get_cpu_bound_partition_count(sources.sparkSession), "bundle"
    )
    draw_index = explode(
        sequence("bundle", least(col("bundle") + DRAWS_PER_ROW - 1, last))
    )
    shard = integer_divide(
        permute_index(col("ticket"), col("tickets"), lit(seed)), blocks_per_shard
    )
    return (
        batches.withColumn("ticket", draw_index)
        .groupBy("stream", shard.alias("shard"))
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Assign each slot a source, an epoch, a block and a limit on the tokens taken from it."""
    cumulative_draws = F.sum("count").over(
        Window.partitionBy("stream").orderBy("shard")
    )
    counts = counts.withColumn("drawn", cumulative_draws).join(sources, "stream")
    counts = counts.repartition(
        get_cpu_bound_partition_count(counts.sparkSession), "shard"
    )
    draw = explode(sequence(col("drawn") - col("count"), col("drawn") - 1))
    epoch = integer_divide(col("draw"), col("blocks"))
    step = col("draw") % col("blocks")
    permutation_key = xxhash64("stream", epoch, lit(seed))
    slots = counts.withColumn("draw", draw).withColumn("key", permutation_key)

    # A source's partial block comes last in every epoch, so each draw's token offset is known.
    size = col("source_size")
    full_blocks = integer_divide(col("source_size"), block_tokens)
    block = when(
        step < full_blocks, permute_index(step, full_blocks, col("key"))
    ).otherwise(step)
    remaining_tokens = least(size, col("wanted") - epoch * size) - step * block_tokens
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "draw"), "stream", "draw"
    )
    slot = row_number().over(shard_window) - 1
    columns = {"slot": slot, "epoch": epoch, "block": block, "tokens": remaining_tokens}
    return slots.withColumns(columns).select("shard", "stream", *columns)
