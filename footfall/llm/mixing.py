"""Mix sources to target weights by sampling fixed-length blocks, using only Spark built-in functions.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. For each output shard, sample the number of slots that each source fills.
3. Map each source's draws to blocks, using a new pseudorandom permutation for every epoch.
4. Join slots to blocks on source and block index.

All randomness comes from seeded hashes, so reruns and task retries are deterministic. Planning uses only
token counts; text is shuffled only by ``build_mixed_blocks`` or ``build_mixed_documents``.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.llm.corpus import nested_literal, doc_key, lookup_rows_by_key, words
from footfall.operators.bounded import collect_at_most
from footfall.operators.joins import prevent_broadcast
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.storage import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000
SHUFFLE_ROUNDS = 32
TICKETS_PER_ROW = 2**14


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mixture.

    ``packed`` has one row per input row: ``doc_id``, ``doc_key``, ``source``, ``source_size``, ``target``,
    ``size``, and its position in the source as ``source_no``, ``doc_no`` and token offset ``start``.
    ``slots`` has one row per output block: ``shard``, ``slot``, ``source_no``, ``epoch``, ``block``, ``length``.
    """

    docs: DataFrame
    tokens: Column
    block_tokens: int
    packed: DataFrame
    slots: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    tokens: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mixture of ``volume`` times the corpus token count, allocated across sources by ``weights``.

    ``weights`` is a mapping, or a function that builds one from the sources sorted by code point with
    null last. Sources without a weight are excluded. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed to the others. ``tokens`` is an array column that defaults to
    the words of the text. Partial blocks occur only at the end of an epoch or of a source's target, so
    every source meets its token target exactly.

    Null is treated as its own source, null text has no tokens, and ids may be null. Duplicate rows all count.
    More than ``MAX_SOURCES`` sources raises an error. Empty input produces an empty mixture.
    """
    tokens = words() if tokens is None else tokens
    token_count = greatest(F.size(tokens), lit(0)).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.select(
            "doc_id", doc_key("source").alias("doc_key"), "source", token_count
        ),
        "mix-sizes",
    )
    source_totals = collect_at_most(
        doc_sizes.groupBy("source").agg(F.sum("size"), count("*")), MAX_SOURCES
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: source_size for source, source_size, _ in source_totals}
    targets = compute_capped_targets(
        sizes,
        weights(list(sizes)) if callable(weights) else weights,
        volume,
        max_epochs,
    )

    quotas, n_slots = _compute_quotas(docs, sizes, targets, block_tokens)
    counts = sample_source_counts(quotas, n_slots, shard_blocks, seed)
    packed = _pack_documents(
        doc_sizes,
        quotas,
        max((n_docs for *_, n_docs in source_totals), default=0),
        seed,
    )
    return MixPlan(
        docs,
        tokens,
        block_tokens,
        packed,
        _assign_slots(counts, quotas, block_tokens, seed),
    )


def cyclic_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights by cycling through ``pattern`` in source order."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    volume: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Compute token targets in the order that sources reach their epoch cap, redistributing any excess."""
    if volume < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the volume and the weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_tokens = Fraction(volume) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_tokens * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_tokens -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def sample_source_counts(
    quotas: DataFrame, n_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample multinomial ``blocks`` counts per ``shard`` and ``source_no``, conditioned on each source's total.

    Independent sampling would push a capped source past its last epoch half the time. Instead, sample
    without replacement: each of a source's ``draws`` gets an index (``ticket``), and a permutation maps
    those to slots. Each slot still selects a source with probability equal to its share.
    """
    draw_index = col("ticket")
    draws = col("draws")
    exploded_draws = (
        quotas.filter(draws > 0)
        .withColumn(
            "ticket", explode(sequence(lit(0), draws - 1, lit(TICKETS_PER_ROW)))
        )
        .transform(_repartition_for_explode, "source_no", "ticket")
        .withColumn(
            "ticket",
            explode(
                sequence(draw_index, least(draw_index + TICKETS_PER_ROW, draws) - 1)
            ),
        )
    )
    slot = permute_index(
        col("first_ticket") + draw_index, lit(max(n_slots, 1)), lit(seed)
    )
    return exploded_draws.groupBy(
        _div(slot, shard_blocks).alias("shard"), "source_no"
    ).agg(count("*").alias("blocks"))


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    The swap-or-not shuffle needs no lookup table and works for any size (Hoang, Morris and Rogaway, 2012).
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(*key, round_no), size) - position, size)
        return when(
            xxhash64(*key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def count_sampled_tokens(mix: MixPlan) -> DataFrame:
    """Count the tokens sampled from each input row, including repeats.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the count) and ``source``.
    """
    joined = _split_at_block_boundaries(mix.packed, mix.block_tokens).join(
        prevent_broadcast(mix.slots), ["source_no", "block"], "left"
    )
    per_doc = joined.groupBy(
        "source_no", "doc_no", "doc_id", "size", "source_size", "target", "source"
    )
    sampled_tokens = F.sum(
        greatest(
            least("piece_end", coalesce("length", lit(0))) - col("piece_start"), lit(0)
        )
    )
    return per_doc.agg(sampled_tokens.alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_mixed_blocks(mix: MixPlan) -> DataFrame:
    """Build the output blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``block``, ``tokens`` and ``doc_ids``."""
    tokenized = mix.docs.select(
        doc_key("source").alias("key"), mix.tokens.alias("tokens")
    )
    pieces = _split_at_block_boundaries(
        lookup_rows_by_key(tokenized, mix.packed.filter("size > 0"), col("key")),
        mix.block_tokens,
    )
    offset_in_doc = col("block") * mix.block_tokens + col("piece_start") - col("start")
    piece_tokens = F.slice(
        "row.tokens", offset_in_doc + 1, col("piece_end") - col("piece_start")
    )
    piece = struct("piece_start", "doc_id", piece_tokens.alias("tokens"))
    blocks = (
        pieces.select("source_no", "block", "source", piece.alias("piece"))
        .groupBy("source_no", "block")
        .agg(
            first("source").alias("source"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
    )
    tokens = F.slice(flatten("pieces.tokens"), 1, col("length"))
    doc_ids = F.filter("pieces", lambda piece: piece["piece_start"] < col("length"))[
        "doc_id"
    ]
    sampled_blocks = mix.slots.join(prevent_broadcast(blocks), ["source_no", "block"])
    return sampled_blocks.select(
        "shard",
        "slot",
        "source",
        "epoch",
        "block",
        tokens.alias("tokens"),
        doc_ids.alias("doc_ids"),
    )


def build_mixed_documents(mix: MixPlan) -> DataFrame:
    """Build the mixture from whole input rows, emitting each once per slot that contains its middle token.

    Assigning by midpoint avoids bias towards long or short documents. Documents with no tokens are dropped.
    """
    midpoint = col("start") + _div(col("size"), 2)
    docs_with_block = mix.packed.filter("size > 0").withColumn(
        "block", _div(midpoint, mix.block_tokens)
    )
    sampled_docs = docs_with_block.join(
        prevent_broadcast(mix.slots), ["source_no", "block"]
    )
    copy_counts = (
        sampled_docs.filter(midpoint % mix.block_tokens < col("length"))
        .groupBy("doc_key")
        .count()
    )
    docs_with_counts = lookup_rows_by_key(mix.docs, copy_counts, doc_key("source"))
    return docs_with_counts.select("row", explode(sequence(lit(1), "count"))).select(
        "row.*"
    )


def _compute_quotas(
    docs: DataFrame,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    block_tokens: int,
) -> tuple[DataFrame, int]:
    """Return one row per source with its token ``quota`` and required block ``draws``, plus the total draws."""
    rows, n_slots = [], 0
    for source_no, (source, size) in enumerate(sizes.items()):
        quota = round(targets[source])
        n_blocks = math.ceil(Fraction(size, block_tokens))
        full_epochs, remainder = divmod(quota, max(size, 1))
        draws = full_epochs * n_blocks + math.ceil(Fraction(remainder, block_tokens))
        source_fields = {
            "source_no": source_no,
            "source": source,
            "source_size": size,
            "target": float(targets[source]),
        }
        rows.append(
            source_fields
            | {
                "quota": quota,
                "n_blocks": n_blocks,
                "draws": draws,
                "first_ticket": n_slots,
            }
        )
        n_slots += draws
    schema = (
        "array<struct<source_no: int, source: string, source_size: bigint, target: double,"
        " quota: bigint, n_blocks: bigint, draws: bigint, first_ticket: bigint>>"
    )
    return (
        docs.sparkSession.range(0, 1, 1, 1).select(
            inline(nested_literal(rows, schema))
        ),
        n_slots,
    )


def _pack_documents(
    doc_sizes: DataFrame, quotas: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Assign contiguous token offsets within each source. The running sum uses about √n range buckets."""
    sources = quotas.select(
        col("source").alias("name"), "source_no", "source_size", "target"
    )
    docs_with_source = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    docs_with_offsets = with_running_aggregates(
        docs_with_source.withColumn("lot", xxhash64(lit(seed), "doc_key")),
        ["source_no"],
        ["lot", "doc_key"],
        shiftright("lot", 63 - max_source_docs.bit_length() // 2),
        end=RunningAggregate(F.sum, col("size")),
        doc_no=RunningAggregate(F.sum, lit(1)),
    )
    return materialize(
        docs_with_offsets.withColumn("start", col("end") - col("size")).drop(
            "lot", "end"
        ),
        "mix-packed",
    )


def _assign_slots(
    counts: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Explode the counts into slots, and map each slot to a block using its source's permutation."""
    shard_window = Window.partitionBy("shard")
    blocks, shard = col("blocks"), col("shard")
    draw_ranges = with_running_aggregates(
        counts,
        ["source_no"],
        ["shard"],
        _div(shard, 1024),
        draw_end=RunningAggregate(F.sum, blocks),
    )
    slots = (
        _repartition_for_explode(draw_ranges, "shard")
        .withColumn("slot_end", F.sum(blocks).over(shard_window.orderBy("source_no")))
        .withColumn("shard_size", F.sum(blocks).over(shard_window))
        .withColumn("back", explode(sequence(lit(1), blocks)))
        .join(broadcast(quotas), "source_no")
    )
    draw_index = col("draw_end") - col("back")
    size = col("source_size")
    epoch = _div(draw_index, col("n_blocks"))
    index_in_epoch = draw_index % col("n_blocks")
    n_full_blocks = _div(size, block_tokens)
    # A source's trailing partial block stays last in every epoch, so the token count before any draw is known.
    block = when(
        index_in_epoch < n_full_blocks,
        permute_index(index_in_epoch, n_full_blocks, lit(seed), col("source"), epoch),
    )
    remaining_tokens = (
        least(size, col("quota") - epoch * size) - index_in_epoch * block_tokens
    )
    return slots.select(
        "shard",
        permute_index(
            col("slot_end") - col("back"), col("shard_size"), lit(seed), shard
        ).alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        block.otherwise(index_in_epoch).alias("block"),
        least(remaining_tokens, lit(block_tokens)).alias("length"),
    )


def _split_at_block_boundaries(packed: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per ``block`` a document overlaps, with in-block offsets ``piece_start`` and ``piece_end``."""
    start = col("start")
    end = col("start") + col("size")
    blocks = sequence(
        _div(start, block_tokens), _div(greatest(start, end - 1), block_tokens)
    )
    block_start = col("block") * block_tokens
    return packed.withColumn("block", explode(blocks)).withColumns(
        {
            "piece_start": greatest(start - block_start, lit(0)),
            "piece_end": least(end - block_start, lit(block_tokens)),
        }
    )


def _repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode. Without an explicit count, Spark would coalesce the small input into one task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
