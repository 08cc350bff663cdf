"""Mix sources to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated and split into blocks. The output is a sequence of
*slots*, grouped into shards. Each shard samples its number of slots per source, each source orders
its blocks by a pseudorandom permutation per epoch, and slots are joined to blocks on the block
index. All sampling uses seeded hashes, so reruns and retries are deterministic, and only built-in
Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from imageframe.llm.frames import (
    WORD_PATTERN,
    pack_docs,
    materialize,
    select_texts,
    unpack_with_text,
    with_prefix_sum,
)

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 48
_DRAWS_PER_ROW = 1024


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus's words, capped at ``max_epochs`` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0


class MixPlan(NamedTuple):
    """A mapping from document word spans to output positions.

    ``documents`` has each ``doc_id`` with its ``size`` in words and its source's ``source_size``
    and ``target``. Each row of ``pieces`` places ``length`` words of ``doc_id``, beginning at word
    ``start``, at word ``offset`` of the block in ``slot`` of ``shard``, for its source's ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def permute_index(index: Column, n: Column, *key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``n`` - 1.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which needs no lookup table.
    """

    def swap(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(*key, step), n) - position, n)
        is_swapped = xxhash64(*key, step, greatest(position, partner)) < 0
        return when(is_swapped, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap)


def _source_key(source: Column) -> Column:
    """Build a non-null key that preserves the sort order of the sources, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _weighted(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array(*(_source_key(lit(source)) for source in weights))
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(0.0))
        )
    numbered = with_prefix_sum(sources, lit(1), ["source"], "number")
    cycle = lit([float(weight) for weight in weights])
    return numbered.withColumn("weight", cycle[col("number") % len(weights)]).drop(
        "number"
    )


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    weight = col("weight")
    cap = col("source_size") * float(settings.max_epochs)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        capped_words = when(is_capped, cap).otherwise(0)
        remaining_words = F.sum(col("source_size") * settings.share - capped_words)
        uncapped_scale = try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        n_capped, next_scale = sources.agg(count_if(is_capped), uncapped_scale).first()
        if n_capped <= prev_n_capped or next_scale is None:
            return sources.withColumn("target", least(weight * scale, cap))
        scale, prev_n_capped = next_scale, n_capped


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each ``slot`` a ``shard``, a source and a ``draw`` index within that source.

    A source gets one ``ticket`` (a global index) per block of its quota, and these are permuted
    over the slots. A shard's counts per source are thus multinomial, conditional on the totals
    matching the targets.
    """
    size = col("source_size")
    quota = col("quota")
    block_words = settings.block_words
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        quota > 0
    )
    n_blocks = _div(size + block_words - 1, block_words)
    n_draws = _div(quota, size) * n_blocks + _div(
        quota % size + block_words - 1, block_words
    )
    quotas = quotas.select(
        "source", size, quota, n_blocks.alias("n_blocks"), n_draws.alias("n_tickets")
    )
    source_cols = ["source", "source_size", "quota", "n_blocks"]
    n_slots = lit(quotas.agg(F.sum("n_tickets")).first()[0] or 1)

    quotas = with_prefix_sum(quotas, col("n_tickets"), ["source"], "first")
    last = col("first") + col("n_tickets") - 1
    # Explode in two stages, so that a skewed source is distributed over all tasks.
    chunks = quotas.withColumn(
        "run", explode(sequence("first", last, lit(_DRAWS_PER_ROW)))
    )
    index = explode(sequence("run", least(col("run") + _DRAWS_PER_ROW - 1, last)))
    n_partitions = sources.sparkSession.sparkContext.defaultParallelism
    indexed = chunks.repartition(n_partitions, "run").select(
        *source_cols, index.alias("ticket")
    )
    slots = indexed.withColumn(
        "slot", permute_index(col("ticket"), n_slots, lit(settings.seed))
    )
    shard = _div(col("slot"), settings.shard_blocks).alias("shard")
    by_shard = slots.groupBy(*source_cols, shard).agg(
        sort_array(collect_list("slot")).alias("slots")
    )
    by_shard = with_prefix_sum(
        by_shard, F.size("slots"), ["shard"], "n_before", groups=["source"]
    )
    numbered_slots = by_shard.select(
        *source_cols, "shard", "n_before", posexplode("slots").alias("number", "slot")
    )
    return numbered_slots.withColumn("draw", col("n_before") + col("number"))


def _assign_blocks(slots: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each slot a ``block``, with its source's remaining word quota at that draw.

    A source's last block may be partial. It comes last in each epoch, so that the mix can stop at
    an exact word count.
    """
    n_blocks = col("n_blocks")
    epoch = _div(col("draw"), n_blocks)
    index = col("draw") % n_blocks
    permuted = permute_index(
        index, n_blocks - 1, lit(settings.seed), col("source"), epoch
    )
    block = when(index < n_blocks - 1, permuted).otherwise(index)
    remaining = col("quota") - epoch * col("source_size") - index * settings.block_words
    return slots.select(
        "source",
        "shard",
        "slot",
        epoch.alias("epoch"),
        block.alias("block"),
        remaining.alias("owed"),
    )


def _map_docs_to_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    doc_start = col("position")
    doc_end = col("position") + col("size")
    block = explode(
        sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    )
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    doc_blocks = doc_offsets.filter(col("size") > 0).withColumn("block", block)
    return doc_blocks.select(
        "source",
        "block",
        "doc_id",
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("start"),
        (least(doc_end, block_start + block_words) - span_start).alias("length"),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings | None = None
) -> MixPlan:
    """Plan a mix in which every ``source`` meets its target, rounded to a whole word.

    ``weights`` is either a mapping from source to weight (defaulting to 0) or a sequence that is
    cycled over the sources in code point order. Null is a separate source and sorts last. Null and
    blank texts have size 0 and are never sampled. Only sizes are shuffled, never texts. Invalid or
    duplicate ids follow the package's input rules.
    """
    settings = settings or MixSettings()
    texts = select_texts(docs, _source_key(col("source")).alias("source"))
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    sizes = materialize(texts.select("doc_id", "source", size.alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _allocate_targets(
        materialize(_weighted(totals, weights), "sources"), settings
    )

    doc_offsets = with_prefix_sum(
        sizes, col("size"), ["doc_id"], "position", groups=["source"]
    )
    blocks = _assign_blocks(_assign_slots(sources, settings), settings)
    spans = blocks.join(
        _map_docs_to_blocks(doc_offsets, settings.block_words), ["source", "block"]
    )
    length = least("length", col("owed") - col("offset")).alias("length")
    spans = spans.select("shard", "slot", "offset", "doc_id", "start", length, "epoch")
    documents = sizes.join(sources, "source").select(
        "doc_id", "size", "source_size", "target"
    )
    return MixPlan(documents, spans.filter(col("length") > 0))


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``plan``, once per epoch, with their original ids.

    If an epoch samples only some of a document's blocks, the text is reduced to the words in those
    blocks, and ``n_chars``, if present, is updated to match.
    """
    sampled = plan.pieces.groupBy("doc_id", "epoch").agg(
        F.sum("length").alias("n_taken"),
        sort_array(collect_list(struct("start", "length"))).alias("stretches"),
    )
    sampled = sampled.join(plan.documents.select("doc_id", "size"), "doc_id")
    rows = pack_docs(docs).join(sampled, "doc_id")

    def extract_spans(words: Column) -> Column:
        spans = transform(
            "stretches", lambda span: F.slice(words, span["start"] + 1, span["length"])
        )
        return array_join(flatten(spans), "")

    spaced_words = regexp_extract_all(
        "doc.text", lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    # Wrap the words in a one-element array so that the text is split once, not once per span.
    sampled_text = transform(array(spaced_words), extract_spans)[0]
    return unpack_with_text(rows, when(col("n_taken") < col("size"), sampled_text))
