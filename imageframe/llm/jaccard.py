"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Two similar sets share two tokens of their prefixes (see :mod:`.shingles`), which makes candidate
generation an overlap join. That join is size-aware (Deng, Tao and Li 2018):

- A *small* set enumerates the two-token subsets of its prefix and uses them as join keys.
- A *large* set would have too many subsets, and scans the posting lists of its tokens instead.
- The boundary between them is the size that minimises the total estimated cost.

Posting lists are never expanded into pairs. All sets on a list are assigned to the *neighbourhood*
of its smallest id, and each neighbourhood is partitioned into tiles of bounded size. A tile
generates its candidate pairs, verifies them and emits one row per linked set.

Two exact optimisations avoid pairwise comparisons within large groups of duplicates. Sets with the
same digest, such as identical texts or one template with different serial numbers, are deduplicated
before the join. Sets close to the centre of their group form a *clique*, whose links are counted
without comparing any two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from imageframe.llm.components import connected_components
from imageframe.llm.frames import materialize, select_texts
from imageframe.llm.ragged import Ragged
from imageframe.llm.shingles import (
    LEVEL_SHIFT,
    LEVELS_PER_DOUBLING,
    PREFIX_OVERLAP,
    build_shingle_sets,
)
from imageframe.llm.skew import join_lookup, with_group_totals
from imageframe.llm.words import build_postings

# Shuffling one row costs about as much as scanning this many entries of a posting list.
_ROW_COST = 64
_SIZE_CLASSES_PER_DOUBLING = 4
# A tile compares two blocks of about this size.
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 1 << 18
# Matrix multiplication is cheaper for posting lists covering over this fraction of a tile's pairs.
_DENSE_SHARE = 1 / 256


def choose_size_boundary(size_classes: Sequence[Row]) -> int:
    """Return the largest ``size`` to treat as small, given ``as_small`` and ``as_large`` costs."""
    boundary, saving, best_saving = 0, 0.0, 0.0
    for size_class in sorted(size_classes, key=lambda row: row.size):
        saving += size_class.as_large - size_class.as_small
        if saving > best_saving:
            boundary, best_saving = size_class.size, saving
    return boundary


def _size_class_costs(sets: DataFrame) -> list[Row]:
    """Estimate the cost of treating each size class as small and as large.

    Every join key costs one shuffled row and a scan of its posting list. Shingles of one passage
    co-occur, so a subset's list is about as long as that of its rarer token. Each token is the
    rarer one in a subset with every later token of the prefix.
    """

    def key_cost(token: Column) -> Column:
        return _ROW_COST + F.pow(
            2.0, shiftright(token, LEVEL_SHIFT) / LEVELS_PER_DOUBLING
        )

    def subset_cost(token: Column, position: Column) -> Column:
        return (F.size("prefix") - position - 1) * key_cost(token)

    def sum_costs(cost_fn: Callable[..., Column]) -> Column:
        return F.sum(
            aggregate(transform("prefix", cost_fn), lit(0.0), lambda acc, x: acc + x)
        )

    size_classes = sets.groupBy(floor(log2("n_shingles") * _SIZE_CLASSES_PER_DOUBLING))
    costs = sum_costs(subset_cost).alias("as_small"), sum_costs(key_cost).alias(
        "as_large"
    )
    return size_classes.agg(F.max("n_shingles").alias("size"), *costs).collect()


def _build_postings(sets: DataFrame, boundary: int, threshold: Fraction) -> DataFrame:
    """Build postings keyed by subset or token, where ``seeks`` marks sets that probe the list."""
    size = col("n_shingles")
    first_tokens = sets.filter(size <= boundary).select(
        "doc_id", "prefix", posexplode("prefix")
    )
    later_tokens = F.slice("prefix", col("pos") + 2, F.size("prefix"))
    pairs = first_tokens.select("doc_id", "col", explode(later_tokens).alias("second"))
    subsets = pairs.select(
        "doc_id", xxhash64("col", "second").alias("key"), lit(True).alias("seeks")
    )
    # The largest small sets can be similar to a large set, so they are also indexed by token.
    token_indexed = sets.filter(
        size * threshold.denominator > boundary * threshold.numerator
    )
    return subsets.union(
        token_indexed.select("doc_id", explode("prefix"), size > boundary)
    )


def _find_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Collect each set's ``leaders``: the smallest id of each of its lists that has candidates."""
    leader = F.min("doc_id").alias("leader")
    has_candidates = ((count("*") > 1) & F.max("seeks")).alias("matters")
    postings = with_group_totals(
        entries, ["key"], leader, has_candidates, spread_by="doc_id"
    )
    return (
        postings.filter("matters")
        .groupBy("doc_id")
        .agg(collect_set("leader").alias("leaders"))
    )


def _set_weight() -> Column:
    """Return the block capacity that a set uses, in shingles."""
    min_weight = lit(_BLOCK_SHINGLES // _BLOCK_SETS)
    return least(greatest("n_shingles", min_weight), lit(_BLOCK_SHINGLES))


def _required_blocks(load: Column) -> Column:
    return ceil(load / _BLOCK_SHINGLES)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks_col))


def _compute_centre(block: pa.Table) -> pa.Table:
    """Compute a group's ``centre``: the tokens found in a majority of the sets in one block."""
    all_tokens = Ragged.from_binary(block["tokens"], np.int64).values
    tokens, counts = np.unique(all_tokens, return_counts=True)
    centre = pa.array([tokens[2 * counts > len(block)].tobytes()])
    return (
        block.select(["crowd", "n_blocks"]).slice(0, 1).append_column("centre", centre)
    )


def is_central(
    sizes: np.ndarray, overlap: np.ndarray, centre_size: int, threshold: Fraction
) -> np.ndarray:
    """Flag the sets whose ``overlap`` with a centre guarantees that any two of them are similar.

    The intersection of two sets contains the centre minus the tokens either is missing, and their
    union is at most the centre plus the tokens either adds. Each set may use half of the slack that
    the threshold allows.
    """
    missing = centre_size - overlap
    added = sizes - overlap
    slack = centre_size * (threshold.denominator - threshold.numerator)
    return 2 * (missing * threshold.denominator + added * threshold.numerator) <= slack


def _find_cliques(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each clique member with its ``clique`` (the smallest id) and ``n_links`` within it.

    Sets are grouped by their smallest leader (the ``crowd`` column), and only groups larger than
    one block are considered. A group's central sets form a clique for any centre, so the choice of
    centre affects only performance.
    """

    def filter_central_sets(block: pa.Table, centres: pa.Table) -> pa.Table:
        centre = Ragged.from_binary(centres["centre"], np.int64).values
        tokens = Ragged.from_binary(block["tokens"], np.int64)
        overlap = tokens.keep(np.isin(tokens.values, centre)).lengths
        mask = is_central(
            block["n_shingles"].to_numpy(), overlap, len(centre), threshold
        )
        return block.select(["doc_id", "copies", "crowd"]).filter(mask)

    keyed = members.select(
        "doc_id", "n_shingles", "copies", array_min("leaders").alias("crowd")
    )
    n_blocks = _required_blocks(F.sum(_set_weight())).alias("n_blocks")
    with_block_counts = with_group_totals(
        keyed, ["crowd"], n_blocks, spread_by="doc_id"
    )
    large_groups = with_block_counts.filter(col("n_blocks") > 1)
    large_groups = materialize(
        large_groups.withColumn("block", _assign_block("n_blocks")), "crowds"
    )
    with_tokens = large_groups.join(sets.select("doc_id", "tokens"), "doc_id")

    first_blocks = with_tokens.filter(col("block") == 0).groupBy("crowd")
    centres = first_blocks.applyInArrow(
        _compute_centre, "crowd long, n_blocks long, centre binary"
    )
    centres = centres.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    blocks = with_tokens.groupBy("crowd", "block").cogroup(
        centres.groupBy("crowd", "block")
    )
    central_sets = blocks.applyInArrow(
        filter_central_sets, "doc_id long, copies long, crowd long"
    )
    central_sets = materialize(central_sets, "central-sets")

    totals = F.min("doc_id").alias("clique"), F.sum("copies").alias("n_documents")
    with_totals = with_group_totals(
        central_sets, ["crowd"], *totals, spread_by="doc_id"
    )
    n_links = (col("n_documents") - col("copies")).alias("n_links")
    return with_totals.select("doc_id", "clique", n_links)


def _assign_neighbourhood_blocks(members: DataFrame) -> DataFrame:
    """Assign each set to a block in each of its neighbourhoods.

    Each entry of ``seats`` holds the leader, the block and the number of blocks to compare it with.
    A neighbourhood's largest clique gets the last, *inner* blocks, which are compared only with the
    outer blocks.
    """
    memberships = members.withColumn("leader", explode("leaders"))
    clique_loads = memberships.groupBy("leader", "clique").agg(
        F.sum(_set_weight()).alias("load")
    )
    largest = F.max(when(isnotnull("clique"), struct("load", "clique")))
    inner_load = zeroifnull(largest["load"])
    sizes = clique_loads.groupBy("leader").agg(
        largest["clique"].alias("inner"),
        _required_blocks(inner_load).alias("n_inner"),
        _required_blocks(F.sum("load") - inner_load).alias("n_outer"),
    )
    is_inner = col("clique") == col("inner")
    n_outer = col("n_outer")
    block = when(is_inner, n_outer + _assign_block("n_inner")).otherwise(
        _assign_block("n_outer")
    )
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + col("n_inner"))
    assignment = struct("leader", block.alias("block"), n_tiles.alias("n_met"))
    to_compare = join_lookup(memberships, sizes, ["leader"], spread_by="doc_id").filter(
        n_tiles > 0
    )
    return to_compare.groupBy("doc_id", "copies", "clique").agg(
        collect_list(assignment).alias("seats")
    )


def _intersection_sizes(
    sets: Ragged, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the ``rows`` and ``columns`` sets."""
    distinct, codes = np.unique(sets.values, return_inverse=True)
    encoded = sets.with_values(codes)
    left, right = (
        build_postings(encoded.take(side), len(distinct)).lists
        for side in (rows, columns)
    )
    n_pairs = len(rows) * len(columns)
    is_dense = left.lengths * right.lengths > _DENSE_SHARE * n_pairs

    def to_incidence(postings: Ragged, n_sets: int) -> np.ndarray:
        dense = postings.take(np.flatnonzero(is_dense))
        matrix = np.zeros((len(dense), n_sets))
        matrix[dense.owners(), dense.values] = 1
        return matrix

    counts = (
        to_incidence(left, len(rows)).T @ to_incidence(right, len(columns))
    ).astype(np.int64)
    sparse_left = left.keep(np.repeat(~is_dense, left.lengths))
    matches = right.take(sparse_left.owners())
    pairs = (
        np.repeat(sparse_left.values * len(columns), matches.lengths) + matches.values
    )
    return counts + np.bincount(pairs, minlength=n_pairs).reshape(counts.shape)


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the similar pairs that this tile is responsible for."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    rows, columns = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    is_candidate = (
        _intersection_sizes(Ragged.from_lists(tile["prefix"]), rows, columns)
        >= PREFIX_OVERLAP
    )
    if low == high:
        is_candidate &= rows[:, None] < columns
    cliques = pc.coalesce(tile["clique"], tile["doc_id"]).to_numpy()
    is_candidate &= cliques[rows, None] != cliques[columns]
    # To avoid double counting, a pair in several neighbourhoods is emitted only by the first.
    leaders = Ragged.from_lists(tile["leaders"])
    earlier_leaders = leaders.keep(leaders.values < leader)
    if len(earlier_leaders.values):
        is_candidate &= _intersection_sizes(earlier_leaders, rows, columns) == 0
    if not is_candidate.any():
        return rows[:0], columns[:0]
    overlap = _intersection_sizes(
        Ragged.from_binary(tile["tokens"], np.int64), rows, columns
    )
    sizes = tile["n_shingles"].to_numpy()
    union = sizes[rows, None] + sizes[columns] - overlap
    is_similar = overlap * threshold.denominator >= union * threshold.numerator
    left, right = np.nonzero(is_candidate & is_similar)
    return rows[left], columns[right]


def _summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked set with its link count and the smallest id of its in-tile component."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    ids = tile["doc_id"].to_numpy()
    return pa.table({"doc_id": ids, "partner": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _tiles(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per set and tile, keyed by ``leader`` and the ``low`` and ``high`` blocks."""
    set_cols = ["doc_id", "n_shingles", "copies", "clique", "prefix", "tokens"]
    assigned = sets.join(_assign_neighbourhood_blocks(members), "doc_id")
    assigned = assigned.select(
        *set_cols, col("seats.leader").alias("leaders"), inline("seats")
    )
    block_pairs = assigned.withColumn(
        "other", explode(sequence(lit(0), col("n_met") - 1))
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return block_pairs.withColumns(tile_keys)


def _link_similar_sets(
    sets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges from each set to a ``partner`` in its component, with partial ``n_links``."""

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        return _summarise_links(tile, *_find_similar_pairs(tile, threshold))

    members = materialize(
        members.select("doc_id", "n_shingles", "copies", "leaders"), "members"
    )
    cliques = _find_cliques(sets, members, threshold)
    tiles = _tiles(sets, members.join(cliques, "doc_id", "left")).groupBy(
        "leader", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        process_tile, "doc_id long, partner long, n_links long"
    )
    return tile_links.unionByName(cliques.withColumnRenamed("clique", "partner"))


def _count_duplicate_links(threshold: Fraction) -> Column:
    """Count a document's links to others with the same digest. Either all are similar or none."""
    overlap = col("n_shared")
    union = 2 * col("n_shingles") - col("n_shared")
    are_similar = overlap * threshold.denominator >= union * threshold.numerator
    return when(are_similar, col("copies") - 1).otherwise(0)


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Link documents whose sets of ``n_words``-word shingles are at least ``threshold`` similar.

    Returns, per document, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other documents it is directly linked to).

    Words are compared with A to Z lower-cased, and shingles by hash. A text shorter than
    ``n_words`` is one shingle; a null, empty or blank text has no shingles and no links. Sets with
    the same digest are deduplicated before the join. ``boundary`` overrides the maximum size of a
    small set, which affects performance but never the result. Invalid or duplicate ids follow the
    package's input rules.
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    all_sets = materialize(
        build_shingle_sets(select_texts(docs), n_words, ratio), "shingle-sets"
    )
    sets = all_sets.filter(col("digest").isNotNull())
    deduped = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    deduped = materialize(
        deduped.join(sets.drop("digest", "tokens"), "doc_id"), "classes"
    )

    if boundary is None:
        boundary = choose_size_boundary(_size_class_costs(deduped))
    members = _find_neighbourhoods(_build_postings(deduped, boundary, ratio)).join(
        deduped, "doc_id"
    )
    links = materialize(_link_similar_sets(sets, members, ratio), "links")
    roots = connected_components(links, "doc_id", "partner").withColumnRenamed(
        "node", "doc_id"
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))

    per_digest = deduped.join(link_counts, "doc_id", "left").join(
        roots, "doc_id", "left"
    )
    n_links = zeroifnull("n_links") + _count_duplicate_links(ratio)
    root = when(n_links > 0, coalesce("root", "doc_id"))
    per_digest = per_digest.select(
        "digest", root.alias("root"), n_links.alias("n_links")
    )
    component = coalesce("root", "doc_id").alias("component_id")
    joined = join_lookup(sets, per_digest, ["digest"], spread_by="doc_id")
    joined = joined.select("doc_id", "n_shingles", component, "n_links")
    singletons = all_sets.filter(col("digest").isNull())
    return joined.union(singletons.select("doc_id", "n_shingles", "doc_id", lit(0)))
