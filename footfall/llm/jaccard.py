"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles ordered by ascending frequency, two similar sets must overlap in their first few: their
*prefixes*. Sets with the same size and prefix form a *group*, and candidates are generated between
groups, not documents (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012). The order
comes from hashed shingle counts over the whole corpus; collisions affect run time but not the result.

Pairs are never materialized as rows, since a cluster of n near-duplicates has n² of them. Instead each
group is assigned to the *cell* (logical partition) of its most frequent prefix token, along with most of
its cluster. Its sets are *local* to that cell, and are *replicated* to larger cells that may contain a
match. Every candidate pair is therefore compared in exactly one cell. A cell is split into tiles of
bounded size, which run as separate tasks: each filters its pairs of groups, expands and verifies their
members, and emits link counts and a spanning forest.

Counting links requires comparing every pair in a cluster. Finding components does not: a skewed cell is
first compared with one block of its local sets, and the sets this connects are not compared with each other again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.llm.arrays import find_run_offsets
from footfall.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_chunk_slices,
    map_groups,
    map_texts,
    sum_over_partitions,
    sanitize_text,
)
from footfall.llm.corpus import MAX_DOC_ID, doc_key, lookup_rows_by_key
from footfall.llm.shingles import (
    COUNTER_BITS,
    SPARE_TOKENS,
    Sets,
    intersection_sizes,
    extract_prefixes,
    build_shingle_sets,
)
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup, prevent_broadcast
from footfall.storage import materialize

MAX_BLOCK_SETS = 512

# Up to this many blocks of local sets, comparing all pairs is cheaper than another pass over the texts.
SKEWED_CELL_BLOCKS = 16


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 2**18,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component), ``n_links`` (the number of other rows linked to it), its ``doc_key`` and the
    ``first_key`` of its component. Shingles are word n-grams with A-Z lowercased; a text shorter than a
    shingle forms a single shingle. ``block_shingles`` sets the tile size and does not affect the result.
    Disabling ``count_links`` omits ``n_links`` and finds the same components much faster for large clusters.

    Null, empty and blank texts have no links. Duplicate rows link to each other. Null ids sort last,
    so a component id is null only if no member has an id. Other columns are ignored, and empty input
    yields an empty result.
    """
    threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        "doc_id", doc_key().alias("doc_key"), sanitize_text().alias("text")
    )
    rule = _SimilarityConfig(
        shingle_words, threshold, _broadcast_token_ranks(texts, shingle_words)
    )
    schema = "doc_id bigint, doc_key struct<id: bigint, tag: bigint>, set binary, size bigint, prefix array<bigint>"
    signatures = map_texts(
        texts, partial(_compute_signatures, rule=rule), schema
    ).withColumn("group", xxhash64("size", "prefix"))
    signatures = materialize(signatures, "jaccard-signatures")
    sets = signatures.filter("size > 0").groupBy("set", "size", "group")
    sets = materialize(
        sets.agg(F.min("doc_key").alias("doc_key"), count("*").alias("copies")),
        "jaccard-sets",
    )

    postings = materialize(
        _build_shared_postings(signatures, threshold), "jaccard-postings"
    )
    members = materialize(_assign_cells(sets, postings, threshold), "jaccard-members")
    compare = partial(
        _compare_cell_members, texts=texts, rule=rule, block_shingles=block_shingles
    )
    links = (
        compare(members)
        if count_links
        else _find_spanning_edges(sets, members, compare, block_shingles)
    )

    labelled = join_lookup(
        signatures.drop("prefix"), _assign_components(sets, links), ["set"]
    )
    first_key = coalesce("first_key", "doc_key")
    clustered = labelled.select(
        "doc_id",
        col("size").alias("n_shingles"),
        nullif(first_key["id"], lit(MAX_DOC_ID)).alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        "doc_key",
        first_key.alias("first_key"),
    )
    return clustered if count_links else clustered.drop("n_links")


def drop_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the lowest id per ``cluster_similar_documents`` component."""
    clustered = cluster_similar_documents(
        docs, shingle_words, threshold, count_links=False
    )
    first_keys = clustered.select(col("first_key").alias("doc_key")).distinct()
    return lookup_rows_by_key(docs, first_keys).select("row.*")


@dataclass(frozen=True)
class _SimilarityConfig:
    """Similarity parameters, and the rank of each shingle counter by ascending frequency."""

    shingle_words: int
    threshold: Fraction
    ranks: Broadcast


def _broadcast_token_ranks(texts: DataFrame, shingle_words: int) -> Broadcast:
    def add_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunk_slices(batch["text"]):
            np.add.at(
                counts,
                build_shingle_sets(batch["text"][chunk], shingle_words).counters(),
                1,
            )

    counts = sum_over_partitions(
        texts.select("text"), add_counts, (2**COUNTER_BITS,), np.int64
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.argsort(np.argsort(counts, kind="stable")).astype(np.int32)
    )


def _compute_signatures(batch: pa.RecordBatch, rule: _SimilarityConfig) -> Columns:
    sets = build_shingle_sets(batch["text"], rule.shingle_words)
    prefix = extract_prefixes(sets, rule.threshold, rule.ranks.value)
    columns = {
        "doc_id": batch["doc_id"],
        "doc_key": batch["doc_key"],
        "set": sets.digests(),
        "size": sets.sizes,
    }
    return columns | {"prefix": pa.ListArray.from_arrays(prefix.bounds, prefix.items)}


def _build_shared_postings(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of the prefix tokens that can join two groups.

    Returns ``group``, ``size``, ``token``, ``reach`` and ``popularity`` (the token's frequency across groups).
    ``reach`` is the maximum size of a matching set whose first common tokens include this one: the later
    the token appears in the prefix, the fewer tokens remain to overlap.
    """
    postings = (
        signatures.select("group", "size", "prefix")
        .distinct()
        .select("group", "size", posexplode("prefix"))
    )
    max_overlap = col("size") - greatest(col("pos") - SPARE_TOKENS, lit(0))
    max_size_sum = call_function(
        "div",
        max_overlap * (threshold.numerator + threshold.denominator),
        lit(threshold.numerator),
    )
    postings = postings.select(
        "group",
        "size",
        col("col").alias("token"),
        (max_size_sum - col("size")).alias("reach"),
    )
    tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("popularity"), *_extremes())
        .filter("popularity > 1")
    )
    return (
        join_lookup(postings, prevent_broadcast(tokens), ["token"], "inner")
        .filter(_passes_candidate_filters())
        .drop("least_size", "most_reach")
    )


def _extremes() -> tuple[Column, Column]:
    return F.min("size").alias("least_size"), F.max("reach").alias("most_reach")


def _passes_candidate_filters() -> Column:
    """Check a posting against the bounds aggregated by ``_extremes``, using the length and positional filters."""
    return (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))


def _assign_cells(
    sets: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the member sets of each ``cell`` that has a candidate pair, with ``visitor`` flagging replicas."""
    min_overlap = call_function(
        "div", col("size") * threshold.numerator, lit(threshold.denominator)
    )
    has_enough_tokens = col("count") >= least(min_overlap, lit(SPARE_TOKENS + 1))
    home_cell = F.max(struct("popularity", "token")).alias("home")
    home_cells = (
        postings.groupBy("group", "size")
        .agg(home_cell, count("*").alias("count"))
        .filter(has_enough_tokens)
    )
    home_cells = materialize(home_cells.select("group", "home"), "jaccard-homes")
    assigned = postings.join(prevent_broadcast(home_cells), "group")
    token_stats = assigned.groupBy("token", col("home").alias("cell")).agg(
        count("*").alias("holders"), *_extremes()
    )
    has_other_group = (col("home") < col("cell")) | (
        (col("home") == col("cell")) & (col("holders") > 1)
    )
    candidate_cells = (
        assigned.join(prevent_broadcast(token_stats), "token")
        .filter(has_other_group & _passes_candidate_filters())
        .groupBy("group", "size", "cell", (col("home") != col("cell")).alias("visitor"))
        .count()
        .filter(has_enough_tokens)
    )
    candidate_cells = materialize(
        candidate_cells.select("group", "cell", "visitor"), "jaccard-calls"
    )

    # A group with no shared tokens gets its own cell, so that its members are still compared with each other.
    fallback_cell = struct(
        lit(0).cast("bigint").alias("popularity"), col("group").alias("token")
    )
    local_sets = (
        join_lookup(sets, home_cells, ["group"])
        .withColumn("cell", coalesce("home", fallback_cell))
        .drop("home")
    )
    active = (
        local_sets.groupBy("cell", "group")
        .count()
        .filter("count > 1")
        .select("cell")
        .union(candidate_cells.select("cell"))
    )
    local_sets = join_lookup(
        local_sets, active.distinct(), ["cell"], "left_semi"
    ).withColumn("visitor", lit(False))
    return local_sets.unionByName(
        sets.join(prevent_broadcast(candidate_cells.filter("visitor")), "group")
    )


def _compare_cell_members(
    members: DataFrame, texts: DataFrame, rule: _SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Run ``_join_tiles`` to compare each cell's local sets with each other and with the sets replicated to it."""
    tile_rows = lookup_rows_by_key(
        texts.drop("doc_id"), _tiles(members, block_shingles), col("doc_key")
    )
    tile_rows = tile_rows.select(inline("seats"), "set", "group", "copies", "row.text")
    join_tiles = partial(_join_tiles, rule=rule)
    links = map_groups(
        tile_rows,
        "tile",
        join_tiles,
        "set binary, root binary, n_links bigint",
        CHUNK_BYTES,
    )
    return materialize(links, "jaccard-links")


def _find_spanning_edges(
    sets: DataFrame,
    members: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Find enough links to connect every component without comparing all pairs in a large cluster.

    A skewed cell is first probed with one block of its local sets. The members of the largest resulting cluster
    are then flagged ``visitor``, which skips comparisons among them, and all other sets are treated as local.
    """
    is_replica = col("visitor")
    load = _load(block_shingles)
    blocks = ceil(F.sum(when(~is_replica, load))).alias("blocks")
    cells = members.groupBy("cell").agg(blocks, F.sum(load).alias("cell_load"))
    skewed_cells = materialize(
        cells.filter(col("blocks") > SKEWED_CELL_BLOCKS), "jaccard-crowded"
    )
    if skewed_cells.isEmpty():
        return compare(members)

    skewed_members = join_lookup(members, skewed_cells, ["cell"], "inner")
    is_probe = ~is_replica & (pmod(xxhash64("set", "cell"), col("blocks")) == 0)
    probe_links = compare(skewed_members.withColumn("visitor", ~is_probe))
    clusters = materialize(
        _assign_components(sets, probe_links).select("set", "first_key"),
        "jaccard-families",
    )
    largest = (
        skewed_members.join(prevent_broadcast(clusters), "set")
        .groupBy("cell", "blocks", "cell_load", "first_key")
        .agg(F.sum(load).alias("load"))
        .filter(col("cell_load") - col("load") < col("blocks"))
        .groupBy("cell")
        .agg(F.max(struct("load", "first_key"))["first_key"].alias("largest"))
    )
    labelled = join_lookup(
        members, materialize(largest, "jaccard-largest"), ["cell"]
    ).join(prevent_broadcast(clusters), "set", "left")
    replica_flag = when(col("largest").isNull(), is_replica).otherwise(
        col("first_key").eqNullSafe(col("largest"))
    )
    reassigned = materialize(
        labelled.withColumn("visitor", replica_flag).select(*members.columns),
        "jaccard-recast",
    )
    return probe_links.union(compare(reassigned))


def _load(block_shingles: int) -> Column:
    """Return the fraction of a block's capacity that a set occupies."""
    return least(
        greatest(col("size") / block_shingles, lit(1 / MAX_BLOCK_SETS)), lit(1)
    )


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Collect each set's tile assignments in ``seats``: a ``tile`` and a ``side`` (0 on the diagonal, else -1 or 1).

    Local sets and replicas are hashed into separate blocks. A tile pairs a local block with any block of its cell.
    """
    load = _load(block_shingles)
    is_replica = col("visitor")
    cells = members.groupBy("cell").agg(
        ceil(F.sum(when(~is_replica, load))).alias("home_blocks"),
        ceil(F.sum(when(is_replica, load).otherwise(0))).alias("guest_blocks"),
    )
    local_blocks = col("home_blocks")
    replica_blocks = col("guest_blocks")
    set_hash = xxhash64("set")
    block = when(is_replica, local_blocks + pmod(set_hash, replica_blocks)).otherwise(
        pmod(set_hash, local_blocks)
    )
    other_blocks = sequence(
        lit(0),
        when(is_replica, local_blocks).otherwise(local_blocks + replica_blocks) - 1,
    )
    paired = (
        join_lookup(members, cells, ["cell"])
        .withColumn("block", block)
        .withColumn("other", explode(other_blocks))
    )
    tile = xxhash64("cell", least("block", "other"), greatest("block", "other"))
    assignment = struct(
        tile.alias("tile"),
        signum(col("block") - col("other")).cast("int").alias("side"),
    )
    return paired.groupBy("doc_key", "set", "group", "copies").agg(
        collect_list(assignment).alias("seats")
    )


def _join_tiles(batch: pa.RecordBatch, rule: _SimilarityConfig) -> Columns:
    """Join the sets within each tile, returning each linked set's union-find ``root`` and linked document count."""
    sets = build_shingle_sets(batch["text"], rule.shingle_words)
    prefix = extract_prefixes(sets, rule.threshold, rule.ranks.value)
    sides, groups, copies = (
        batch[name].to_numpy() for name in ("side", "group", "copies")
    )
    roots = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    for rows in np.split(
        np.arange(len(batch)), find_run_offsets(batch["tile"].to_numpy())[1:-1]
    ):
        left = rows[sides[rows] <= 0]
        right = rows[sides[rows] >= 0]
        candidates = _candidates(
            prefix, sets.sizes, groups, left, right, rule.threshold
        )
        candidates &= (left[:, None] < right) | (sides[right] > 0)
        src, dst = _verify_candidates(sets, left, right, candidates, rule.threshold)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        _union_pairs(roots, src, dst)
    linked = np.flatnonzero(n_links)
    return {
        "set": batch["set"].take(linked),
        "root": batch["set"].take(roots[linked]),
        "n_links": n_links[linked],
    }


def _candidates(
    prefix: Sets,
    sizes: np.ndarray,
    groups: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Filter the pairs of groups by length and prefix, and expand them into a ``left`` by ``right`` mask."""
    _, left_first_idx, left_groups = np.unique(
        groups[left], return_index=True, return_inverse=True
    )
    _, right_first_idx, right_groups = np.unique(
        groups[right], return_index=True, return_inverse=True
    )
    left_reps = left[left_first_idx]
    right_reps = right[right_first_idx]
    min_overlap = _min_required_overlap(sizes[left_reps], sizes[right_reps], threshold)
    mask = np.minimum.outer(sizes[left_reps], sizes[right_reps]) >= min_overlap
    mask &= intersection_sizes(
        prefix.take(left_reps), prefix.take(right_reps)
    ) >= np.minimum(min_overlap, SPARE_TOKENS + 1)
    return mask[np.ix_(left_groups, right_groups)]


def _verify_candidates(
    sets: Sets,
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the candidate pairs whose full sets meet the threshold."""
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left_sets = sets.take(left[left_mask])
    right_sets = sets.take(right[right_mask])
    similar = intersection_sizes(left_sets, right_sets) >= _min_required_overlap(
        left_sets.sizes, right_sets.sizes, threshold
    )
    rows, columns = np.nonzero(similar & candidates[np.ix_(left_mask, right_mask)])
    return left[left_mask][rows], right[right_mask][columns]


def _min_required_overlap(
    left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return -(
        -np.add.outer(left_sizes, right_sizes)
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def _union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge union-find trees in place until both endpoints of every edge have the same entry in ``roots``."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``set`` with the ``first_key`` of its component and its per-document ``n_links``."""
    roots = sort_array(collect_set("root")).alias("roots")
    linked = sets.join(
        prevent_broadcast(
            links.groupBy("set").agg(F.sum("n_links").alias("n_links"), roots)
        ),
        "set",
        "left",
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    roots_or_self = coalesce("roots", array("set"))
    linked = linked.select(
        "set", "doc_key", n_links.alias("n_links"), roots_or_self.alias("roots")
    )
    linked = materialize(linked.filter("n_links > 0"), "jaccard-linked").withColumn(
        "node", col("roots")[0]
    )

    # Each tile has already built its spanning trees, so only trees that share a set still need merging.
    merged_trees = materialize(
        connected_components(linked.select("node", explode("roots"))), "jaccard-trees"
    )
    labelled = join_lookup(linked, merged_trees, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    first_keys = labelled.groupBy("component").agg(F.min("doc_key").alias("first_key"))
    return join_lookup(labelled, first_keys, ["component"]).select(
        "set", "first_key", "n_links"
    )
