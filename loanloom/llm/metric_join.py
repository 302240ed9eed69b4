"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning (Jacox and Samet, 2008).

A region is either one group of sets to self-join (side 0) or two groups to join with each other (sides
1 and 2). Its pivots define Voronoi cells. By the triangle inequality, a set can match one in another cell only
if it lies in that cell's window: at most twice the radius farther from that pivot than from the nearest pivot.
These sets are replicated into a new region per pair of cells, so each matching pair (link) is found exactly once.

An additional core cell holds the sets near the pivots' majority set that the triangle inequality guarantees
are connected, so large near-duplicate clusters need no pairwise comparison. Regions that are small or no longer
shrinking are compared in bounded-size tiles, which emit spanning trees instead of all pairs.

These clusters are surrounded by variants with so many unique edits that pivots cannot separate them. A size bound rules
out matches among these variants, so they start in a separate region, joined only against sets small enough to match.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arrays import bind_once
from loanloom.llm.arrays import run_start_mask, lengths_to_segment_ids
from loanloom.llm.batches import Batches, Columns, map_groups
from loanloom.llm.components import find_component_roots
from loanloom.llm.tables import join_lookup, settled

N_PIVOTS = 4
# Target weight per block. A tile joins at most two blocks.
BLOCK_WEIGHT = 400_000

# Fixed per-set overhead added to the shingle count, which bounds the number of sets in a block.
_SET_WEIGHT = 250
_SHRINK_RATIO = 0.75
_CORE_CELL = -1
_TOLERANCE = 1e-9
_MATRIX_CELLS = 1 << 22
_SET_COLUMNS = ("doc_id", "n_shingles", "n_copies", "shared")
_LINK_SCHEMA = "doc_id bigint, linked_to bigint, n_links bigint"


def _build_initial_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Build two regions per ``island``: a self-join of its "close" sets, and a join of "loose" sets with close ones.

    A set's overlap with any other is at most its number of shared shingles, which bounds the size of its matches. A set is
    loose if it can only match smaller sets. Two loose sets never match, since each would have to be the smaller one.
    """
    max_match_size = F.expr(
        f"{100 + percent}L * size(shared) DIV {percent} - n_shingles"
    )
    sets = settled(
        sets.select(*_SET_COLUMNS, "island", max_match_size.alias("largest_partner")),
        "island-sets",
    )
    is_loose = F.col("largest_partner") < F.col("n_shingles")
    size_bounds = sets.groupBy("island").agg(
        F.min(F.when(~is_loose, F.col("n_shingles"))).alias("smallest_close"),
        F.max(F.when(is_loose, F.col("largest_partner"))).alias("largest_wanted"),
    )
    size_bounds = settled(
        size_bounds.filter("smallest_close <= largest_wanted"), "island-limits"
    )

    def assign_region(region: str, side: int) -> Column:
        return F.struct(
            F.concat_ws("/", "island", F.lit(region)).alias("region"),
            F.lit(side).alias("side"),
        )

    assignments = F.array(
        F.when(~is_loose, assign_region("close", 0)),
        F.when(
            ~is_loose & F.expr("n_shingles <= largest_wanted"),
            assign_region("loose", 1),
        ),
        F.when(
            is_loose & F.expr("smallest_close <= largest_partner"),
            assign_region("loose", 2),
        ),
    )
    members = join_lookup(sets, size_bounds, ["island"], "left").select(
        *_SET_COLUMNS, F.inline(F.array_compact(assignments))
    )
    return members.withColumn("region_weight", F.lit(None).cast("bigint"))


def _jaccard_distance(pivot: Column) -> Column:
    intersection_size = F.size(F.array_intersect("shared", pivot))
    return 1 - intersection_size / (
        F.col("n_shingles") + F.size(pivot) - intersection_size
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Sample pivots per region by hash (``pivot_0`` and so on, possibly null) and compute their ``majority`` set."""
    sample_hash = F.xxhash64("region", "doc_id")
    pivot_index = F.pmod(sample_hash, F.lit(N_PIVOTS))
    pivot_names = [f"pivot_{cell}" for cell in range(N_PIVOTS)]
    pivot_aggs = (
        F.min_by("shared", F.when(pivot_index == cell, sample_hash)).alias(name)
        for cell, name in enumerate(pivot_names)
    )
    non_null_pivots = F.array_compact(F.array(*pivot_names))
    half_count = F.shiftright(
        sum(F.col(name).isNotNull().cast("int") for name in pivot_names), 1
    )
    majority = bind_once(
        F.sort_array(F.flatten(non_null_pivots)),
        lambda shingles: F.array_distinct(
            F.filter(
                shingles, lambda shingle, i: shingle == F.get(shingles, i + half_count)
            )
        ),
    )
    return members.groupBy("region").agg(*pivot_aggs).withColumn("majority", majority)


def _pair_region(current: Column, other: Column) -> Column:
    """Return the ``region`` and ``side`` for joining a set in cell or block ``current`` with the sets in ``other``."""
    side = (
        F.when(F.col("side") > 0, F.col("side"))
        .when(current == other, 0)
        .when(current < other, 1)
        .otherwise(2)
    )
    pair_key = F.when(side == 2, F.concat_ws(":", other, current)).otherwise(
        F.concat_ws(":", current, other)
    )
    return F.struct(
        F.concat_ws("/", "region", pair_key).alias("region"), side.alias("side")
    )


def _with_distances(members: DataFrame) -> DataFrame:
    """Add each member's ``weight`` and its distances to the majority set (``to_majority``) and pivots (``to_pivots``)."""

    def compute_pivot_distance(cell: int) -> Column:
        pivot = F.col(f"pivot_{cell}")
        tie_breaker = F.xxhash64("region", "doc_id", F.lit(cell))
        entry = F.struct(
            _jaccard_distance(pivot).alias("distance"),
            tie_breaker.alias("draw"),
            F.lit(cell).alias("cell"),
        )
        return F.when(pivot.isNotNull(), entry)

    return join_lookup(
        members, settled(_select_pivots(members), "pivots"), ["region"]
    ).select(
        *members.columns,
        (F.size("shared") + _SET_WEIGHT).alias("weight"),
        _jaccard_distance(F.col("majority")).alias("to_majority"),
        F.array_compact(F.array(*map(compute_pivot_distance, range(N_PIVOTS)))).alias(
            "to_pivots"
        ),
    )


def _with_core_radius(
    members: DataFrame, radius: float, count_links: bool
) -> DataFrame:
    """Add ``core_radius``. Counting links requires all core pairs to match; otherwise matching the innermost set suffices."""
    if count_links:
        return members.withColumn("core_radius", F.lit(radius / 2))
    core_radii = members.groupBy("region").agg(
        (radius - F.min("to_majority")).alias("core_radius")
    )
    return join_lookup(members, settled(core_radii, "cores"), ["region"])


def _subregions(radius: float) -> Column:
    """Return a set's subregion assignments: one for its own cell and one for each other cell whose window contains it."""
    distance_to_core = F.col("to_majority") - F.col("core_radius")
    nearest = F.array_min("to_pivots")
    assigned_cell = F.when(distance_to_core <= -_TOLERANCE, _CORE_CELL).otherwise(
        nearest["cell"]
    )
    window_cells = F.filter(
        "to_pivots",
        lambda pivot: pivot["distance"]
        <= nearest["distance"] + 2 * radius + _TOLERANCE,
    )["cell"]
    cells = F.when(
        distance_to_core <= radius + _TOLERANCE,
        F.array_append(window_cells, _CORE_CELL),
    ).otherwise(window_cells)
    return F.transform(cells, lambda cell: _pair_region(assigned_cell, cell))


def _split_regions(members: DataFrame, radius: float, count_links: bool) -> DataFrame:
    """Partition members into the next level of regions. Sets are materialized once and replicated on read."""
    members_with_radius = _with_core_radius(
        settled(_with_distances(members), "measured-sets"), radius, count_links
    )
    return members_with_radius.select(
        *_SET_COLUMNS, "region_weight", "weight", F.inline(_subregions(radius))
    )


def _plan_regions(members: DataFrame) -> DataFrame:
    """Compute size statistics and a ``plan`` (``count``, ``split`` or ``compare``) for each region with a candidate pair."""
    region_stats = members.groupBy("region").agg(
        F.expr("count_if(side = 0) > 1 OR min(side) < max(side)").alias("has_pair"),
        F.min("doc_id").alias("first_id"),
        F.expr("sum(if(side < 2, n_copies, 0))").alias("left_copies"),
        F.expr("sum(if(side = 1, 0, n_copies))").alias("right_copies"),
        F.expr(f"ceil(sum(if(side < 2, weight, 0)) / {BLOCK_WEIGHT})").alias(
            "left_blocks"
        ),
        F.expr(f"ceil(sum(if(side = 1, 0, weight)) / {BLOCK_WEIGHT})").alias(
            "right_blocks"
        ),
        F.sum("weight").alias("own_weight"),
        F.max("region_weight").alias("parent_weight"),
    )
    has_shrunk = F.expr(
        f"parent_weight IS NULL OR own_weight <= {_SHRINK_RATIO} * parent_weight"
    )
    plan = (
        F.when(F.col("region").endswith(f"/{_CORE_CELL}:{_CORE_CELL}"), "count")
        .when((F.least("left_blocks", "right_blocks") > 1) & has_shrunk, "split")
        .otherwise("compare")
    )
    return settled(
        region_stats.filter("has_pair").withColumn("plan", plan), "region-plans"
    )


def _count_core_links(members: DataFrame) -> DataFrame:
    """Count the links within each core without comparing any pairs."""
    n_links = "CASE side WHEN 0 THEN left_copies - n_copies WHEN 1 THEN right_copies ELSE left_copies END"
    return members.selectExpr(
        "doc_id", "first_id AS linked_to", f"{n_links} AS n_links"
    )


def _intersection_sizes(sets: pa.Array, left: slice, right: slice) -> np.ndarray:
    """Compute the intersection size of each ``left`` set with every other ``right`` set by matrix multiplication."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = lengths_to_segment_ids(sets.value_lengths().to_numpy())[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    n_columns = np.count_nonzero(is_run_start[is_shared])
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    overlaps = np.zeros((left.stop - left.start, right.stop - right.start))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_width)))
        incidence_matrix = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence_matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence_matrix[left] @ incidence_matrix[right].T
    return overlaps


def _compare_tiles(percent: int, tiles: Batches) -> Iterator[Columns]:
    for tile in tiles:
        sides, doc_ids, sizes, n_copies = (
            tile[name].to_numpy()
            for name in ("side", "doc_id", "n_shingles", "n_copies")
        )
        left = slice(0, np.count_nonzero(sides < 2))
        right = slice(np.count_nonzero(sides == 1), len(tile))
        is_match = (100 + percent) * _intersection_sizes(
            tile["shared"], left, right
        ) >= percent * (sizes[left, None] + sizes[right])
        src, dst = np.nonzero(np.triu(is_match, 1) if sides[0] == 0 else is_match)
        dst = dst + right.start
        n_links = np.bincount(src, n_copies[dst], len(tile)) + np.bincount(
            dst, n_copies[src], len(tile)
        )
        linked_indices = np.flatnonzero(n_links)
        if len(linked_indices):
            roots = find_component_roots(len(tile), src, dst)
            yield doc_ids[linked_indices], doc_ids[roots[linked_indices]], n_links[
                linked_indices
            ].astype(np.int64)


def _compare_regions(members: DataFrame, percent: int) -> DataFrame:
    """Find links by pairwise comparison, joining every block on one side of a region with every block on the other."""
    assigned_block = F.pmod(
        F.xxhash64("doc_id"), F.expr("if(side = 2, right_blocks, left_blocks)")
    )
    other_blocks = F.expr("sequence(0L, if(side = 2, left_blocks, right_blocks) - 1)")
    tiled = members.select(
        *_SET_COLUMNS,
        F.inline(
            F.transform(other_blocks, lambda block: _pair_region(assigned_block, block))
        ),
    )
    return map_groups(
        tiled, "region", partial(_compare_tiles, percent), _LINK_SCHEMA, "side"
    )


def similarity_self_join(sets: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Self-join the sets within each ``island``, linking those whose Jaccard similarity is at least ``percent``.

    Each set has a ``doc_id``, represents ``n_copies`` documents, and has ``n_shingles`` elements; ``shared`` must
    include every element that also occurs in another set. The result may have several rows per linked ``doc_id``, and
    the ``linked_to`` edges form the same connected components as the full set of links. With ``count_links``, summing
    ``n_links`` per ``doc_id`` gives the number of documents it matches.
    """
    members = _build_initial_regions(sets, percent)
    levels = []
    while True:
        members = _split_regions(members, 1 - percent / 100, count_links)
        plans = _plan_regions(members)
        levels.append(join_lookup(members, plans, ["region"]))
        if plans.filter("plan = 'split'").count() == 0:
            break
        members = (
            levels[-1]
            .filter("plan = 'split'")
            .selectExpr(*_SET_COLUMNS, "region", "side", "own_weight AS region_weight")
        )
    all_members = reduce(DataFrame.unionByName, levels)
    links = _count_core_links(all_members.filter("plan = 'count'")).unionAll(
        _compare_regions(all_members.filter("plan = 'compare'"), percent)
    )
    return links if count_links else links.drop("n_links")
