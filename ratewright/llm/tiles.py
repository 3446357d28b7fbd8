"""Partition candidate sets into bounded-size tiles for a similarity join, without materializing pairs.

Candidate generation produces *cells*: buckets of sets that must be compared with each other. Cells overlap and can be
heavily skewed, so each set is assigned one representative (``home``), the set with the lowest id in its largest cell.
Sets with the same representative are split into *blocks* of bounded size, and a *tile* is a pair of blocks. Each set is
replicated to the tiles that pair its block with the blocks of the other sets in its cells. Each candidate pair is
therefore compared exactly once, however many cells it shares.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.joins import salted_join
from ratewright.session import Store

BLOCK_SETS = 500
BLOCK_ELEMENTS = 500_000


class Tiling(NamedTuple):
    """Tile assignments and the edges found without a tile comparison.

    ``tiles`` has one row per set and tile: the tile's blocks ``low`` and ``high``, the set's ``block``, and its columns.
    ``settled`` holds the direct edges from a representative ``a`` to a matching set ``b``.
    """

    tiles: DataFrame
    settled: DataFrame


def jaccard(left: str, right: str) -> str:
    """Build a SQL expression for the Jaccard similarity of two non-empty arrays without duplicates."""
    total_size = f"size({left}) + size({right})"
    return f"transform(array(size(array_intersect({left}, {right}))), shared -> shared / ({total_size} - shared))[0]"


def build_tiling(
    cells: DataFrame, sets: DataFrame, store: Store, settle_at: float | None = None
) -> Tiling:
    """Assign ``sets`` (``set_id``, ``elements``) to tiles by ``cells`` (``cell``, ``set_id``, ``members``, ``least``).

    If only connectivity matters, pass the similarity threshold as ``settle_at``. Sets at least that similar to their
    representative are linked directly to it and not compared with each other, so a cluster of near-duplicates takes
    linear time.
    """
    representatives = aggregate(
        cells, "set_id", home="min(struct(-members, least)).least"
    )
    assignments = store(_join_home_cells(sets, representatives, store, settle_at))
    load_factor = f"greatest(count(*) / {BLOCK_SETS}, sum(size) / {BLOCK_ELEMENTS})"
    groups = aggregate(
        assignments, "home", "settled", blocks=f"int(ceil({load_factor}))"
    )
    grouped = salted_join(assignments, groups, ["home", "settled"], "set_id")
    set_groups = store(project(grouped, "set_id", own="struct(home, settled, blocks)"))

    multi_group_cells = aggregate(
        cells.join(set_groups, "set_id"), "cell", groups="collect_set(own)"
    ).filter("size(groups) > 1")
    candidate_groups = aggregate(
        salted_join(cells, multi_group_cells, ["cell"], "set_id"),
        "set_id",
        groups="flatten(collect_set(groups))",
    )
    set_group_pairs = project(
        sets.join(set_groups, "set_id").join(candidate_groups, "set_id", "left"),
        "*",
        block="struct(own.home, own.settled, pmod(hash(elements), own.blocks) AS part)",
        other="explode(array_union(array(own), coalesce(groups, array())))",
    ).filter("NOT (own.settled AND other = own)")
    other_block = "struct(other.home, other.settled, part)"
    set_block_pairs = project(
        set_group_pairs, "*", part="explode(sequence(0, other.blocks - 1))"
    )
    tiles = project(
        set_block_pairs,
        *sets.columns,
        "block",
        low=f"least(block, {other_block})",
        high=f"greatest(block, {other_block})",
    )
    return Tiling(tiles, project(assignments.filter("settled"), a="home", b="set_id"))


def _join_home_cells(
    sets: DataFrame, representatives: DataFrame, store: Store, settle_at: float | None
) -> DataFrame:
    if settle_at is None:
        return project(sets, "set_id", size="size(elements)", settled="FALSE").join(
            representatives, "set_id"
        )
    members = store(sets.join(representatives, "set_id"))
    pairs = salted_join(
        members, project(sets, home="set_id", at_home="elements"), ["home"], "set_id"
    )
    meets_threshold = f"{jaccard('elements', 'at_home')} >= {settle_at}D"
    return project_once(
        pairs, "set_id", "home", size="size(elements)", settled=meets_threshold
    )
