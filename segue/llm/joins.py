"""Join strategies that avoid shuffling text and split large groups across tasks."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.session import spread
from segue.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    ``df`` should be materialized and have only a few numeric columns. Broadcasting it avoids
    shuffling the wide side of the join. A larger DataFrame falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def compare_in_tiles(
    rows: DataFrame,
    group: Sequence[str],
    block_weight: int,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    flags: Sequence[str] = ("settled",),
) -> DataFrame:
    """Compare the rows of each group pairwise in bounded-size tasks, without materializing pairs.

    ``rows`` must be materialized and have ``node``, ``weight`` and the boolean ``flags`` columns.
    Two rows with the same flag set are not compared. Each group is split into blocks with a total
    weight of about ``block_weight`` and identical flags, and a tile is a pair of blocks with no
    set flag in common. A group in which nearly all rows share a flag therefore takes linear work.

    ``compare`` receives a tile and the row indices of its left and right sides, which are the same
    array when a block is compared with itself.
    """

    def count_blocks(condition):
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        on_left = tile["on_left"].to_numpy()
        left = np.flatnonzero(on_left)
        is_diagonal = tile["left_block"][0] == tile["right_block"][0]
        return compare(tile, left, left if is_diagonal else np.flatnonzero(~on_left))

    def get_partner_blocks(other_mask: int) -> Column:
        block_ids = F.sequence(
            F.lit(other_mask),
            block_counts[other_mask] * num_masks - 1,
            F.lit(num_masks),
        )
        should_compare = (flag_mask.bitwiseAND(other_mask) == 0) & (
            block_counts[other_mask] > 0
        )
        return F.when(should_compare, block_ids).otherwise(F.array())

    # Pack each row's flags into a bitmask, which also forms the low bits of its block id.
    flag_mask = sum(
        F.col(flag).cast("int") * (1 << bit) for bit, flag in enumerate(flags)
    )
    num_masks = 1 << len(flags)
    block_counts = F.col("blocks")
    block_counts_df = rows.groupBy(*group).agg(
        F.array(*(count_blocks(flag_mask == mask) for mask in range(num_masks))).alias(
            "blocks"
        )
    )
    block_id = (
        F.pmod(F.xxhash64("node"), block_counts[flag_mask]) * num_masks + flag_mask
    )
    partner_blocks = F.concat(*map(get_partner_blocks, range(num_masks)))
    tiles_df = (
        rows.join(materialize(block_counts_df, "block-counts"), list(group))
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            *rows.columns,
            F.least(block_id, "partner").alias("left_block"),
            F.greatest(block_id, "partner").alias("right_block"),
            (block_id <= F.col("partner")).alias("on_left"),
        )
    )
    tile_keys = [*group, "left_block", "right_block"]
    return (
        spread(tiles_df, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, schema)
    )


def find_component_min_ids(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in the connected component of each row of a tile.

    ``src`` and ``dst`` hold the row indices of the edge endpoints. One edge from each row to its
    minimum id gives the same connectivity as all of the tile's edges.
    """
    unique_ids, row_to_vertex = np.unique(ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    src, dst = row_to_vertex[src], row_to_vertex[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return unique_ids[parent[row_to_vertex]]
