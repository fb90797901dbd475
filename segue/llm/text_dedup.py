"""Near-duplicate documents: sketch, band, confirm on the full shingle sets, and connect.

A bucket's pairs are never listed. Equal sets are collapsed first. Each document is then checked
against the leaders of its buckets, which joins up most of any group of near copies in linear
work. What remains, the buckets that still span several components, is settled exactly in tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.graph.clusters import connected_components
from segue.llm.arrays import from_lists, offsets_to_row_indices, to_binary, to_lists
from segue.llm.batches import append_text_columns
from segue.llm.joins import broadcast_if_small, compare_in_tiles, find_component_min_ids
from segue.llm.sketches import Banding, compute_set_fingerprints, shingle_sets
from segue.operators.ranking import first_per_group, top_n_per_group
from segue.sources.scratch import materialize, materialize_concurrently

# How many leaders a document tries. This only divides the work between the two checks.
_LEADERS_TRIED = 2
# A set weighs at least this much in a block, which bounds a tile's matrix of overlaps too.
_MIN_WEIGHT = 512
# Shingles per matrix product.
_CHUNK_SIZE = 4096
_EDGE_SCHEMA = "low long, high long"


def near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard index of at
    least ``percent`` / 100. ``component_id`` is the lowest id that links lead to, and that
    document is the one kept. No link is made below the threshold. A pair exactly on it is
    overlooked with probability ``miss_rate``, and a closer pair far less often.

    Texts of any length count whole. A null or blank text links with nothing, and so does a row
    without an id, which is kept with a null component. Rows that share an id are one document
    with the links of all its texts, and each gets a result row. Other columns are ignored, and an
    empty table gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "width must be positive, percent in 1..100 and miss_rate in (0, 1)"
        )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    banding = Banding.for_similarity(percent / 100, miss_rate)
    sketches = materialize(_compute_sketches(texts, width, banding), "sketches")
    linkable = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = linkable.groupBy("fingerprint", "buckets").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    classes = materialize(classes, "classes")
    copies = linkable.join(classes.filter(F.col("copies") > 1), "fingerprint")
    members = materialize(_find_shared_buckets(classes), "bucket-members")
    sets = materialize(_build_shingle_sets(members, texts, width), "shingle-sets")

    first_links = _to_edges(copies, "node", "doc_id").union(
        _find_leader_edges(members, sets, percent)
    )
    roots = connected_components(first_links)
    rest = _find_remaining_edges(members, roots, sets, percent, block_shingles)
    labelled = sketches.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    for step in (roots, connected_components(rest)):
        labelled = _replace_with_roots(labelled, step, "component_id")
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """One row of each group of ``near_duplicates``, with all its columns, whatever their names.

    Of several rows with the kept id, the first by text stays. Rows without an id all stay.
    """
    groups = near_duplicates(documents, width, percent).filter(
        F.col("doc_id").isNotNull()
    )
    per_id = groups.groupBy("doc_id", "kept").count()
    contested = materialize(
        per_id.filter(~F.col("kept") | (F.col("count") > 1)), "contested-ids"
    )
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    kept = rows.join(broadcast_if_small(contested), "doc_id", "left_anti")
    repeated_ids = contested.filter("kept")
    if not repeated_ids.isEmpty():
        repeated = rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        order = [F.asc_nulls_last("text"), F.col("row").cast("string")]
        kept = kept.union(first_per_group(repeated, ["doc_id"], order))
    return kept.select("row.*")


def _compute_sketches(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    def sketch(piece: pa.Array):
        elements, offsets = shingle_sets(piece, width)
        rows = np.arange(len(offsets))
        buckets = banding.buckets(elements, offsets).view(np.int64).reshape(-1)
        fingerprints = to_binary(compute_set_fingerprints(elements, offsets), rows)
        return np.diff(offsets), fingerprints, to_lists(buckets, rows * banding.bands)

    added = "n_shingles long, fingerprint binary, buckets array<long>"
    return append_text_columns(texts, sketch, added, keep_text=False)


def _find_shared_buckets(classes: DataFrame) -> DataFrame:
    """Each ``node`` of every ``bucket`` that holds several, with the lowest as its ``leader``."""
    placed = classes.select("node", F.explode("buckets").alias("bucket"))
    ends = placed.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared = materialize(
        ends.filter(F.col("leader") < F.col("last")).drop("last"), "buckets"
    )
    return placed.join(broadcast_if_small(shared), "bucket")


def _build_shingle_sets(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Sets are larger than their texts, so they are made again, for the candidates only."""

    def shingle(piece: pa.Array):
        elements, offsets = shingle_sets(piece, width)
        return [to_lists(elements.view(np.int64), offsets)]

    nodes = materialize(members.select("node").distinct(), "candidates")
    wanted = texts.toDF("node", "text").join(
        broadcast_if_small(nodes), "node", "left_semi"
    )
    return append_text_columns(
        wanted.distinct(), shingle, "shingles array<long>", keep_text=False
    )


def _find_leader_edges(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    shared = (
        members.filter(F.col("node") != F.col("leader"))
        .groupBy("node", "leader")
        .count()
    )
    tried = top_n_per_group(
        shared, ["node"], [F.desc("count"), "leader"], _LEADERS_TRIED
    )
    pairs = tried.join(sets, "node").join(
        sets.toDF("leader", "leader_shingles"), "leader"
    )
    return _to_edges(
        pairs.filter(_is_similar_to("leader_shingles", percent)), "leader", "node"
    )


def _find_remaining_edges(
    members: DataFrame,
    roots: DataFrame,
    sets: DataFrame,
    percent: int,
    block_shingles: int,
) -> DataFrame:
    """Links between the components that still share a bucket.

    The buckets in which one component is the largest are pooled, so that its members travel once
    and not once per band. They needn't be compared with each other.
    """
    labelled = _replace_with_roots(
        members.withColumn("component", F.col("node")), roots, "component"
    )
    labelled = materialize(labelled.drop("leader"), "labelled-members")
    hosts = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.min(F.struct(-F.col("count"), "component")).alias("host"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select("bucket", "n", F.col("host.component").alias("host"))
    )
    pooled = (
        labelled.join(materialize(hosts, "hosts"), "bucket")
        .withColumn("company", F.sum("n").over(Window.partitionBy("node")))
        .drop("bucket", "n")
        .distinct()
    )
    rows = pooled.join(sets, "node").withColumns(
        {
            "settled": F.col("component") == F.col("host"),
            "weight": F.greatest(F.size("shingles"), F.lit(_MIN_WEIGHT)),
        }
    )
    return _find_pool_edges(materialize(rows, "pools"), percent, block_shingles)


def _find_pool_edges(pools: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """The links within each pool. Large pools first take three exact tests of linear cost.

    A template or passage that many documents share puts them all in one pool. Those that link to
    its centre belong together. A set with too many shingles of its own links with nothing, and two
    sets that each have about half as many can't link with each other. Tiles settle the rest.
    """
    compare = partial(_find_tile_edges, percent=percent)
    loose = (
        pools.filter(~F.col("settled"))
        .groupBy("host")
        .agg(F.sum("weight").alias("weight"))
    )
    large = materialize(loose.filter(F.col("weight") > block_shingles), "large-pools")
    if large.isEmpty():
        return compare_in_tiles(pools, ["host"], block_shingles, compare, _EDGE_SCHEMA)
    pools = pools.withColumn("set_id", F.xxhash64("shingles"))
    crowded = pools.join(large, "host", "left_semi")
    spokes, owned = materialize_concurrently(
        spokes=_find_components_linked_to_centre(crowded, percent),
        owned=_count_unique_shingles(crowded),
    )
    own = F.zeroifnull("own")
    allowance = (100 - percent) * F.size("shingles").cast("long")
    flags = {
        "settled": F.col("settled"),
        "central": F.col("centre").isNotNull(),
        "aloof": (100 + percent) * own > allowance,
    }
    rows = (
        pools.join(owned, ["host", "set_id"], "left")
        .filter(100 * own <= allowance)
        .join(spokes, ["host", "component"], "left")
        .withColumns(flags)
        .select("host", "node", "component", "shingles", "weight", *flags)
    )
    rows = materialize(rows, "pools")
    tiled = compare_in_tiles(
        rows, ["host"], block_shingles, compare, _EDGE_SCHEMA, list(flags)
    )
    ends = {
        "low": F.least("component", "centre"),
        "high": F.greatest("component", "centre"),
    }
    return tiled.union(_to_edges(spokes.withColumns(ends), *ends))


def _find_components_linked_to_centre(pools: DataFrame, percent: int) -> DataFrame:
    """Each ``component`` that links to its pool's ``centre``, the set in the fullest buckets."""
    best = F.max(F.struct("company", "component", "shingles")).alias("best")
    centres = (
        pools.groupBy("host")
        .agg(best)
        .select("host", "best.component", "best.shingles")
    )
    centres = materialize(centres.toDF("host", "centre", "centre_shingles"), "centres")
    linked = pools.join(centres, "host").filter(
        _is_similar_to("centre_shingles", percent)
    )
    return linked.select("host", "component", "centre").distinct()


def _count_unique_shingles(pools: DataFrame) -> DataFrame:
    """How many shingles of each set no other set of its pool has."""
    return (
        pools.select("host", "set_id", F.explode("shingles").alias("shingle"))
        .groupBy("host", "shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(F.col("holders") == 1)
        .groupBy("host", "set_id")
        .agg(F.count("*").alias("own"))
    )


def _find_tile_edges(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, percent: int
) -> pa.Table:
    shingles = tile["shingles"]
    components = tile["component"].to_numpy()
    sides = [from_lists(shingles.take(side)) for side in (left, right)]
    total = np.add.outer(*(np.diff(offsets) for _, offsets in sides))
    first, second = np.nonzero(
        _meets_jaccard_threshold(_compute_intersection_sizes(*sides), total, percent)
    )
    lowest = find_component_min_ids(components, left[first], right[second])
    moved = lowest != components
    high, once = np.unique(components[moved], return_index=True)
    return pa.table({"low": lowest[moved][once], "high": high})


def _compute_intersection_sizes(*sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The intersection sizes of two lists of sets, as products of their incidence matrices."""
    common = np.intersect1d(*(elements for elements, _ in sides))
    cells = []
    for elements, offsets in sides:
        held = np.isin(elements, common)
        cells.append(
            (
                offsets_to_row_indices(offsets)[held],
                np.searchsorted(common, elements[held]),
            )
        )
    overlaps = np.zeros([len(offsets) - 1 for _, offsets in sides], np.int64)
    for start in range(0, len(common), _CHUNK_SIZE):
        slabs = [
            np.zeros((n, min(_CHUNK_SIZE, len(common) - start)), np.float32)
            for n in overlaps.shape
        ]
        for slab, (rows, columns) in zip(slabs, cells):
            inside = (columns >= start) & (columns < start + _CHUNK_SIZE)
            slab[rows[inside], columns[inside] - start] = 1
        overlaps += (slabs[0] @ slabs[1].T).astype(np.int64)
    return overlaps


def _is_similar_to(other: str, percent: int) -> Column:
    """Whether a row's ``shingles`` and those in another of its columns reach the threshold."""
    common = F.size(F.array_intersect("shingles", other)).cast("long")
    return _meets_jaccard_threshold(
        common, F.size("shingles").cast("long") + F.size(other), percent
    )


def _meets_jaccard_threshold(common, total, percent: int):
    """The Jaccard test in integers, on columns or arrays. ``total`` is the sum of both sizes."""
    return (100 + percent) * common >= percent * total


def _to_edges(pairs: DataFrame, low: str, high: str) -> DataFrame:
    return pairs.filter(F.col(low) < F.col(high)).select(low, high).toDF("low", "high")


def _replace_with_roots(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each id in a column by its root, if it has one."""
    joined = rows.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(rows.columns)
