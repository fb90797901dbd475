"""Dot products over low-frequency features, with task-local aggregation and pruning.

Items are partitioned into blocks, co-locating those that share features where possible. Each
feature's entries are compressed and replicated to every block that holds one of its items, so a
block can compute all products for its own items and emit only the relevant pairs as rows. Hot
items, which have very many entries, are salted across blocks. Their partial sums are merged in a
second stage and pruned in the same way.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lookups import find_hot_keys, look_up
from segue.functions.numeric import SIMILARITY_DECIMALS
from segue.functions.parcels import (
    apply_in_blocks,
    hash_block_id,
    packed,
    deserialize_rows,
)
from segue.functions.runs import (
    quantize,
    positions_in_runs,
    ranges,
    top_k_lower_bounds,
    runs,
    stable_argsort,
    iter_key_aligned_chunks,
)
from segue.session import estimate_task_count
from segue.similarity.circles import cluster_items
from segue.sources.scratch import materialize

# Limits on per-task memory use. They affect performance only, not results.
PRODUCTS_PER_BLOCK = 1 << 20
CELLS_PER_SLICE = 10_000
CELLS_PER_CHUNK = 500_000
_BLOCKS_PER_TASK = 16
# Up to this many blocks, clustering shuffles more data than it saves.
MIN_BLOCKS = 16
_CIRCLES_PER_BLOCK = 8
# The reach column is only an upper bound, so it can be quantized (rounding up) for the shuffle.
_REACH_QUANTIZATION_LEVELS = 255
_PACKED_BLOCK_SCHEMA = (
    "block long, marks binary, planes array<binary>, size long, is_whole boolean"
)
_COMPLETE_PAIRS_SCHEMA = (
    "item long, other long, item_sq double, other_sq double, dot double, shared long, "
    "headroom double"
)
_PAIRS_SCHEMA = f"{_COMPLETE_PAIRS_SCHEMA}, is_partial boolean"
_ADDITIVE_COLUMNS = ("dot", "shared")
# Entry bit flags: first entry of a feature, item is salted, this block computes its products.
_OPENS, _PARTIAL, _OWN = 1, 2, 4

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LowFrequencyFeatures:
    """Features with few enough items to compute all pairwise products.

    Attributes:
        cells: Sparse vector entries: an integer ``item``, a ``feature`` and a positive ``value``.
        lengths: Each ``item`` with its ``sq_norm`` and ``reach`` (its norm over high-frequency
            features).
        products: Sum of the squared item counts of the features.
    """

    cells: DataFrame
    lengths: DataFrame
    products: int

    def leading_pairs(
        self, k: int, required_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Return materialized, directed pairs with their ``dot`` over these features.

        Among pairs that share a low-frequency feature, the result includes all ``required_pairs``
        and every pair whose ``other`` could be in the top ``k`` of its ``item``. ``headroom`` is
        an upper bound on what high-frequency features can add to the cosine.
        """
        return self._pairs(k, required_pairs)

    def all_dots(self) -> DataFrame:
        """Return the materialized ``dot`` and ``shared`` of all pairs with ``item < other``."""
        return self._pairs(None, None, "item_sq", "other_sq", "headroom")

    def _homes(
        self, cells: DataFrame, rows: int, hits: DataFrame, num_blocks: int
    ) -> DataFrame:
        """Return ``lengths`` with ``reach`` quantized and each item's assigned block, ``home``."""
        reach = F.ceil(F.col("reach") * _REACH_QUANTIZATION_LEVELS).alias("reach")
        item = F.col("item").cast("long")
        sq_norm = F.col("sq_norm").cast("double")
        norms = self.lengths.select(item, sq_norm, reach)
        if num_blocks <= MIN_BLOCKS:
            return norms.withColumn(
                "home", F.pmod(F.xxhash64("item"), F.lit(num_blocks))
            )
        clusters = cluster_items(
            cells, rows, hits, PRODUCTS_PER_BLOCK / _CIRCLES_PER_BLOCK
        )
        block_id = F.pmod(F.coalesce("circle", F.xxhash64("item")), F.lit(num_blocks))
        item_blocks = norms.join(clusters, "item", "left").withColumn("home", block_id)
        return materialize(item_blocks.drop("circle"), "homes")

    def _pairs(
        self, k: int | None, required_pairs: DataFrame | None, *drop_cols: str
    ) -> DataFrame:
        num_blocks = max(math.ceil(self.products / PRODUCTS_PER_BLOCK), 1)
        item = F.col("item").cast("long")
        entries = self.cells.dropna().select(
            item, "feature", F.col("value").cast("double")
        )
        num_entries = entries.count()
        hot_items = find_hot_keys(entries, ["item"], CELLS_PER_SLICE)
        item_blocks = self._homes(entries, num_entries, hot_items, num_blocks)
        packed_blocks = _parcels(
            look_up(entries, num_entries, item_blocks, ["item"]),
            num_entries,
            hot_items,
            num_blocks,
        )
        if required_pairs is None:
            required = entries.sparkSession.range(0).selectExpr(
                "id AS item", "id AS other"
            )
            required_by_block = required.withColumn("home", item)
        else:
            required = required_pairs.select(item, F.col("other").cast("long"))
            required_by_block = required.join(
                F.broadcast(hot_items), "item", "left_anti"
            )
            required_by_block = look_up(
                required_by_block,
                num_entries,
                item_blocks.select("item", "home"),
                ["item"],
            )
        required_by_block = required_by_block.select("home", *required.columns).dropna()
        num_tasks = max(
            min(estimate_task_count(self.cells), 2 * num_blocks),
            num_blocks // _BLOCKS_PER_TASK,
        )
        sides = (packed_blocks, packed(required_by_block, by_id=True))
        left, right = (
            side.repartition(num_tasks, "block").groupBy("block") for side in sides
        )
        pairs = left.cogroup(right).applyInArrow(
            lambda a, b: _multiply_block(a, b, k), _PAIRS_SCHEMA
        )
        pairs = pairs.drop(*drop_cols)
        key_cols = ["item", "other"]
        id_type = self.cells.schema["item"].dataType
        pairs = materialize(
            pairs.withColumns({n: F.col(n).cast(id_type) for n in key_cols}), "pairs"
        )
        complete = pairs.filter(~F.col("is_partial")).drop("is_partial")
        partials = pairs.filter("is_partial").drop("is_partial")
        num_partials = partials.count()
        if not num_partials:
            return complete
        if k is None:
            aggregates = [
                (F.sum if name in _ADDITIVE_COLUMNS else F.max)(name).alias(name)
                for name in complete.columns[2:]
            ]
            return complete.union(
                materialize(partials.groupBy(key_cols).agg(*aggregates), "summed-pairs")
            )
        required = (
            required.join(F.broadcast(hot_items), "item", "left_semi")
            .select(key_cols)
            .distinct()
        )
        partials = partials.withColumns(
            {name: F.col(name).cast("long") for name in key_cols}
        )
        block_id = hash_block_id(num_partials, *key_cols)
        merged = apply_in_blocks(
            lambda a, b: _merge_partial_sums(a, b, k),
            _COMPLETE_PAIRS_SCHEMA,
            partials.select(block_id, "*"),
            required.select(block_id, *key_cols),
        )
        merged = merged.withColumns(
            {name: F.col(name).cast(id_type) for name in key_cols}
        )
        return complete.union(materialize(merged, "summed-pairs"))


def _parcels(
    cells: DataFrame, rows: int, hits: DataFrame, num_blocks: int
) -> DataFrame:
    """Pack the features for each item's ``home`` block, salting hot items (``hits``)."""
    chunk_size = CELLS_PER_CHUNK
    sort_keys = [("feature", "ascending"), ("item", "ascending")]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in cells.dtypes)
    cells = cells.dropna(subset="home").select(hash_block_id(rows, "feature"), "*")
    salt = F.pmod(F.xxhash64("feature"), F.ceil(F.col("count") / CELLS_PER_SLICE))
    block_id = ((F.col("home") + F.zeroifnull(salt)) % num_blocks).alias("block")
    is_partial = salt.isNotNull().alias("is_partial")
    # There is no shuffle after the sort, so each feature's entries stay contiguous.
    return (
        apply_in_blocks(
            lambda table: table.sort_by(sort_keys), schema, cells, by_id=True
        )
        .join(F.broadcast(hits), "item", "left")
        .select("feature", "item", "value", "sq_norm", "reach", block_id, is_partial)
        .mapInArrow(
            lambda batches: map(
                _pack_blocks, iter_key_aligned_chunks(batches, chunk_size)
            ),
            _PACKED_BLOCK_SCHEMA,
        )
    )


def _pack_blocks(cells: pa.Table) -> pa.RecordBatch:
    """Serialize one record per block, with all entries of the features where it has an item.

    Item ids are delta-encoded, and the numbers are split into byte planes that are compressed
    separately. Most planes are all zeros and are left empty, especially for integer values.
    """
    features, items, values, sq_norms, reach, block_ids, is_partial = (
        c.to_numpy() for c in cells.columns
    )
    starts, sizes = runs(features)
    deltas = np.diff(items, prepend=0)
    deltas[starts] = items[starts]
    numbers = np.column_stack([values, sq_norms])
    is_integral = bool(
        np.all((np.abs(numbers) < 2.0**63) & (numbers == np.floor(numbers)))
    )
    numbers = numbers.astype(np.int64) if is_integral else numbers.view(np.int64)
    words = np.column_stack([deltas, numbers, reach])
    planes = [plane.copy() if plane.any() else None for plane in words.view(np.uint8).T]
    flags = is_partial.astype(np.uint8) * _PARTIAL
    flags[starts] |= _OPENS
    feature_idx = np.repeat(np.arange(len(starts)), sizes)
    order = stable_argsort(block_ids)
    codec = pa.Codec("zstd")
    records = []
    for owned_idx in np.split(order, runs(block_ids[order])[0][1:]):
        block_features = feature_idx[owned_idx[runs(feature_idx[owned_idx])[0]]]
        indices = ranges(starts[block_features], sizes[block_features])
        block_flags = flags[indices]
        block_flags[np.searchsorted(indices, owned_idx)] |= _OWN
        compressed = [
            b"" if p is None else codec.compress(p[indices], asbytes=True)
            for p in planes
        ]
        records.append(
            {
                "block": int(block_ids[owned_idx[0]]),
                "marks": codec.compress(block_flags, asbytes=True),
                "planes": compressed,
                "size": len(indices),
                "is_whole": is_integral,
            }
        )
    return pa.RecordBatch.from_pylist(records)


def _unpack_blocks(packed_blocks: pa.Table) -> tuple[np.ndarray, ...]:
    """Deserialize packed blocks into arrays of flags, items, values, squared norms and reach."""
    num_entries = pc.sum(packed_blocks["size"]).as_py()
    codec = pa.Codec("zstd")
    end = 0
    planes = np.zeros((1 + 4 * 8, num_entries), np.uint8)
    for record in packed_blocks.select(["marks", "planes", "size"]).to_pylist():
        start, end = end, end + record["size"]
        for plane, compressed in zip(
            planes, [record["marks"], *record["planes"]], strict=True
        ):
            if compressed:
                plane[start:end] = np.frombuffer(
                    codec.decompress(compressed, end - start), np.uint8
                )
    words = np.zeros((4, num_entries, 8), np.uint8)
    for i in np.flatnonzero(planes[1:].max(axis=1)):
        words[i // 8, :, i % 8] = planes[1 + i]
    flags, (deltas, values, sq_norms, reach) = (
        planes[0].copy(),
        words.view(np.int64)[:, :, 0],
    )
    starts = np.flatnonzero(flags & _OPENS)
    prefix_sums = np.cumsum(deltas)
    items = prefix_sums - np.repeat(
        prefix_sums[starts] - deltas[starts], np.diff(starts, append=num_entries)
    )
    is_integral = np.repeat(
        packed_blocks["is_whole"].to_numpy(), packed_blocks["size"].to_numpy()
    )
    numbers = (
        np.where(is_integral, arr, arr.view(np.float64)) for arr in (values, sq_norms)
    )
    return flags, items, *numbers, reach / _REACH_QUANTIZATION_LEVELS


def _multiply_block(
    packed_blocks: pa.Table, required: pa.Table, k: int | None
) -> pa.Table:
    """Compute a block's top-k candidate pairs, required pairs and partial sums.

    If ``k`` is None, return all pairs with ``item < other`` instead.
    """
    if not len(packed_blocks):
        return pa.table({})
    flags, items, values, sq_norms, reach = _unpack_blocks(packed_blocks)
    encoded = pa.array(items).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    num_items = len(encoded.dictionary)
    starts = np.flatnonzero(flags & _OPENS)
    owned_idx = np.flatnonzero(flags & _OWN)
    feature_idx = np.searchsorted(starts, owned_idx, side="right") - 1
    sizes = np.diff(starts, append=len(flags))[feature_idx]
    left, right = np.repeat(owned_idx, sizes - 1), ranges(
        starts[feature_idx], sizes - 1
    )
    right += right >= left
    pair_keys = codes[left] * num_items + codes[right]
    order = stable_argsort(pair_keys)
    pair_starts, shared_counts = runs(pair_keys[order])
    dots = np.add.reduceat((values[left] * values[right])[order], pair_starts)
    pair_keys, left, right = (
        arr[order[pair_starts]] for arr in (pair_keys, left, right)
    )
    pairs = {
        "item": items[left],
        "other": items[right],
        "item_sq": sq_norms[left],
        "other_sq": sq_norms[right],
        "dot": dots,
        "shared": shared_counts,
        "headroom": reach[left] * reach[right],
        "is_partial": flags[left] & _PARTIAL > 0,
    }
    if k is None:
        selected = np.flatnonzero(pairs["item"] < pairs["other"])
        return (
            pa.table(pairs)
            .take(selected)
            .sort_by([("item", "ascending"), ("other", "ascending")])
        )
    selected = pairs["is_partial"].copy()
    if k:
        selected[_top_pair_indices(pairs, k)] = True
    if len(required):
        required = deserialize_rows(required)
        required_codes = {
            name: pc.index_in(required[name], encoded.dictionary)
            for name in ("item", "other")
        }
        item, other = (
            c.to_numpy().astype(np.int64)
            for c in pa.table(required_codes).drop_null().columns
        )
        indices = np.searchsorted(pair_keys, item * num_items + other)
        selected[
            indices[np.append(pair_keys, -1)[indices] == item * num_items + other]
        ] = True
    return (
        pa.table(pairs)
        .filter(selected)
        .sort_by([("item", "ascending"), ("other", "ascending")])
    )


def _merge_partial_sums(partials: pa.Table, required: pa.Table, k: int) -> pa.Table:
    """Merge a block's partial sums per pair, keeping top-k candidates and required pairs."""
    key_cols = ["item", "other"]
    partials = partials.sort_by([(name, "ascending") for name in key_cols])
    columns = {name: partials[name].to_numpy() for name in partials.column_names}
    pair_starts = np.union1d(*(runs(columns[name])[0] for name in key_cols))
    pairs = {
        name: (
            np.add.reduceat(values, pair_starts)
            if name in _ADDITIVE_COLUMNS
            else values[pair_starts]
        )
        for name, values in columns.items()
    }
    pair_index = pa.table(
        {name: pairs[name] for name in key_cols}
        | {"place": np.arange(len(pair_starts))}
    )
    selected = np.zeros(len(pair_starts), bool)
    selected[
        pair_index.join(required, key_cols, join_type="left semi", use_threads=False)[
            "place"
        ]
    ] = True
    if k and len(pair_starts):
        selected[_top_pair_indices(pairs, k)] = True
    return pa.table(pairs).filter(selected)


def _top_pair_indices(pairs: dict[str, np.ndarray], k: int) -> np.ndarray:
    """Return the indices of each item's top ``k`` pairs.

    Also includes pairs that could enter the top ``k`` once high-frequency features are added.
    """
    items = pairs["item"]
    cosines = pairs["dot"] / np.sqrt(pairs["item_sq"] * pairs["other_sq"])
    lower_bounds = (
        top_k_lower_bounds(items, cosines, k) - 2 * 10.0**-SIMILARITY_DECIMALS
    )
    indices = np.flatnonzero(cosines + pairs["headroom"] >= lower_bounds)
    sort_keys = quantize(cosines[indices], SIMILARITY_DECIMALS)
    indices = indices[np.lexsort((pairs["other"][indices], -sort_keys, items[indices]))]
    return indices[
        (positions_in_runs(items[indices]) < k) | (pairs["headroom"][indices] > 0)
    ]
