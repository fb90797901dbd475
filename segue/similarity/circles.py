"""Cluster items that tend to share features, so that they can be co-located in one task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.lookups import look_up
from segue.functions.parcels import apply_in_blocks, hash_block_id
from segue.functions.runs import runs
from segue.sources.scratch import materialize

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cluster_items(
    entries: DataFrame, num_rows: int, hot_items: DataFrame, max_products: float
) -> DataFrame:
    """Assign a cluster id, ``circle``, to each item in ``entries`` except the few ``hot_items``.

    Runs one round of label propagation: each feature is labelled with its minimum item hash, and
    each item takes the most frequent label among its features. A label whose items generate more
    than ``max_products`` products is split into several clusters. Unconnected items end up in
    arbitrary clusters. ``num_rows`` is the row count of ``entries``.
    """
    item = F.col("item").cast("long")
    hot_items = F.broadcast(hot_items.select("item", "count"))
    entries = entries.select(item, "feature").join(hot_items, "item", "left")
    label = F.min(F.when(F.isnull("count"), F.hash("item"))).cast("long").alias("label")
    feature_labels = materialize(
        entries.groupBy("feature").agg(label, F.count("*").alias("size")), "labels"
    )
    votes = look_up(
        entries.filter(F.isnull("count")).drop("count"),
        num_rows,
        feature_labels,
        ["feature"],
    )
    votes = votes.select(hash_block_id(num_rows, "item"), "item", "label", "size")
    item_labels = apply_in_blocks(
        _most_frequent_labels, "item long, label long, load long", votes, by_id=True
    )
    item_labels = materialize(item_labels, "item-labels")
    salt_counts = item_labels.groupBy("label").agg(
        F.ceil(F.sum("load") / max_products).alias("parts")
    )
    item_labels = item_labels.join(
        F.broadcast(salt_counts.filter(F.col("parts") > 1)), "label", "left"
    )
    salt = F.pmod(F.xxhash64("item"), "parts")
    return item_labels.select("item", F.xxhash64("label", salt).alias("circle"))


def _most_frequent_labels(votes: pa.Table) -> pa.Table:
    vote_counts = votes.group_by(["item", "label"], use_threads=False)
    vote_counts = vote_counts.aggregate([([], "count_all"), ("size", "sum")])
    items, labels, counts, loads = (
        vote_counts[name].to_numpy()
        for name in ("item", "label", "count_all", "size_sum")
    )
    order = np.lexsort((labels, -counts, items))
    starts = runs(items[order])[0]
    top_idx = order[starts]
    item_loads = np.add.reduceat(loads[order], starts)
    return pa.table(
        {"item": items[top_idx], "label": labels[top_idx], "load": item_loads}
    )
