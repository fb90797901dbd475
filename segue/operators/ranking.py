"""Top-n and row numbering that never shuffle a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.session import spread
from segue.sources.scratch import materialize
from segue.sources.tables import literal_table

# Up to this rank (the default of spark.sql.optimizer.windowGroupLimitThreshold) Spark applies
# the per-group limit within each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
# For larger limits, each group is salted into this many buckets, which are limited first.
_NUM_SALTS = 1024
# Longer position ranges are split into chunks of this size and distributed across tasks.
_STRETCH = 10_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. ``order`` must break all ties."""

    def limit_per_group(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn(rank, row_number).filter(F.col(rank) <= n)

    if n >= _WINDOW_GROUP_LIMIT_THRESHOLD:
        # Exclude doubles to keep the salt deterministic: a recomputed sum may differ in its last bit.
        hash_cols = [name for name, dtype in df.dtypes if dtype != "double"]
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*hash_cols), F.lit(_NUM_SALTS))
        )
        df = limit_per_group(salted, [*keys, "_salt"]).drop("_salt", rank)
    return limit_per_group(df, keys).withColumn(rank, F.col(rank).cast("long"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers in ``order``, globally or per group of ``within`` columns.

    Rows are range-partitioned, which splits a large group into slices of similar size. Each
    slice is numbered locally, then offset by the row count of the preceding slices. Range
    partitioning scans ``df`` twice, so pass a materialized DataFrame.
    """
    # Range bounds are sampled and may change on recomputation, so materialize before using them.
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*within, *order).withColumns(id_cols), "ranges")
    keys = ["_range", *within]
    slice_stats = sorted_df.groupBy(keys).agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    # A group, or the whole table, has at most one slice per partition.
    if within:
        running_total = F.sum("size").over(
            Window.partitionBy(*within).orderBy("_range")
        )
        offsets = slice_stats.select(
            *keys, (running_total - F.col("size") - F.col("first")).alias("_shift")
        )
    else:
        offsets = F.broadcast(_compute_partition_offsets(slice_stats))
    row_number = F.col("_serial") + F.col("_shift") + start
    return sorted_df.join(offsets, keys).select(*df.columns, row_number.alias(name))


def with_positions(
    rows: DataFrame, last_position: Column, max_position: int
) -> DataFrame:
    """Explode each row by ``position``, from 1 to ``last_position`` (at most ``max_position``)."""
    chunks = rows.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), last_position, F.lit(_STRETCH)))
    )
    if max_position > _STRETCH:
        chunks = spread(chunks, *chunks.columns)
    positions = F.sequence(
        "_start", F.least(F.col("_start") + _STRETCH - 1, last_position)
    )
    return chunks.withColumn("position", F.explode(positions)).drop("_start")


def _compute_partition_offsets(slice_stats: DataFrame) -> DataFrame:
    offsets, preceding_rows = [], 0
    for partition_id, size, first_id in sorted(slice_stats.collect()):
        offsets.append({"_range": partition_id, "_shift": preceding_rows - first_id})
        preceding_rows += size
    return literal_table(slice_stats.sparkSession, offsets, "_range int, _shift long")
