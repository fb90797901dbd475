"""Lookup joins on integer keys that shuffle compressed batches instead of individual rows."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.parcels import apply_in_blocks, hash_block_id
from segue.sources.scratch import materialize

# These affect performance only. Keys estimated to have more rows than this skip the block join.
ROWS_PER_KEY = 50_000
# Up to this many rows are joined in the JVM, which avoids starting Python workers.
FEW_ROWS = 200_000
# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 25

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_hot_keys(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Materialize the keys whose row ``count``, estimated from a sample, exceeds ``limit``."""
    fraction = min(_SAMPLE_ROWS_PER_HOT_KEY / limit, 1.0)
    sampled = rows.select(keys).sample(fraction, seed=0)
    counts = sampled.groupBy(keys).agg((F.count("*") / fraction).alias("count"))
    return materialize(counts.filter(F.col("count") > limit), "frequent")


def look_up(
    rows: DataFrame, estimated_rows: int, table: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join materialized ``rows`` to a lookup ``table`` that is unique on ``keys``.

    To avoid skew, rows with hot keys are not shuffled; their few matches are broadcast instead.
    """
    key_types = {
        dtype for side in (rows, table) for _, dtype in side.select(keys).dtypes
    }
    if estimated_rows <= FEW_ROWS or key_types != {"bigint"}:
        return rows.join(table, keys, "left")
    rows, table = (
        side.select(*keys, *side.drop(*keys).columns) for side in (rows, table)
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in rows.dtypes + table.dtypes[len(keys) :]
    )

    def join_in_blocks(df: DataFrame) -> DataFrame:
        sides = (
            side.select(hash_block_id(estimated_rows, *keys), "*")
            for side in (df, table)
        )
        return apply_in_blocks(
            lambda a, b: _join_arrow_tables(a, b, keys), schema, *sides, by_id=True
        )

    hot_keys = find_hot_keys(rows, keys, ROWS_PER_KEY)
    if hot_keys.isEmpty():
        return join_in_blocks(rows)
    hot_keys = F.broadcast(
        hot_keys.select([F.col(key).alias(f"busy_{key}") for key in keys])
    )
    is_hot = [F.col(key).eqNullSafe(F.col(f"busy_{key}")) for key in keys]
    hot_rows, hot_matches = (
        side.join(hot_keys, is_hot, "left_semi") for side in (rows, table)
    )
    block_joined = join_in_blocks(rows.join(hot_keys, is_hot, "left_anti"))
    return block_joined.unionByName(
        hot_rows.join(F.broadcast(hot_matches), keys, "left")
    )


def concat_columns(left: pa.Table, right: pa.Table) -> pa.Table:
    """Concatenate the columns of two tables with the same number of rows."""
    return pa.table(
        left.columns + right.columns, names=left.column_names + right.column_names
    )


def _join_arrow_tables(rows: pa.Table, table: pa.Table, keys: list[str]) -> pa.Table:
    left, right = (
        side.select(keys).append_column(name, pa.array(np.arange(len(side))))
        for side, name in ((rows, "_row"), (table, "_match"))
    )
    indices = left.join(right, keys, join_type="left outer", use_threads=False)
    indices = indices.sort_by([(name, "ascending") for name in (*keys, "_row")])
    return concat_columns(
        rows.take(indices["_row"]), table.drop_columns(keys).take(indices["_match"])
    )
