"""Group rows into blocks for Arrow processing, using a fraction of the bytes of a row shuffle.

Spark shuffles and groups *payloads*: a task's rows for one block, serialized as compressed Parquet.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segue.functions.runs import runs, stable_argsort
from segue.session import estimate_task_count

# These bound per-task memory. They affect performance only, not results.
ROWS_PER_BLOCK = 500_000
BYTES_PER_CHUNK = 48 << 20
_BLOCKS_PER_TASK = 4
_NUMERIC_TYPES = (pa.int64(), pa.float64())
_TIMESTAMP_TYPE = pa.timestamp("us")
# Whole-second timestamps take half the bytes as epoch seconds. This prefix marks such columns.
_SECONDS_PREFIX = "seconds of "

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hash_block_id(rows: float, *keys: Column | str, at_least: int = 1) -> Column:
    """Hash ``keys`` to a ``block`` id, sizing the block count for about ``rows`` narrow rows."""
    num_blocks = max(math.ceil(rows / ROWS_PER_BLOCK), at_least)
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).alias("block")


def apply_in_blocks(
    func: Callable[..., pa.Table | Iterator[pa.RecordBatch]],
    schema: str,
    *dfs: DataFrame,
    by_id: bool = False,
) -> DataFrame:
    """Cogroup ``dfs`` by block and call ``func`` once per block. Row order is not guaranteed.

    The first column of each input is its ``block``. A block must fit in memory, so callers must
    exclude hot keys. For ``by_id``, see ``packed``.
    """
    empty_tables = [to_arrow_schema(df.schema).remove(0).empty_table() for df in dfs]

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = pa.Table.from_batches(list(batches))
        side_ids = payloads["side"].to_numpy()
        tables = [
            (
                deserialize_rows(payloads.filter(side_ids == side_id))
                if side_id in side_ids
                else empty_table
            )
            for side_id, empty_table in enumerate(empty_tables)
        ]
        result = func(*tables)
        yield from result.to_batches() if isinstance(result, pa.Table) else result

    packed_dfs = [
        packed(df, by_id).withColumn("side", F.lit(side_id))
        for side_id, df in enumerate(dfs)
    ]
    payloads = reduce(DataFrame.union, packed_dfs)
    blocks = payloads.repartition(
        estimate_task_count(payloads, _BLOCKS_PER_TASK), "block"
    ).groupBy("block")
    return blocks.applyInArrow(process_block, schema)


def packed(rows: DataFrame, by_id: bool = False) -> DataFrame:
    """Serialize a DataFrame whose first column is the block id into (``block``, ``rows``) payloads.

    If row order doesn't matter, ``by_id`` sorts by the second column for better compression.
    """
    return map_in_chunks(
        rows, lambda chunk: [_serialize_chunk(chunk, by_id)], "block long, rows binary"
    )


def map_in_chunks(
    rows: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of bounded size."""
    size = BYTES_PER_CHUNK

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, size):
            yield from func(chunk)

    return rows.mapInArrow(process_partition, schema)


def deserialize_rows(payloads: pa.Table) -> pa.Table:
    """Deserialize one or more Parquet payloads into a single Arrow table."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in payloads["rows"]
    )
    tables = [_decode_timestamps(file.read(use_threads=False)) for file in files]
    return pa.concat_tables(tables).combine_chunks()


def _encode_timestamps(rows: pa.Table) -> pa.Table:
    for index, field in enumerate(rows.schema):
        if field.type == _TIMESTAMP_TYPE:
            with suppress(pa.ArrowInvalid):
                seconds = rows[index].cast(pa.timestamp("s")).cast(pa.int64())
                rows = rows.set_column(index, _SECONDS_PREFIX + field.name, seconds)
    return rows


def _decode_timestamps(rows: pa.Table) -> pa.Table:
    for index, name in enumerate(rows.column_names):
        if name.startswith(_SECONDS_PREFIX):
            timestamps = rows[index].cast(pa.timestamp("s")).cast(_TIMESTAMP_TYPE)
            rows = rows.set_column(
                index, name.removeprefix(_SECONDS_PREFIX), timestamps
            )
    return rows


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_chunk(chunk: pa.Table, by_id: bool) -> pa.RecordBatch:
    if by_id:
        chunk = chunk.sort_by(chunk.column_names[1])
    chunk = chunk.take(stable_argsort(chunk[0].to_numpy()))
    block_ids = chunk[0].to_numpy()
    rows = _encode_timestamps(chunk.remove_column(0))
    payloads = []
    int64_fields = [
        f
        for f in rows.schema
        if pa.types.is_int64(f.type) or pa.types.is_timestamp(f.type)
    ]
    encodings = {field.name: "BYTE_STREAM_SPLIT" for field in int64_fields}
    if by_id:
        list_columns = [
            f.name
            for f in rows.schema
            if getattr(f.type, "value_type", None) in _NUMERIC_TYPES
        ]
        encodings |= {
            f"{name}.list.element": "BYTE_STREAM_SPLIT" for name in list_columns
        }
    starts, sizes = runs(block_ids)
    for start, size in zip(starts, sizes, strict=True):
        sink = pa.BufferOutputStream()
        pq.write_table(
            rows.slice(start, size),
            sink,
            compression="zstd",
            use_dictionary=[
                field.name for field in rows.schema if pa.types.is_string(field.type)
            ],
            column_encoding=encodings,
            write_statistics=False,
            store_schema=False,
        )
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"block": block_ids[starts], "rows": pa.array(payloads, pa.binary())}
    )
