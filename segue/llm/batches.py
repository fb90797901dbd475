"""Helpers that add columns to documents using vectorised Python over bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from segue.llm.arrays import sizes_to_offsets, run_start_mask

# Text bytes or list elements per chunk. Intermediate arrays are about 30 times larger.
CHUNK_SIZE = 1 << 20
# Bytes per Arrow batch sent to Python. Both the JVM and Python hold it off-heap, sometimes twice.
ARROW_BATCH_BYTES = 8 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def append_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[Any]],
    added_schema: str,
    source_cols: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
    keep_sources: bool = True,
) -> DataFrame:
    """Append the columns in ``added_schema`` by applying ``compute`` to ``source_cols``.

    Rows map one-to-one, with no shuffle. An input column with the same name as an added column is
    replaced in place; all others pass through. Chunks are sized by the first source column, and a
    value larger than a chunk is never split. Spark can't prune columns returned from Python, so
    disable ``keep_sources`` when the source columns are no longer needed.
    """
    _limit_arrow_batch_size(df.sparkSession)
    added_fields = StructType.fromDDL(added_schema).fields
    input_names = [name.lower() for name in df.columns]
    source_indices = [input_names.index(source) for source in source_cols]
    added_indices = {
        field.name: len(input_names) + i for i, field in enumerate(added_fields)
    }
    column_order = dict.fromkeys(
        [
            *map(added_indices.get, input_names, range(len(input_names))),
            *added_indices.values(),
        ]
    )
    output_indices = [
        i for i in column_order if keep_sources or i not in source_indices
    ]
    output_fields = [[*df.schema, *added_fields][i] for i in output_indices]
    arrow_types = [to_arrow_type(field.dataType) for field in added_fields]
    # Use positional aliases so that no column name is ambiguous or needs quoting.
    aliases = [f"c{i}" for i in range(len(output_fields))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                chunk_boundaries(batch.column(source_indices[0]), chunk_size)
            ):
                chunk = batch.slice(start, end - start)
                computed = compute(*chunk.select(source_indices).columns)
                columns = [*chunk.columns, *map(_to_arrow_array, computed, arrow_types)]
                yield pa.record_batch(
                    [columns[i] for i in output_indices], names=aliases
                )
        # Python workers are reused, and would otherwise hold this memory while other stages run.
        pa.default_memory_pool().release_unused()

    schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(aliases, output_fields)
        ]
    )
    aliased_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return aliased_df.mapInArrow(process_batches, schema).toDF(
        *(field.name for field in output_fields)
    )


def append_text_columns(
    documents: DataFrame,
    compute: Callable[[pa.Array], Sequence[Any]],
    added_schema: str,
    chunk_size: int = CHUNK_SIZE,
    keep_text: bool = True,
) -> DataFrame:
    """Run ``append_computed_columns`` on ``text`` after replacing invalid UTF-8 with U+FFFD."""
    sanitized_df = documents.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    return append_computed_columns(
        sanitized_df, compute, added_schema, ["text"], chunk_size, keep_text
    )


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters or rewrites ``text``, returning exactly the input columns.

    Other columns get temporary positional aliases so that the transform can't overwrite them.
    """
    aliases = [
        name if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(documents.columns)
    ]
    return transform(documents.toDF(*aliases)).select(aliases).toDF(*documents.columns)


def chunk_boundaries(
    column: pa.Array | pa.ChunkedArray, chunk_size: int = CHUNK_SIZE
) -> list[int]:
    """Return row indices that split a string or list column into chunks of about ``chunk_size``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    ends = sizes_to_offsets(np.asarray(pc.fill_null(length_fn(column), 0)))[1:]
    return [*np.flatnonzero(run_start_mask(ends // chunk_size)).tolist(), len(column)]


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over the (row index, text) pairs matching ``pattern``, using one linear Arrow scan."""
    indices = pc.indices_nonzero(
        pc.fill_null(pc.match_substring_regex(texts, pattern), False)
    )
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session sets it. Spark's default assumes short rows."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
