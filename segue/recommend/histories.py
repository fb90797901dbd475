"""Join listening histories with their songs' neighbour lists and process them in blocks."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from segue.functions.lookups import concat_columns
from segue.functions.parcels import apply_in_blocks, hash_block_id, map_in_chunks
from segue.functions.runs import iter_key_aligned_chunks
from segue.schema import USER_SONG_KEY

# For block sizing, this many neighbours stored in list columns count as one narrow row.
_LIST_ITEMS_PER_ROW = 16

# Pickle this module by value so executors don't need segue installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_to_histories(
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    history: DataFrame,
    rows: int,
    neighbor_lists: DataFrame,
    max_list_length: int,
    chunk_size: int,
) -> DataFrame:
    """Apply ``func`` to chunks of complete, sorted user histories joined with neighbour lists.

    ``rows`` is the row count of ``history``, which is shuffled once into blocks by user, so each
    user's history must fit in one task. Each list in ``neighbor_lists`` holds at most
    ``max_list_length`` songs and is sent once to each block that needs it.
    """

    def process_block(plays: pa.Table, neighbors: pa.Table) -> Iterator[pa.RecordBatch]:
        plays = plays.sort_by([(name, "ascending") for name in USER_SONG_KEY])
        plays = plays.append_column(
            "entry", pc.index_in(plays["song_id"], neighbors["song_id"])
        )
        for chunk in iter_key_aligned_chunks(plays.to_batches(chunk_size), chunk_size):
            entries = neighbors.drop_columns("song_id").take(chunk["entry"])
            yield from func(concat_columns(chunk.drop_columns("entry"), entries))

    def look_up_lists(keys: pa.Table, neighbors: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = _drop_duplicates(keys).sort_by("song_id")
        keys = keys.append_column(
            "entry", pc.index_in(keys["song_id"], neighbors["song_id"])
        )
        for batch in keys.drop_null().to_batches(chunk_size):
            yield from neighbors.take(batch["entry"]).add_column(
                0, "block", batch["home"]
            ).to_batches()

    cores = history.sparkSession.sparkContext.defaultParallelism
    user_block = hash_block_id(
        rows * (max_list_length + 2) / _LIST_ITEMS_PER_ROW, "user_id", at_least=cores
    )
    keys = history.select("song_id", user_block.alias("home"))
    keys = map_in_chunks(
        keys, lambda chunk: _drop_duplicates(chunk).to_batches(), keys.schema
    )
    join_inputs = (
        df.select(hash_block_id(rows, "song_id"), "*") for df in (keys, neighbor_lists)
    )
    list_schema = ", ".join(f"{name} {dtype}" for name, dtype in neighbor_lists.dtypes)
    lists_by_block = apply_in_blocks(
        look_up_lists, f"block long, {list_schema}", *join_inputs, by_id=True
    )
    plays = history.select(
        user_block, *USER_SONG_KEY, *history.drop(*USER_SONG_KEY).columns
    )
    return apply_in_blocks(process_block, schema, plays, lists_by_block, by_id=True)


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
