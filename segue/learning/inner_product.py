"""Each user's best unheard songs by inner product, without scoring every user with every song.

A score is the inner product of the factors plus the song's bias. Songs are sorted by the length
of their factors and cut into blocks, and everyone is scored against the first block, which sets a
floor. An inner product is at most the product of the two lengths, so a user goes on only to the
blocks that could still reach the floor (Teflioudi et al., 2015). The result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import square
from segue.operators.ranking import add_row_numbers, top_n_per_group
from segue.session import spread
from segue.sources.scratch import materialize

SONGS_PER_BLOCK = 2000
USERS_PER_SHARD = 2000

_USER_BLOCK_KEYS = ["user_id", "block"]
_TIE_TOLERANCE = 1e-9


def recommend_top_k_unheard(
    users: DataFrame,
    songs: DataFrame,
    history: DataFrame,
    k: int,
    block_size: int = SONGS_PER_BLOCK,
) -> DataFrame:
    """``user_id``, ``song_id``, ``score`` and ``rank`` from stored ``factors`` and ``bias``."""
    measured = songs.withColumn("length", _factor_norm())
    ordered = add_row_numbers(measured, [F.desc("length"), "song_id"], "position")
    block = F.floor(F.col("position") / block_size)
    blocks = materialize(ordered.withColumn("block", block), "blocks")
    heard = history.join(blocks.select("song_id", "block"), "song_id").groupBy(
        _USER_BLOCK_KEYS
    )
    heard = materialize(heard.agg(F.collect_list("song_id").alias("heard")), "heard")

    def best(scores: DataFrame) -> DataFrame:
        return top_n_per_group(scores, ["user_id"], [F.desc("score"), "song_id"], k)

    def score(visits: DataFrame) -> DataFrame:
        visits = visits.select(*_USER_BLOCK_KEYS, "factors").join(
            heard, _USER_BLOCK_KEYS, "left"
        )
        return _score_blocks(materialize(visits, "visits"), blocks, k)

    first = materialize(
        best(score(users.withColumn("block", F.lit(0).cast("long")))), "first"
    )
    floors = first.filter(F.col("rank") == k).select(
        "user_id", F.col("score").alias("floor")
    )
    later = _find_candidate_blocks(users.join(floors, "user_id", "left"), blocks)
    return best(first.drop("rank").unionByName(score(later)))


def _factor_norm() -> Column:
    return F.sqrt(
        F.aggregate("factors", F.lit(0.0), lambda total, value: total + square(value))
    )


def _find_candidate_blocks(users: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each user with every later ``block`` that may reach their ``floor``; all if it is null."""
    # Blocks are bounded in tiers that double in size, so there are at most 64 bounds.
    maxima = F.struct([F.max(name).alias(name) for name in ("length", "bias", "block")])
    tiers = blocks.filter(F.col("block") > 0).groupBy(F.floor(F.log2("block")))
    bounds = tiers.agg(maxima.alias("tier")).agg(F.collect_list("tier")).scalar()
    floor = F.coalesce(F.col("floor") - _TIE_TOLERANCE, F.lit(float("-inf")))
    length = F.col("length")
    in_reach = F.filter(
        "bounds", lambda tier: tier["length"] * length + tier["bias"] >= floor
    )
    each_block = F.explode(F.sequence(F.lit(1), F.array_max(in_reach["block"])))
    measured = users.withColumns({"length": _factor_norm(), "bounds": bounds})
    return measured.withColumn("block", each_block)


def _score_blocks(visits: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The best ``k`` unheard songs of each visited block. A busy block is copied to many shards."""
    shards = visits.groupBy("block").agg(
        F.ceil(F.count("*") / USERS_PER_SHARD).alias("shards")
    )
    shards = materialize(shards, "shards")
    own_shard = F.pmod(F.xxhash64("user_id"), "shards")
    visitors = visits.join(shards, "block").withColumn("shard", own_shard)
    each_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    copies = blocks.join(shards, "block").select(
        "block", each_shard, "song_id", "factors", "bias"
    )

    def multiply(users: pa.Table, songs: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            values = table["factors"].combine_chunks().flatten().to_numpy()
            return values.reshape(len(table), -1).astype(np.float64)

        songs = songs.sort_by("song_id")
        song_ids = songs["song_id"].to_numpy()
        heard = users["heard"].combine_chunks()
        scores = matrix(users) @ matrix(songs).T + songs["bias"].to_numpy()
        heard_places = np.searchsorted(song_ids, heard.flatten().to_numpy())
        scores[heard.value_parent_indices().to_numpy(), heard_places] = -np.inf
        everyone, picks = np.arange(len(users)), []
        for _ in range(min(k, len(songs))):
            # argmax takes the first of equal scores, which is the lowest song id.
            places = scores.argmax(axis=1)
            best = scores[everyone, places]
            pick = {
                "user_id": users["user_id"],
                "song_id": song_ids[places],
                "score": best,
            }
            picks.append(pa.table(pick).filter(best > -np.inf))
            scores[everyone, places] = -np.inf
        return pa.concat_tables(picks)

    keys = ["block", "shard"]
    left, right = (spread(side, *keys).groupBy(keys) for side in (visitors, copies))
    return left.cogroup(right).applyInArrow(
        multiply, "user_id long, song_id long, score double"
    )
