"""Dense communities in the graph that joins all songs by their cosine similarity.

The graph is never built. With unit song vectors w, the weight of all edges from song s into a
community C is the sum over its listeners u of w(s, u) * mass(u, C), where mass(u, C) adds up
w(j, u) over the songs j of C. Modularity, and the gain of a move, thus take linear work.

Songs move first. Then whole communities merge, which is the same search over vectors of masses.
Both follow only each listener's strongest communities. The last passes weigh all adjacent ones,
by when few are left.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.hashing import uniform
from segue.functions.numeric import ratio, score_key, square, total
from segue.graph.pulls import edges_in_blocks
from segue.operators.matrix import unit_weights
from segue.operators.ranking import top_per_group
from segue.schema import PAIR
from segue.session import large
from segue.sources.scratch import materialize, materialize_together

# Each listener draws their songs toward this many of their strongest communities.
_PROPOSALS = 2
# The share of songs that may move in one pass. If all did, neighbours would swap for ever.
_MOVING_SHARE = 0.85
# A gain in modularity that isn't worth a pass, however low modularity is.
_LEAST_GAIN = 1e-6
# Up to this many cells are rated in the JVM, which spares starting Python workers.
FEW_CELLS = 50_000
# The edges of a longer history are shuffled as rows. It affects cost, never results.
SHORT_HISTORY = 1000
# A block has room for this many edges in place of one cell.
_EDGES_PER_ROW = 8


class _Cells(NamedTuple):
    """Stored cells of ``short`` histories with the ``rows`` they make, and the rest, if any."""

    short: DataFrame | None
    rows: float
    rest: DataFrame | None


class _Division(NamedTuple):
    """Rated songs, their modularity, and what all their best moves would add to it."""

    rated: DataFrame
    modularity: float
    gain: float


def find_communities(
    interactions: DataFrame, tolerance: float = 0.02, seed: int = 42
) -> DataFrame:
    """Divide the songs, until all open moves add less than the share ``tolerance`` to modularity.

    Returns one row per song: ``community_id`` (the lowest song id in it), ``community_size``,
    ``inside_share``, the part of the song's similarity that stays inside its community, and
    ``modularity``, that of the whole division.
    """
    cells = unit_weights(interactions).select(*PAIR, F.col("l2_weight").alias("weight"))
    cells = materialize(cells, "weights")
    masses = materialize(
        cells.groupBy("user_id").agg(F.sum("weight").alias("mass")), "masses"
    )
    degree = F.sum(_to_others()).alias("degree")
    degrees = cells.join(masses, "user_id").groupBy("song_id").agg(degree)
    state = materialize(
        degrees.withColumn("community", F.col("song_id")), "communities"
    )
    volume = state.agg(F.sum("degree")).first()[0] or 1.0

    songs = _settle(cells, state, volume, tolerance, seed, _PROPOSALS).rated
    state = _merge(cells, songs, volume, tolerance, seed)
    best, modularity, _ = _settle(cells, state, volume, tolerance, seed, proposals=None)
    names = best.groupBy("community").agg(
        F.min("song_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return best.join(materialize(names, "names"), "community").select(
        "song_id",
        "community_id",
        "community_size",
        F.least(ratio(F.col("inside"), F.col("degree")), F.lit(1.0)).alias(
            "inside_share"
        ),
        F.lit(modularity).alias("modularity"),
    )


def _settle(
    cells: DataFrame,
    state: DataFrame,
    volume: float,
    tolerance: float,
    seed: int,
    proposals: int | None,
) -> _Division:
    """Move songs while that is worth it. Every pass that is kept raises modularity, so this ends.

    Songs that move at once can undo each other's gains. Then fewer try, in the end only the best.
    """
    parts = _by_length(cells, proposals)

    def divide(state: DataFrame) -> _Division:
        rated = materialize(_rate(parts, state, volume, proposals), "communities")
        totals = rated.agg(
            total("surplus") / volume, 2 * total("gain") / volume
        ).first()
        return _Division(rated, *totals)

    best, share = divide(state), _MOVING_SHARE
    while best.gain > max(tolerance * abs(best.modularity), _LEAST_GAIN):
        seed += 1
        keenest = best.rated.agg(
            F.max_by("song_id", F.struct("gain", "song_id"))
        ).scalar()
        drawn = (uniform(seed, "song_id") < share) | (F.col("song_id") == keenest)
        moves = drawn & (F.col("gain") > 0)
        community = F.when(moves, F.col("target")).otherwise(F.col("community"))
        tried = divide(
            best.rated.select("song_id", "degree", community.alias("community"))
        )
        if tried.modularity > best.modularity:
            best = tried
        else:
            share /= 2
    return best


def _merge(
    cells: DataFrame, songs: DataFrame, volume: float, tolerance: float, seed: int
) -> DataFrame:
    """The songs' state after their communities have moved as if each were one song."""
    songs = songs.select("song_id", "degree", "community")
    as_song = F.col("community").alias("song_id")
    masses = cells.join(songs, "song_id").groupBy("user_id", as_song)
    groups = songs.groupBy(as_song).agg(F.sum("degree").alias("degree"))
    masses, groups = materialize_together(
        masses=masses.agg(F.sum("weight").alias("weight")),
        groups=groups.withColumn("community", F.col("song_id")),
    )
    merged = _settle(masses, groups, volume, tolerance, seed, _PROPOSALS).rated
    merged = merged.select("song_id", "community").toDF("community", "merged")
    state = songs.join(merged, "community").select("song_id", "degree", "merged")
    return materialize(state.toDF(*songs.columns), "communities")


def _to_others() -> Column:
    """What a cell adds to its song's edges into a ``mass`` of which the song is itself a part."""
    return F.col("weight") * (F.col("mass") - F.col("weight"))


def _by_length(cells: DataFrame, proposals: int | None) -> _Cells:
    """Set aside the histories that can be rated inside a task, if there are many."""
    numbered = all(kind == "bigint" for _, kind in cells.select(PAIR).dtypes)
    rows = cells.count()
    if not numbered or rows <= FEW_CELLS or cells.dropna().count() < rows:
        return _Cells(None, 0, cells)
    sizes = materialize(cells.groupBy("user_id").count(), "history-sizes")
    size = F.col("count")
    edges = total(F.when(size <= SHORT_HISTORY, size * F.least(size, F.lit(proposals))))
    rows += sizes.agg(edges).first()[0] / _EDGES_PER_ROW
    long = F.broadcast(sizes.filter(size > SHORT_HISTORY))
    if long.isEmpty():
        return _Cells(cells, rows, None)
    rest = materialize(cells.join(long, "user_id", "left_semi"), "weights")
    return _Cells(
        materialize(cells.join(long, "user_id", "left_anti"), "weights"), rows, rest
    )


def _edges_by_rows(members: DataFrame, proposals: int | None) -> DataFrame:
    """The parts of ``edges_in_blocks``, for histories of any length."""
    placed = members.withColumn("target", F.col("community"))
    masses = placed.groupBy("user_id", "target").agg(F.sum("weight").alias("mass"))
    proposed = masses = materialize(masses, "masses")
    if proposals is not None:
        strongest = [score_key(F.col("mass")).desc(), "target"]
        proposed = top_per_group(masses, ["user_id"], strongest, proposals)
        proposed = materialize(proposed, "proposals")
    own = placed.join(large(masses), ["user_id", "target"]).withColumn(
        "inside", _to_others()
    )
    drawn = members.join(proposed, "user_id").withColumn(
        "drawn", F.col("weight") * F.col("mass")
    )
    edges = own.unionByName(drawn, allowMissingColumns=True)
    return edges.groupBy("song_id", "target").agg(
        *(F.sum(n).alias(n) for n in ("inside", "drawn"))
    )


def _rate(
    cells: _Cells, state: DataFrame, volume: float, proposals: int | None
) -> DataFrame:
    """Rate each song's place in ``state``.

    Adds the weight of its edges ``inside`` its community, their ``surplus`` over what chance would
    give, and the best ``target`` to move to with the ``gain`` in surplus. Edges into a target count
    only through the listeners who propose it, so a gain is never overrated. Without a limit on
    ``proposals`` it is exact.
    """
    places = state.select("song_id", "community")
    edges = []
    if cells.short is not None:
        edges.append(
            edges_in_blocks(cells.short.join(places, "song_id"), cells.rows, proposals)
        )
    if cells.rest is not None:
        edges.append(_edges_by_rows(cells.rest.join(places, "song_id"), proposals))
    totals = state.groupBy(F.col("community").alias("target")).agg(
        F.sum("degree").alias("total")
    )

    is_own = F.col("target") == F.col("community")
    by_chance = F.col("degree") * F.col("total") / volume
    surplus = F.max(F.when(is_own, F.col("inside") - by_chance))
    elsewhere = F.when(~is_own, F.col("drawn") - by_chance)
    # A song that leaves takes its own degree out of its community's total.
    staying = surplus + square(F.col("degree")) / volume
    return (
        reduce(DataFrame.unionByName, edges)
        .join(materialize(totals, "totals"), "target")
        .join(state, "song_id")
        .groupBy(*state.columns, "target", "total")
        .agg(F.sum("inside").alias("inside"), F.sum("drawn").alias("drawn"))
        .groupBy(state.columns)
        .agg(
            F.sum("inside").alias("inside"),
            surplus.alias("surplus"),
            F.max(F.struct(score_key(elsewhere), "target"))["target"].alias("target"),
            F.greatest(F.max(elsewhere) - staying, F.lit(0.0)).alias("gain"),
        )
    )
