"""Exact leave-one-out evaluation for all users from a single fit.

A user's fold holds out one matrix cell: their play count c for their most played song h. Refitting
on that fold changes only the vector of h, so for every other song s that the user played p times

    cosine(s, h) = (dot(s, h) - p * c) / sqrt(|s|^2 * (|h|^2 - c^2))

All other similarities are unchanged, and the popularity of h decreases by c. A fold's neighbour
list is therefore the fitted list with h re-ranked. One extra neighbour per song covers the case
where h drops off the list. The cost is a few rows per interaction instead of one fit per user.

Both subtractions use exact decimals to avoid catastrophic cancellation when c dominates.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.evaluation.fold_lists import ranked_lists
from segue.evaluation.holdout import select_holdouts
from segue.functions.lookups import look_up
from segue.functions.numeric import exact_product, ratio, similarity_key, total
from segue.operators.popularity import popularity_order, get_top_unheard_songs
from segue.operators.ranking import top_n_per_group, with_positions
from segue.recommend.model import Model
from segue.recommend.scoring import (
    SONGS_PER_TASK,
    aggregate_unheard,
    score_contribution,
    score_order,
)
from segue.schema import USER_SONG_KEY
from segue.session import run_concurrently
from segue.settings import Settings
from segue.similarity.songs import (
    SHORT_LIST,
    pad_neighbor_lists,
    neighbor_struct,
    positions_by_id,
    similar_songs,
    song_vectors,
    get_song_totals,
)
from segue.similarity.vectors import (
    CELL_COLUMNS,
    FREQUENT_FEATURE_THRESHOLD,
    EXACT_FLOAT_LIMIT,
    SparseVectors,
    exact_dots,
)
from segue.sources.scratch import materialize

# Inputs with up to this many interactions are scored in the JVM to avoid Python worker startup.
FEW_INTERACTIONS = 10_000
# Each scorer in a pass adds a column to the same aggregation, so cap its width.
_SCORERS_PER_PASS = 16
_RECOMMENDATION_COLUMNS = ["scorer", "user_id", "rank", "song_id", "is_hit"]
# Composite key of a neighbour list within a fold.
_SOURCE_KEYS = ["user_id", "source_id"]
# Composite key of a song pair whose similarity changes in a fold.
_SONG_PAIR_KEYS = ["song_id", "held_out_song_id"]
_TRAIN_COLUMNS = [*USER_SONG_KEY, "play_count", "held_out_song_id"]


class Scorer(NamedTuple):
    """The subset of settings that determines how recommendations are ranked."""

    others: int
    weighted: bool

    @classmethod
    def of(cls, settings: Settings) -> "Scorer":
        return cls(settings.others, settings.weighted and settings.others > 0)


@dataclass(frozen=True)
class Folds:
    """Leave-one-out folds for all users, reusable across settings. See ``build_folds``.

    Attributes:
        interactions, songs: The full dataset, as in ``Model``.
        similar: Fitted neighbours with positive similarity, one more than any setting needs.
        holdouts: One row per user, from ``select_holdouts``.
        train: The remaining interactions, each with ``held_out_song_id`` and its
            ``fold_similarity`` to that song, which is null if the held-out song is missing from
            the fold's catalog.
    """

    interactions: DataFrame
    songs: DataFrame
    similar: DataFrame
    holdouts: DataFrame
    train: DataFrame

    def model(self, settings: Settings) -> Model:
        """Return the model fitted on all interactions, reusing the precomputed neighbours."""
        neighbors = materialize(self._neighbors(settings.others), "neighbors")
        return Model(settings, self.interactions, self.songs, neighbors)

    def lists(self, scorers: Sequence[Scorer], k: int) -> DataFrame:
        """Generate top-k recommendations for every user and scorer.

        Returns ``scorer`` (its index), ``user_id``, ``rank``, ``song_id`` and ``is_hit``.
        """
        short_scorers = [
            item for item in enumerate(scorers) if item[1].others < SHORT_LIST
        ]
        long_batches = [
            [item] for item in enumerate(scorers) if item[1].others >= SHORT_LIST
        ]
        dfs = self._short_lists(short_scorers, k) + [
            self._best(dict(batch), k) for batch in long_batches
        ]
        personalized = materialize(reduce(DataFrame.unionByName, dfs), "fold-lists")
        return personalized.unionByName(
            self._fallback(personalized, len(scorers), k).select(
                _RECOMMENDATION_COLUMNS
            )
        )

    def _short_lists(
        self, scorers: list[tuple[int, Scorer]], k: int
    ) -> list[DataFrame]:
        """Return personalised recommendations as a list of DataFrames to union.

        On the Arrow path, only histories too large for one task fall back to row-level scoring.
        """
        batches = [dict(batch) for batch in batched(scorers, _SCORERS_PER_PASS)]
        row_count, max_history_size = self.holdouts.agg(
            total("heard"), F.max("heard")
        ).first()
        has_bigint_ids = all(
            dtype == "bigint" for _, dtype in self.train.select(USER_SONG_KEY).dtypes
        )
        if not (scorers and has_bigint_ids and row_count > FEW_INTERACTIONS):
            return [self._best(batch, k) for batch in batches]
        train, dfs = self.train, []
        if max_history_size > SONGS_PER_TASK:
            heavy_users = self.holdouts.filter(F.col("heard") > SONGS_PER_TASK).select(
                "user_id"
            )
            heavy_folds = replace(
                self, train=train.join(F.broadcast(heavy_users), "user_id", "left_semi")
            )
            dfs = [heavy_folds._best(batch, k) for batch in batches]
            train = train.join(F.broadcast(heavy_users), "user_id", "left_anti")
        neighbors = self._neighbors(max(scorer.others for _, scorer in scorers) + 1)
        return [ranked_lists(train, neighbors, dict(scorers), k), *dfs]

    def _best(self, scorers: dict[int, Scorer], k: int) -> DataFrame:
        candidates = self._score(scorers, k)
        return top_n_per_group(
            candidates, ["user_id", "scorer"], score_order(), k
        ).select(_RECOMMENDATION_COLUMNS)

    def _neighbors(self, num_neighbors: int) -> DataFrame:
        return pad_neighbor_lists(
            self.similar.filter(F.col("neighbor_rank") <= num_neighbors),
            self.songs,
            num_neighbors,
        )

    def _short_edges(self, num_neighbors: int) -> DataFrame:
        """Explode each training row into its song's top ``num_neighbors`` in the user's fold.

        Each output row has the neighbour's ``song_id``, ``similarity`` and zero-based ``place``.
        """
        held_out_id = F.col("held_out_song_id")
        similarity = F.col("fold_similarity")
        list_agg = F.collect_list(
            neighbor_struct(F.col("neighbor_id"), F.col("similarity"))
        )
        neighbor_lists = (
            self._neighbors(num_neighbors + 1)
            .groupBy("song_id")
            .agg(list_agg.alias("fitted"))
        )
        retained = F.filter(
            F.coalesce("fitted", F.array()), lambda e: e["neighbor_id"] != held_out_id
        )
        fold_neighbors = F.when(similarity.isNull(), retained).otherwise(
            F.concat(retained, F.array(neighbor_struct(held_out_id, similarity)))
        )
        nearest = F.slice(F.sort_array(fold_neighbors), 1, num_neighbors)
        return (
            self.train.join(materialize(neighbor_lists, "fitted"), "song_id", "left")
            .select("*", F.posexplode(nearest).alias("place", "entry"))
            .select(
                "user_id",
                "play_count",
                "place",
                F.col("entry.neighbor_id").alias("song_id"),
                "entry.similarity",
                (F.col("entry.neighbor_id") == held_out_id).alias("is_hit"),
            )
        )

    def _long_edges(self, num_neighbors: int) -> DataFrame:
        """Join each training row to its fold's positive-similarity neighbours, one row per edge."""
        held_out_id = F.col("held_out_song_id")
        train = self.train.withColumnRenamed("song_id", "source_id")
        neighbors = self.similar.drop("neighbor_rank").toDF(
            "source_id", "song_id", "similarity"
        )
        held_out_edges = train.withColumns(
            {"song_id": held_out_id, "similarity": F.col("fold_similarity")}
        )
        positive_edges = train.join(neighbors, "source_id").filter(
            F.col("song_id") != held_out_id
        )
        positive_edges = positive_edges.unionByName(
            held_out_edges.filter(F.col("similarity") > 0)
        )
        order = [similarity_key(F.col("similarity")).desc(), "song_id"]
        return materialize(
            top_n_per_group(positive_edges, _SOURCE_KEYS, order, num_neighbors),
            "long-edges",
        )

    def _zero_edges(
        self, positive_edges: DataFrame, num_neighbors: int, k: int
    ) -> DataFrame:
        """Return the zero-similarity songs that pad long neighbour lists, deduplicated per user.

        A list with z free slots is padded up to the z-th lowest id it doesn't already contain.
        Ties are broken by lowest id, so only the first k + ``heard`` ids can be recommended.
        """
        catalog_size = self.songs.count()
        positions = materialize(positions_by_id(self.songs), "positions")
        depth = F.least(
            F.col("heard") + min(k, catalog_size), F.lit(catalog_size)
        ).alias("depth")
        held_out_id = F.col("held_out_song_id")
        removed_id = F.when(F.col("fold_similarity").isNull(), held_out_id)
        # Ids that never take a slot: the source song and any song removed from the fold's catalog.
        skipped = self.train.withColumnRenamed("song_id", "source_id").withColumn(
            "song_id", F.explode(F.array_compact(F.array("source_id", removed_id)))
        )
        excluded = positive_edges.unionByName(skipped, allowMissingColumns=True)
        free_slots = (min(num_neighbors, catalog_size) - F.count("rank")).alias("free")
        slots_per_list = excluded.groupBy(
            *_SOURCE_KEYS, held_out_id, removed_id.alias("gone")
        ).agg(free_slots)
        user_depths = self.holdouts.select("user_id", depth)
        row_number = F.row_number().over(
            Window.partitionBy(_SOURCE_KEYS).orderBy("position")
        )
        excluded_in_range = (
            excluded.join(positions, "song_id")
            .join(user_depths, "user_id")
            .filter(F.col("position") <= F.col("depth"))
            .select(
                *_SOURCE_KEYS, (F.col("position") - row_number).alias("zeros_before")
            )
        )
        max_position = F.col("free") + F.count_if(F.col("zeros_before") < F.col("free"))
        padding_bounds = (
            slots_per_list.filter(F.col("free") > 0)
            .join(excluded_in_range, _SOURCE_KEYS, "left")
            .groupBy(slots_per_list.columns)
            .agg(max_position.alias("reach"))
            .groupBy("user_id", held_out_id, "gone")
            .agg(F.max("reach").alias("reach"))
            .join(user_depths, "user_id")
        )
        padding = with_positions(
            padding_bounds, F.least("reach", "depth"), catalog_size
        )
        return padding.join(positions, "position").filter(
            ~F.col("song_id").eqNullSafe(F.col("gone"))
        )

    def _edges(self, num_neighbors: int, k: int) -> DataFrame:
        if num_neighbors < SHORT_LIST:
            return self._short_edges(num_neighbors)
        positive_edges = self._long_edges(num_neighbors)
        edges = positive_edges.unionByName(
            self._zero_edges(positive_edges, num_neighbors, k), allowMissingColumns=True
        )
        extra_cols = {
            "place": F.lit(0),
            "is_hit": F.col("song_id") == F.col("held_out_song_id"),
        }
        return edges.fillna({"similarity": 0.0, "play_count": 0}).withColumns(
            extra_cols
        )

    def _score(self, scorers: dict[int, Scorer], k: int) -> DataFrame:
        """Score unplayed candidates for a batch of scorers, keyed by id, in a single shuffle."""
        position = F.col("place")
        # The sum is null when the song isn't a candidate for that scorer.
        score_sums = [
            F.sum(F.when(position < scorer.others, score_contribution(scorer.weighted)))
            for scorer in scorers.values()
        ]
        edges = self._edges(max(scorer.others for scorer in scorers.values()), k)
        aggs = [F.max("is_hit").alias("is_hit"), F.array(score_sums).alias("scores")]
        return (
            aggregate_unheard(edges, self.train, *aggs)
            .select(
                *USER_SONG_KEY, "is_hit", F.posexplode("scores").alias("index", "score")
            )
            .filter(F.col("score").isNotNull())
            .select(
                *USER_SONG_KEY,
                "is_hit",
                "score",
                F.get(F.lit(list(scorers)), "index").alias("scorer"),
            )
        )

    def _fallback(self, personalized: DataFrame, num_scorers: int, k: int) -> DataFrame:
        """Return the popularity fallback for each user and scorer missing from ``personalized``.

        The ranking excludes the user's played songs, then adds back the held-out song with the
        user's own plays subtracted.
        """
        served = personalized.filter(F.col("rank") == 1).groupBy("user_id")
        served = served.agg(F.collect_list("scorer").alias("served"))
        missing_scorers = F.array_except(
            F.lit(list(range(num_scorers))), F.coalesce("served", F.array())
        )
        users = self.holdouts.join(served, "user_id", "left").withColumn(
            "lacking", missing_scorers
        )
        users = materialize(users.filter(F.size("lacking") > 0), "unserved")
        candidate_cols = [*USER_SONG_KEY, "play_count"]
        unheard_songs = get_top_unheard_songs(users, self.interactions, self.songs, k)
        held_out_songs = (
            users.withColumnRenamed("held_out_song_id", "song_id")
            .join(self.songs.filter(F.col("listeners") > 1), "song_id")
            .withColumn("play_count", F.col("play_count") - F.col("held_out_plays"))
        )
        candidates = unheard_songs.select(
            *candidate_cols, F.lit(False).alias("is_hit")
        ).unionByName(
            held_out_songs.select(*candidate_cols, F.lit(True).alias("is_hit"))
        )
        return (
            top_n_per_group(candidates, ["user_id"], popularity_order(), k)
            .join(users.select("user_id", "lacking"), "user_id")
            .withColumn("scorer", F.explode("lacking"))
        )


def build_folds(
    interactions: DataFrame,
    max_neighbors: int,
    crowd_size: int = FREQUENT_FEATURE_THRESHOLD,
) -> Folds:
    """Fit once on materialized interactions and derive folds for up to ``max_neighbors``."""
    spark = interactions.sparkSession
    vectors, holdouts = run_concurrently(
        spark,
        lambda: song_vectors(interactions, crowd_size),
        lambda: materialize(select_holdouts(interactions), "holdouts"),
    )
    songs = get_song_totals(vectors)
    plays = interactions.select(*USER_SONG_KEY, "play_count")
    row_count = interactions.count()
    retained = look_up(plays, row_count, holdouts.drop("heard"), ["user_id"])
    retained = materialize(
        retained.filter(F.col(_SONG_PAIR_KEYS[0]) != F.col(_SONG_PAIR_KEYS[1])), "kept"
    )
    candidate_pairs = vectors.leading_pairs(
        max_neighbors + 1, retained.select(_SONG_PAIR_KEYS).toDF("item", "other")
    )
    cells = interactions.select("song_id", "user_id", "play_count").toDF(*CELL_COLUMNS)

    def compute_exact_similarities(df: DataFrame, partial_dots: DataFrame) -> DataFrame:
        df = materialize(_with_squared_norms(df, plays, songs), "with-lengths")
        pairs = materialize(
            df.select(_SONG_PAIR_KEYS).toDF("item", "other").distinct(), "pairs"
        )
        dots = exact_dots(pairs, cells, vectors.crowded, partial_dots)
        df = df.join(dots.toDF(*_SONG_PAIR_KEYS, "dot"), _SONG_PAIR_KEYS)
        return materialize(df.select(*_TRAIN_COLUMNS, _fold_similarity()), "train")

    def build_training_rows() -> DataFrame:
        if vectors.small is None:
            return compute_exact_similarities(retained, candidate_pairs)
        # Reuse the fitted dot product and norms, unless the songs share only high-frequency features
        # or their squared norms (which also bound the dot product) aren't exact as doubles.
        is_exact = F.greatest("item_sq", "other_sq") < EXACT_FLOAT_LIMIT
        stat_cols = (
            F.col(name).cast("long") for name in ("item_sq", "other_sq", "dot")
        )
        pair_stats = vectors.with_crowds(candidate_pairs.filter(is_exact)).select(
            "item", "other", *stat_cols
        )
        joined = look_up(
            retained,
            row_count,
            pair_stats.toDF(*_SONG_PAIR_KEYS, "sq_norm", "held_out_sq", "dot"),
            _SONG_PAIR_KEYS,
        )
        pending_plays = F.when(F.isnull("dot"), F.col("held_out_plays")).alias(
            "held_out_plays"
        )
        joined = materialize(
            joined.select(*_TRAIN_COLUMNS, _fold_similarity(), pending_plays),
            "found-folds",
        )
        is_matched = F.isnull("held_out_plays")
        recomputed = compute_exact_similarities(
            joined.filter(~is_matched).select(retained.columns),
            candidate_pairs.filter(~is_exact),
        )
        return joined.filter(is_matched).select(recomputed.columns).union(recomputed)

    similar, train = run_concurrently(
        spark,
        lambda: materialize(
            similar_songs(vectors, max_neighbors + 1, candidate_pairs), "similar"
        ),
        build_training_rows,
    )
    return Folds(interactions, songs, similar, holdouts, train)


def _with_squared_norms(
    kept: DataFrame, plays: DataFrame, songs: DataFrame
) -> DataFrame:
    """Add the squared norms of the played song and the held-out song to each training row."""
    is_exact = F.col("sq_norm") < EXACT_FLOAT_LIMIT
    decimal_norm = F.col("sq_norm").cast("long").cast("decimal(38,0)")
    sq_norms = songs.filter(is_exact).select("song_id", decimal_norm)
    inexact_songs = songs.filter(~is_exact)
    if not inexact_songs.isEmpty():
        recomputed = plays.join(inexact_songs, "song_id", "left_semi").groupBy(
            "song_id"
        )
        recomputed = recomputed.agg(
            F.sum(exact_product("play_count", "play_count")).alias("sq_norm")
        )
        sq_norms = sq_norms.union(materialize(recomputed, "squares"))
    kept = kept.join(songs.select("song_id", "sq_norm"), "song_id")
    return kept.join(
        sq_norms.toDF("held_out_song_id", "held_out_sq"), "held_out_song_id"
    )


def _fold_similarity() -> Column:
    """Compute in-fold cosine similarity to the held-out song from full-data ``dot`` and norms."""
    dot = F.col("dot") - exact_product("play_count", "held_out_plays")
    fold_sq_norm = (
        F.col("held_out_sq") - exact_product("held_out_plays", "held_out_plays")
    ).cast("double")
    return F.when(
        fold_sq_norm > 0, ratio(dot, F.sqrt(F.col("sq_norm") * fold_sq_norm))
    ).alias("fold_similarity")
