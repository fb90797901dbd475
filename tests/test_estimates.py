"""Approximate and learned results against exact linear algebra and held-out accuracy."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from segue.learning import least_squares
from segue.learning.factors import FactorSettings, fit_factors, train_factor_model
from segue.learning.genres import predict_genres
from segue.learning.inner_product import recommend_top_k_unheard
from segue.learning.low_rank import compute_truncated_svd
from segue.learning.reranker import train_reranker
from segue.queries import estimates
from segue.queries.evaluation_sql import HOLDOUT_SPLIT
from segue.queries.inputs import interactions
from segue.queries.shared_sql import IS_VALID
from segue.recommend.peers import recommend_from_peers, find_similar_users
from segue.session import run_concurrently
from segue.sources.scratch import materialize
from segue.sources.tables import read_table
from tests.awkward import make_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    plays_table,
    random_plays,
    collect_rows,
    run_sql,
    session_conf,
    table,
)

APPROXIMATE_QUERIES = [
    estimates.approx_song_neighbors,
    estimates.approx_similar_song_pairs,
    estimates.approx_similar_users,
    estimates.recommend_from_similar_users,
    estimates.approx_listener_counts,
    estimates.approx_play_quantiles,
    estimates.low_rank_song_vectors,
    estimates.listener_segments,
]


class Case:
    """A data folder, its clean events and play matrix in pandas, and the queries' results."""

    def __init__(self, spark, data_dir):
        self.data_dir = data_dir
        self.events = self.sql(f"SELECT DISTINCT * FROM play_events WHERE {IS_VALID}")
        self.events["period"] = self.events.last_played.dt.strftime("%Y-%m")
        self.matrix = pivot_plays(self.events, "song_id")

        def compute(query):
            return query.__name__, query(spark, data_dir).toArrow().to_pandas()

        self.results = dict(
            run_concurrently(
                spark, *(partial(compute, query) for query in APPROXIMATE_QUERIES)
            )
        )

    def sql(self, statement):
        result = run_sql(statement, self.data_dir)
        return pd.DataFrame(result.fetchall(), columns=result.columns)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def case(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return Case(spark, f"{data_root}/sf0.01")
    return Case(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=3)),
    )


def pivot_plays(events, column):
    return events.pivot_table("play_count", "user_id", column, "sum", fill_value=0)


def cosines(matrix):
    """The cosines between a matrix's rows, with 0 on the diagonal."""
    unit = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    return (unit @ unit.T) * (1 - np.eye(len(matrix)))


def cells(square, rows, columns):
    return square.to_numpy()[
        square.index.get_indexer(rows), square.columns.get_indexer(columns)
    ]


def read_json_rows(folder):
    return [
        json.loads(line) for path in Path(folder).glob("*.json") for line in path.open()
    ]


def test_approximate_song_neighbours_have_the_promised_recall(case):
    found = case.results["approx_song_neighbors"]
    true = cosines(case.matrix.T)
    actual = cells(true, found.song_id, found.neighbor_id)
    assert found.similarity.to_numpy() == pytest.approx(actual)
    best = np.sort(true, axis=1)[:, -4:]
    good = found.similarity >= best[true.index.get_indexer(found.song_id), 0] - 1e-12
    assert good.sum() >= 0.9 * (best > 0).sum()
    assert found.groupby("song_id").size().max() == 4
    assert not found.duplicated(["song_id", "neighbor_id"]).any()


def test_estimated_song_pairs_stay_within_their_error(case):
    found = case.results["approx_similar_song_pairs"]
    true = cosines(case.matrix.T)
    actual = cells(true, found.song_a, found.song_b)
    assert (found.song_a < found.song_b).all()
    assert found.estimated_similarity.between(0.5, 1).all()
    assert (abs(found.estimated_similarity - actual) <= 0.1).mean() >= 0.95
    assert (actual >= 0.6).sum() >= 0.95 * (true.to_numpy() >= 0.6).sum() / 2


def test_similar_users_keep_most_of_the_true_similarity(case):
    found = case.results["approx_similar_users"]
    true = cosines(case.matrix)
    assert found.similarity.to_numpy() == pytest.approx(
        cells(true, found.user_id, found.peer_id)
    )
    assert found.similarity.min() > 0
    assert found.groupby("user_id").size().max() == 5
    assert found.similarity.sum() >= 0.9 * np.sort(true, axis=1)[:, -5:].sum()


def test_lists_from_similar_users_follow_from_their_peers(case):
    found = case.results["recommend_from_similar_users"]
    true = cosines(case.matrix)
    assert sorted(found.user_id) == list(case.matrix.index)
    weights = np.log1p(case.matrix)
    for user, peers, songs, scores in found.itertuples(index=False):
        score = true.loc[user].loc[peers] @ weights.loc[peers]
        score = score[(score > 0) & (weights.loc[user] == 0)]
        best = score.round(9).sort_values(ascending=False, kind="stable").index[:5]
        assert list(songs) == list(best)
        assert scores == pytest.approx(score[best].to_numpy())


def test_trimming_the_history_of_a_long_peer_changes_no_list(spark):
    plays = plays_table(spark, random_plays(9, users=25, songs=60, heavy_users=4))
    peers = materialize(find_similar_users(plays), "peers")
    whole, trimmed = (
        recommend_from_peers(plays, peers, 3, crowd_size).selectExpr(
            "user_id", "song_ids", "explode(scores)"
        )
        for crowd_size in (1000, 10)
    )
    assert not peers.where("peer_id < 2 AND user_id >= 2").isEmpty()
    assert_same_rows(trimmed, whole)


def test_listener_counts_stay_within_their_error(case):
    both = pd.concat([case.events, case.events.assign(period="all")])
    true = both.groupby(["song_id", "period"]).agg(
        {"user_id": "nunique", "last_played": "max"}
    )
    found = (
        case.results["approx_listener_counts"]
        .set_index(["song_id", "period"])
        .sort_index()
    )
    assert list(found.index) == list(true.index)
    assert (found.last_played == true.last_played).all()
    assert (
        abs(found.approx_listeners - true.user_id) <= np.maximum(1, 0.05 * true.user_id)
    ).all()


def test_play_quantiles_stay_within_their_error(case):
    found = case.results["approx_play_quantiles"]
    assert len(found) == case.events.period.nunique() * 2 * 5
    for period, grain, percentile, n, plays in found.itertuples(index=False):
        values = (
            case.events[case.events.period == period]
            .groupby(f"{grain}_id")
            .play_count.sum()
        )
        first = (values < plays).sum() + 1
        last = (values <= plays).sum()
        slack = 0.005 * n + 1
        assert n == len(values)
        assert first <= last
        assert first - slack <= n * percentile / 100 <= last + slack


def test_song_directions_match_a_dense_decomposition(case):
    found = case.results["low_rank_song_vectors"]
    matrix = np.log1p(case.matrix.to_numpy())
    vectors = found.pivot(
        index="song_id", columns="component", values="loading"
    ).to_numpy()
    values = found.groupby("component").singular_value.first().to_numpy()
    assert values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:10], rel=0.003
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(10), abs=1e-6)
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(values, rel=1e-6)


def test_song_directions_stop_at_the_rank(spark):
    plays = {
        (user, song): 1
        for user in range(8)
        for song in range(20)
        if user % 2 == song % 2
    }
    found = compute_truncated_svd(plays_table(spark, plays)).select(
        "component", "singular_value"
    )
    strength = float(np.log(2) * np.sqrt(40))
    assert_same_rows(found.distinct(), [(1, strength), (2, strength)])


def test_segments_are_tight_and_distances_are_to_their_means(case):
    genres = case.sql(
        "SELECT song_id, nullif(lower(trim(genre)), '') AS genre FROM song_catalog"
    )
    plays = pivot_plays(case.events.merge(genres), "genre")
    profiles = plays.div(plays.sum(axis=1), axis=0)
    found = case.results["listener_segments"].set_index("user_id").sort_index()
    assert found.genre_plays.equals(plays.sum(axis=1))
    assert found.top_genre.equals(plays.idxmax(axis=1))
    assert found.segment.between(0, 7).all()
    centres = profiles.groupby(found.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centres.to_numpy(), axis=2
    )
    own = distances[np.arange(len(found)), centres.index.get_indexer(found.segment)]
    assert found.distance.to_numpy() == pytest.approx(own, abs=1e-9)
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (own**2).sum() <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()


def test_pruned_inner_product_search_is_exact(spark):
    rng = np.random.default_rng(1)
    users = rng.integers(-4, 5, (30, 3)).astype(float) * (np.arange(30) > 0)[:, None]
    songs = rng.integers(-3, 4, (60, 3)) * 2.0 ** rng.integers(-4, 3, (60, 1))
    bias = rng.integers(0, 3, 60) ** 4.0
    heard = rng.random((30, 60)) < np.linspace(0, 1, 30)[:, None]
    expected = []
    for user, scores in enumerate(users @ songs.T + bias):
        order = [
            int(song)
            for song in np.argsort(-scores, kind="stable")
            if not heard[user, song]
        ]
        expected += [
            (user, s, float(scores[s]), rank)
            for rank, s in enumerate(order[:3], start=1)
        ]
    song_rows = zip(range(60), songs.tolist(), bias.tolist(), strict=True)
    found = recommend_top_k_unheard(
        table(spark, "user_id long, factors array<float>", enumerate(users.tolist())),
        table(spark, "song_id long, factors array<float>, bias double", song_rows),
        table(spark, "user_id long, song_id long", np.argwhere(heard).tolist()),
        k=3,
        block_size=4,
    )
    assert_same_rows(found, expected)


def test_factors_solve_their_whole_equations_however_the_ratings_are_split(
    spark, monkeypatch
):
    plays = random_plays(3)
    settings = FactorSettings(rank=4, iterations=1)

    def fit():
        sides = fit_factors(plays_table(spark, plays), settings)
        return [
            pd.DataFrame({row[0]: row[1] for row in sorted(collect_rows(side))})
            for side in sides
        ]

    whole = fit()
    monkeypatch.setattr(least_squares, "RATINGS_PER_TASK", 2)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        users, songs = fit()
    assert np.allclose(users, whole[0]) and np.allclose(songs, whole[1])
    for user in users:
        confidence = settings.alpha * np.log1p(
            [plays.get((user, song), 0) for song in songs]
        )
        heard = confidence > 0
        penalty = settings.regularization * heard.sum() * np.eye(4)
        weighted = songs.to_numpy() * (1 + confidence)
        equations = weighted @ songs.T.to_numpy() + penalty
        assert np.allclose(equations @ users[user], weighted @ heard)


@pytest.fixture(scope="module")
def learned(spark, data_root, tmp_path_factory):
    """The sample's split, and the lists and folder of each learned ranking."""
    data_dir = f"{data_root}/sf0.01"
    root = tmp_path_factory.mktemp("learned")
    split = {row[:2]: row[3] for row in run_sql(HOLDOUT_SPLIT, data_dir).fetchall()}

    def train(job):
        folder = f"{root}/{job.__name__}"
        return job, (job(interactions(spark, data_dir), folder).toArrow(), folder)

    jobs = [partial(train, job) for job in (train_factor_model, train_reranker)]
    return split, dict(run_concurrently(spark, *jobs))


@pytest.mark.parametrize("job", [train_factor_model, train_reranker])
def test_learned_lists_are_ordered_unheard_and_marked_truthfully(learned, job):
    split, trained = learned
    rows = sorted(collect_rows(trained[job][0]))
    assert len({(user, song) for user, _, song, *_ in rows}) == len(rows)
    for before, (user, rank, song, score, is_holdout) in zip(
        [None, *rows], rows, strict=False
    ):
        assert split.get((user, song)) == ("holdout" if is_holdout else None)
        assert rank == 1 or (
            before[:2] == (user, rank - 1) and before[3] >= score and rank <= 5
        )


def test_factors_beat_popularity_on_held_out_songs(learned):
    split, trained = learned
    lists, folder = trained[train_factor_model]
    assert len(lists) == 5 * len(
        {user for (user, _), part in split.items() if part == "train"}
    )
    hits = {row["method"]: row["hits"] for row in read_json_rows(f"{folder}/hit_rates")}
    assert hits["factors"] == sum(lists["is_holdout"].to_pylist()) > hits["popularity"]


def test_the_reranker_beats_the_simple_score_on_users_it_never_saw(learned):
    lists, folder = learned[1][train_reranker]
    judged = sum(
        hit for user, hit in collect_rows(lists, ["user_id", "is_holdout"]) if user % 2
    )
    hits = {
        row["method"]: row["hits"] for row in read_json_rows(f"{folder}/judged_hits")
    }
    assert hits["learned"] == judged > hits["simple"]
    assert "log_simple_score" in {
        row["feature"] for row in read_json_rows(f"{folder}/model")
    }


def test_genres_beat_the_majority_guess_without_seeing_test_labels(
    spark, data_root, folder
):
    data_dir = f"{data_root}/sf0.01"
    plays = interactions(spark, data_dir)
    catalog = read_table(spark, data_dir, "song_catalog")
    relabelled = catalog.selectExpr(
        "song_id", "if(song_id % 5 = 0, 'x', upper(genre)) AS genre"
    )
    predicted, blind = run_concurrently(
        spark,
        lambda: predict_genres(plays, catalog, f"{folder}/given"),
        lambda: predict_genres(plays, relabelled, f"{folder}/relabelled"),
    )
    columns = ["song_id", "predicted_genre", "confidence"]
    assert_same_rows(predicted.select(columns), blind.select(columns))
    [scores] = read_json_rows(f"{folder}/given/accuracy")
    assert scores["accuracy"] > 2 * scores["majority_accuracy"]
