import itertools
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from segue.graph.clusters import connected_components
from segue.graph.communities import find_communities
from segue.graph.rules import mine_association_rules
from segue.graph.walks import compute_hops_from_top_songs, page_rank
from segue.session import run_concurrently
from tests import brute_force
from tests.support import (
    assert_same_rows,
    plays_table,
    random_plays,
    collect_rows,
    table,
)

NEIGHBORS_SCHEMA = (
    "song_id long, neighbor_rank long, neighbor_id long, similarity double"
)


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(1).sample(range(-500, 500), 300)
    chains = [ids[:250], ids[250:298], ids[298:]]
    edges = [
        tuple(sorted(edge)) for chain in chains for edge in itertools.pairwise(chain)
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(table(spark, "low long, high long", edges)), expected
    )


def test_reachability_is_directed_and_has_no_depth_limit(spark):
    edges = [(song, 1, song + 1, 0.5) for song in range(20)] + [
        (30, 1, 0, 0.5),
        (20, 1, 31, 0.0),
    ]
    plays = [(song, 9 if song in (0, 2) else 1) for song in [*range(21), 30, 31]]
    songs = table(spark, "song_id long, play_count long", plays)
    expected = [(0, 0, 0), (1, 1, 0), (30, None, None), (31, None, None)]
    expected += [(song, song - 2, 2) for song in range(2, 21)]
    assert_same_rows(
        compute_hops_from_top_songs(
            table(spark, NEIGHBORS_SCHEMA, edges), songs, starts=2
        ),
        expected,
    )


def test_page_rank_approximates_closed_form_solution(spark):
    edges = brute_force.expected_neighbors(
        random_plays(2, users=60, songs=80, heavy_users=0), 4
    )
    songs = sorted({edge[0] for edge in edges})
    weights = np.zeros((len(songs), len(songs)))
    for song, _, neighbor, similarity in edges:
        weights[songs.index(song), songs.index(neighbor)] = similarity
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(songs), 0.15 / len(songs))
    expected = np.linalg.solve(np.eye(len(songs)) - 0.85 * transitions.T, teleport)

    songs_df = table(spark, "song_id long", [(song,) for song in songs])
    ranks = (
        page_rank(table(spark, NEIGHBORS_SCHEMA, edges), songs_df)
        .orderBy("song_id")
        .toPandas()
    )
    assert ranks.centrality.to_numpy() == pytest.approx(expected, rel=0.01)
    assert ranks.centrality.sum() == pytest.approx(1)
    assert ranks.in_degree.tolist() == (weights > 0).sum(axis=0).tolist()


def test_recovers_planted_communities_with_correct_modularity(spark):
    rng = random.Random(5)
    plays = {
        (user, user % 3 * 100 + song): rng.randint(1, 5)
        for user in range(60)
        for song in rng.sample(range(10), 6)
    }
    plays |= {(0, 100): 1, (1, 200): 1, (999, -7): 3}
    result = find_communities(plays_table(spark, plays)).toArrow()
    community = dict(collect_rows(result, ["song_id", "community_id"]))
    assert community == {
        song: song // 100 * 100 if song >= 0 else song for _, song in plays
    }

    edges = brute_force.cosines(plays)
    degrees = Counter()
    for (song, _), weight in edges.items():
        degrees[community[song]] += weight
    intra_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    volume = degrees.total()
    modularity = intra_weight / volume - sum(
        (degree / volume) ** 2 for degree in degrees.values()
    )
    assert result["modularity"][0].as_py() == pytest.approx(modularity)


def test_association_rules_match_brute_force(spark):
    plays = random_plays(7, users=40, songs=15, heavy_users=9)
    listeners = defaultdict(set)
    for user, song in plays:
        listeners[song].add(user)
    num_users = len({user for user, _ in plays})
    expected = []
    for a, b, c in itertools.permutations(listeners, 3):
        co_listeners = listeners[a] & listeners[b]
        support = len(co_listeners & listeners[c])
        if a < b and support >= 5 and support / len(co_listeners) >= 0.7:
            confidence = support / len(co_listeners)
            expected.append(
                (
                    a,
                    b,
                    c,
                    support,
                    confidence,
                    confidence * num_users / len(listeners[c]),
                )
            )

    def check(crowd_size):
        assert_same_rows(
            mine_association_rules(plays_table(spark, plays), 5, 0.7, crowd_size),
            expected,
        )

    assert expected
    run_concurrently(spark, partial(check, 1000), partial(check, 4))
