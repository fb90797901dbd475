"""Brute-force reference implementation of the recommender over ``{(user, song): plays}``."""

import math
from collections import Counter, defaultdict

from segue.recommend.scoring import NO_CANDIDATES, PERSONALIZED, UNKNOWN_USER


def cosines(plays):
    """Return the cosine similarity of every ordered pair of distinct songs."""
    vectors = defaultdict(dict)
    for (user, song), count in plays.items():
        vectors[song][user] = count

    def dot(a, b):
        return sum(
            count * vectors[b].get(user, 0) for user, count in vectors[a].items()
        )

    return {
        (a, b): dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))
        for a in vectors
        for b in vectors
        if a != b
    }


def expected_neighbors(plays, k):
    """Return (song, rank, neighbor, similarity) for each song's top k, including zero scores."""
    similarities_by_song = defaultdict(dict)
    for (song, neighbor), similarity in cosines(plays).items():
        similarities_by_song[song][neighbor] = similarity
    return [
        (song, rank, neighbor, similarity)
        for song, similarities in similarities_by_song.items()
        for rank, neighbor, similarity in _rank_top_k(similarities, k, decimals=12)
    ]


def expected_recommendations(plays, users, settings):
    """Return the (user, rank, song, score, origin) recommendation rows for the given users."""
    edges = expected_neighbors(plays, settings.others)
    rows = []
    for user in users:
        scores, origin = Counter(), PERSONALIZED
        for song, _, neighbor, similarity in edges:
            if (user, song) in plays and (user, neighbor) not in plays:
                weight = math.log1p(plays[user, song]) if settings.weighted else 1.0
                scores[neighbor] += similarity * weight
        if not scores:
            origin = (
                NO_CANDIDATES
                if any(user == known_user for known_user, _ in plays)
                else UNKNOWN_USER
            )
            for (_, song), count in plays.items():
                if (user, song) not in plays:
                    scores[song] += float(count)
        rows += [
            (user, *entry, origin)
            for entry in _rank_top_k(scores, settings.k, decimals=9)
        ]
    return rows


def expected_holdout_rows(plays, settings):
    """Return the leave-one-out evaluation rows, refitting the full model for each user."""
    rows = []
    for user in {user for user, _ in plays}:
        _, held_out_song = min(
            (-count, song)
            for (listener, song), count in plays.items()
            if listener == user
        )
        train_plays = {
            pair: count
            for pair, count in plays.items()
            if pair != (user, held_out_song)
        }
        ranks = {
            song: rank
            for _, rank, song, *_ in expected_recommendations(
                train_plays, [user], settings
            )
        }
        recommended_songs = ",".join(str(song) for song in ranks)
        rows.append(
            (
                user,
                held_out_song,
                int(held_out_song in ranks),
                ranks.get(held_out_song),
                recommended_songs,
            )
        )
    return rows


def _rank_top_k(scores, k, decimals):
    ranked_songs = sorted(
        scores, key=lambda song: (-round(scores[song], decimals), song)
    )
    return [
        (rank, song, scores[song])
        for rank, song in enumerate(ranked_songs[:k], start=1)
    ]
