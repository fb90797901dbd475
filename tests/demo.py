"""Two small play-event datasets with known expected results."""

from datetime import datetime

from segue.operators.synthetic import TASTE_GROUPS
from tests.support import PLAYS_SCHEMA, table

# (song, play count, day of October 2023) for each of three real users.
BASE_PLAYS = {
    1: [(101, 5, 1), (102, 3, 2), (103, 2, 3), (104, 6, 3), (106, 4, 2)],
    2: [(101, 4, 1), (101, 7, 3), (104, 6, 2), (104, 2, 3), (105, 1, 3)],
    3: [(103, 3, 1), (104, 4, 2), (105, 1, 3), (106, 7, 1), (107, 3, 2), (108, 2, 3)],
}
# Play counts for ten synthetic users, in the song order of each user's taste group.
SYNTHETIC_PLAYS = {
    4: [8, 9, 7, 6, 5, 5],
    5: [8, 9, 6, 5, 5, 5],
    6: [10, 9, 8, 7, 5, 3],
    7: [10, 8, 7, 6, 4, 5],
    8: [10, 8, 7, 7, 5, 4],
    9: [9, 7, 6, 6, 6, 3],
    10: [10, 9, 6, 6, 4, 5],
    11: [10, 8, 6, 7, 5, 5],
    12: [10, 9, 8, 5, 5, 4],
    13: [9, 7, 7, 5, 6, 5],
}
SCHEMA = f"{PLAYS_SCHEMA}, data_origin string"


def base_events(spark):
    return table(spark, SCHEMA, _rows(BASE_PLAYS, "original"))


def expanded_events(spark):
    synthetic_plays = {
        user: [
            (TASTE_GROUPS[(user - 4) % 3][position], plays, 4 + (user + position) % 10)
            for position, plays in enumerate(play_counts)
        ]
        + ([(101, 2, 14)] if user in (6, 9, 12) else [])
        for user, play_counts in SYNTHETIC_PLAYS.items()
    }
    return table(
        spark,
        SCHEMA,
        _rows(BASE_PLAYS, "original") + _rows(synthetic_plays, "synthetic"),
    )


def _rows(plays_by_user, origin):
    return [
        (user, song, plays, datetime(2023, 10, day), origin)
        for user, entries in plays_by_user.items()
        for song, plays, day in entries
    ]
