"""Small input tables that cover edge cases. All data, including malformed text, is synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa

from tests.support import add_file

LONG = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
REAL = pa.float64()
HEADER = "user_id,song_id,play_count,last_played"
USERS = [-(2**63), -5, *range(40), 2**63 - 1]
SONGS = [-2, *range(1, 30)]
# This user has played every song, so there is nothing left to recommend.
HEAVY_USER_ID = 0
ORIGINS = ["original"] * 8 + [
    "synthetic",
    None,
    "",
    " original",
    "NA",
    'a "b", ç\\\r\nd ',
]
# 02:30 on this date falls in the DST gap of the test session's time zone.
DST_TRANSITION = datetime(2024, 3, 10, 2, 30)

CSV_FILES = [
    f"{HEADER}\n1,10,2,2024-01-01\n1,10,2.7,2024-01-01\n1,10,3,2024-01-01 10:00:00\n",
    f"{HEADER}\n1,10,2,2024-01-01\n1,10,2.7,2024-01-01\n1,10,3,2024-01-01 10:00:00\n",
    f"{HEADER}\r\n1,10,2,2024-01-01\r\n\r\n-4, +7 ,1e2,2024-03-10T02:30:00,surplus",
    '\ufeff\n"note",last_played,play_count,song_id,user_id,x\n'
    '"a, ""b""",2024-02-29,1,2,3,NA\n"a, ""b""",2024-02-29,1,2,3\n,2024-02-29,1,2,3, \n',
    f"{HEADER},user_id,data_origin\n1,2,3,2024-01-01,nine, Original\n1,2,3,2024-01-01,ten,\n",
    HEADER,
    "",
    None,
    "user_id,Song_id,play_count\n1,2,3\n",
    f"{HEADER}\n1,2,0,2024-01-01\nthree,2,1,2024-02-30\n1,NaN,1,2024-01-01\n1,2\n",
    f"{HEADER}\n1,2,0,2024-01-01\nthree,2,1,2024-01-01\n1,2,1,2024-01-01 24:00:00\n",
    f"{HEADER}\n1,2,0,2024-01-01\n9223372036854775808,2,1,2024-01-01\n",
    f"{HEADER}\n9223372036854775807,2,0.5,2024-01-01\n",
]
PROPS = [
    None,
    "",
    "{",
    "[1]",
    '{"k": "3"}',
    '{"k": 1.5}',
    '{"k": null}',
    '{"a": {"k": 1}}',
    '{"K": 2}',
    '{"k": 9223372036854775808}',
    '{"k": -4, "z": []}',
    "{'k': 5}",
    '[{"k": 6}]',
    '{"k": 7} x',
    '{"k": 2.0}',
    '{"k": true}',
]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "play_events": _play_events(rng),
        "play_backfill": _backfill(rng),
        "event_files": _table(
            [
                (i, "plays.csv", _random_time(rng), text)
                for i, text in enumerate(CSV_FILES)
            ],
            file_id=LONG,
            file_name=TEXT,
            received_at=TIME,
            csv_text=TEXT,
        ),
        "song_catalog": _catalog(rng),
        "rec_requests": _requests(rng),
        "run_configs": _table(
            [
                (1, None, None, None, None),
                (2, -3, 2, "l1", "weighted_log1p"),
                (3, 2**62, 2**62, "l2", "weighted_log1p"),
                (4, 2, 3, "l2", "unheard of"),
                (5, 2, 3, "l1", "simple"),
                (6, 2, 0, "L2", "simple"),
                (7, 2, -1, "l2", "simple"),
            ],
            config_id=LONG,
            n_neighbors=LONG,
            k=LONG,
            norm=TEXT,
            score_policy=TEXT,
        ),
        "experiment_runs": _run_history(rng),
        "erasure_requests": _table(
            [
                (i, user, _random_time(rng))
                for i, user in enumerate([3, 3, None, 777, 500, HEAVY_USER_ID])
            ],
            erasure_id=LONG,
            user_id=LONG,
            requested_at=TIME,
        ),
        **_other_logs(rng),
    }


def write_tables(data_dir, tables):
    for name, table in tables.items():
        add_file(data_dir, name, table)
    return str(data_dir)


def _table(rows, **column_types):
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _random_time(rng):
    return datetime(2024, 2, 15) + timedelta(hours=12 * rng.randrange(250))


def _add_nulls_and_duplicates(rng, rows, nullable):
    """Set random values in the ``nullable`` columns to null, duplicate some rows, and shuffle."""
    rows = [
        tuple(
            None if i in nullable and rng.random() < 0.03 else value
            for i, value in enumerate(row)
        )
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _play_events(rng):
    def make_event(user, song):
        played_at = _random_time(rng)
        delay = timedelta(
            hours=rng.choice([-1, 0, 0, 48, 900]), microseconds=rng.randrange(2)
        )
        play_count = rng.choice([-1, 0, 1, 1, 1, 2, 2, 3, 8, 3000])
        return user, song, play_count, played_at, rng.choice(ORIGINS), played_at + delay

    rows = [
        make_event(user, song)
        for user in USERS
        for song in rng.sample(SONGS, rng.randint(1, 6))
    ]
    rows += [
        make_event(user, song)
        for user in USERS[8:]
        for song in (1, 2, 3)
        for _ in range(3)
    ]
    rows = _add_nulls_and_duplicates(rng, rows, nullable=range(4))
    rows += [
        (HEAVY_USER_ID, song, 1, DST_TRANSITION, "original", DST_TRANSITION)
        for song in [*SONGS, 99]
    ]
    rows += [
        (500, 99, 4, datetime(1969, 12, 31, 23, 59, 59, 5), "original", DST_TRANSITION)
    ]
    return _table(
        rows,
        user_id=LONG,
        song_id=LONG,
        play_count=LONG,
        last_played=TIME,
        data_origin=TEXT,
        received_at=TIME,
    )


def _backfill(rng):
    rows = [
        (
            rng.choice([*SONGS[:9], 70]),
            rng.choice([*USERS[:9], 600]),
            _random_time(rng),
            rng.randint(0, 5),
        )
        for _ in range(25)
    ]
    rows = _add_nulls_and_duplicates(rng, rows, nullable=range(4)) + [
        (-9, 601, _random_time(rng), 1)
    ]
    return _table(rows, song_id=LONG, user_id=LONG, last_played=TIME, play_count=LONG)


def _catalog(rng):
    artists = ["Various", "various ", "Ana", None]
    genres = ["rock", " Rock ", "JAZZ", "pop", "", " ", None]
    availability = [True, True, False, None]
    rows = [
        (
            song,
            f"t{song}",
            rng.choice(artists),
            rng.choice(genres),
            rng.choice(availability),
        )
        for song in [*SONGS[2:], *range(200, 212)]
    ]
    return _table(
        rows, song_id=LONG, title=TEXT, artist=TEXT, genre=TEXT, is_available=pa.bool_()
    )


def _requests(rng):
    users = [*USERS, HEAVY_USER_ID, HEAVY_USER_ID, 901, 902]
    k_values = [None, -1, 0, 1, 3, 5, 10, 11, 2**40]
    rows = [
        (i, rng.choice(users), rng.choice(k_values), _random_time(rng))
        for i in range(250)
    ]
    return _table(
        _add_nulls_and_duplicates(rng, rows, nullable=[1]),
        request_id=LONG,
        user_id=LONG,
        k=LONG,
        requested_at=TIME,
    )


def _run_history(rng):
    metric_names = [
        "hit_rate_at_k",
        "precision_at_k",
        "mrr_at_k",
        "catalog_coverage",
        "MRR_at_k",
        None,
    ]
    metric_values = [0.0, 0.25, 0.25, 0.25, 0.5, None, float("nan"), float("inf")]
    timestamps = [None, datetime(2024, 1, 1), datetime(2024, 1, 2)]
    tags = [
        ("aa", "x", None),
        ("aa", None, "n"),
        ("bb", "x", ""),
        (None, "x", ""),
        None,
    ]
    metric_struct = pa.struct(
        {"metric_name": TEXT, "metric_value": REAL, "logged_at": TIME}
    )

    def make_run(index):
        metric_log = [
            (
                rng.choice(metric_names),
                rng.choice(metric_values),
                rng.choice(timestamps),
            )
            for _ in range(14)
        ]
        return (
            f"{rng.randrange(16**8):08x}{index:024x}",
            rng.choice(["nightly", "Nightly"]),
            rng.choice(["FINISHED"] * 6 + ["FAILED", "finished"]),
            rng.choice(timestamps[1:]),
            None,
            rng.choice([3, 3, 5, None]),
            rng.choice([5, 5, 5, None]),
            rng.choice(["l2", "l2", "L1", None]),
            "simple",
            rng.choice(tags),
            rng.choice(
                [metric_log, metric_log, metric_log, [*metric_log, None], [], None]
            ),
        )

    return _table(
        [make_run(index) for index in range(120)],
        run_id=TEXT,
        experiment=TEXT,
        run_status=TEXT,
        started_at=TIME,
        ended_at=TIME,
        n_neighbors=LONG,
        k=LONG,
        norm=TEXT,
        score_policy=TEXT,
        run_tags=pa.struct({"dataset_sha256": TEXT, "data_type": TEXT, "note": TEXT}),
        metric_log=pa.list_(metric_struct),
    )


def _other_logs(rng):
    quantities = [0.5, 1.0, 2.9, 7.0, -3.0, float("nan"), float("inf")]
    line_items = [
        (rng.randrange(45), rng.randrange(20), rng.choice(quantities), i % 2)
        for i in range(200)
    ]
    props = PROPS + [f'{{"k": {item}}}' for item in range(12)] * 3
    events = [(i // 2, rng.randrange(15), rng.choice(props)) for i in range(150)]
    events += [(1000 + i, 100 + i, text) for i, text in enumerate(PROPS)]
    return {
        "orders": _table(
            [(order, rng.choice([*range(15), None])) for order in range(40)],
            o_orderkey=LONG,
            o_custkey=LONG,
        ),
        "lineitem": _table(
            _add_nulls_and_duplicates(rng, line_items, nullable=[1, 2]),
            l_orderkey=LONG,
            l_partkey=LONG,
            l_quantity=REAL,
            l_linenumber=LONG,
        ),
        "events": _table(
            _add_nulls_and_duplicates(rng, events, nullable=[1]),
            event_id=LONG,
            user_id=LONG,
            props=TEXT,
        ),
    }
