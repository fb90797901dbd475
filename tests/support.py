"""Test helpers for building small DataFrames and comparing results."""

import itertools
import math
import random
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segue.sources.tables import literal_table

PLAYS_SCHEMA = "user_id long, song_id long, play_count long, last_played timestamp_ntz"
DEFAULT_DATE = datetime(2024, 1, 1)


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a flat DDL schema string."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return literal_table(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def plays_table(spark, plays):
    """Create an events or interactions DataFrame from a ``{(user, song): play_count}`` mapping."""
    rows = [(user, song, count, DEFAULT_DATE) for (user, song), count in plays.items()]
    return table(spark, PLAYS_SCHEMA, rows)


def random_plays(seed, users=30, songs=25, heavy_users=3):
    """Generate sparse play counts with many ties, a popular song, heavy users and negative IDs."""
    rng = random.Random(seed)
    catalog = range(-3, songs - 3)
    plays = {}
    for user in range(-2, users - 2):
        history_size = (
            rng.randint(songs // 2, songs - 1)
            if user < heavy_users - 2
            else rng.randint(1, 4)
        )
        popular_songs = [7] if rng.random() < 0.4 else []
        plays |= {
            (user, song): rng.randint(1, 3)
            for song in rng.sample(catalog, history_size) + popular_songs
        }
    return plays | {(10**10, songs + 5): 2}


def collect_rows(df, columns=None):
    """Return the rows of a DataFrame or an Arrow table as tuples."""
    arrow_table = df if isinstance(df, pa.Table) else df.toArrow()
    values = [
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    ]
    return list(zip(*values, strict=True))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal regardless of order, applying the tolerance to floats only."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows),
            key=_non_float_sort_key,
        )
        for rows in (actual, expected)
    )
    assert list(map(_non_float_sort_key, actual)) == list(
        map(_non_float_sort_key, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )


def assert_matches_sql(result, sql, data_dir, all_columns=False):
    """Assert that a result matches a DuckDB query on the columns that the query returns."""
    expected = run_sql(sql, data_dir)
    if all_columns:
        assert result.schema.names == expected.columns
    assert_same_rows(collect_rows(result, expected.columns), expected.fetchall())


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def add_file(data_dir, name, arrow_table):
    """Write an Arrow table as a new Parquet part file in the named table's directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


@contextmanager
def session_conf(spark, settings):
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


@contextmanager
def stop_at(owner, name, call=1, raises=Stopped):
    """Inject a failure into the given call to ``owner.name`` and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped("stopped for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_nth_call), pytest.raises(
        raises, match="stopped for"
    ):
        yield


def _non_float_sort_key(row):
    return repr(["float" if isinstance(value, float) else value for value in row])
