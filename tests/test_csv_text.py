"""Test CSV parsing against Python's standard library. The malformed values are synthetic."""

import csv
import io
from datetime import datetime
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segue.functions.csv_text import parse_integer, parse_timestamp, split_fields
from segue.sources.exports import read_csv, write_csv
from segue.sources.scratch import scratch_path
from tests.support import assert_same_rows, table

fast_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
NUMBERS = st.from_regex(
    r"[+-]?[0-9]{1,21}(\.[0-9]{1,21})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)
NOTES = st.text('a ,"\\#\r\n\té\0\ufeff', max_size=4)
WALL_CLOCK_TIMES = st.datetimes().map(lambda time: time.replace(fold=0))


def apply(spark, column_fn, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


@fast_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=2, max_size=5), min_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(spark, split_fields, buffer.getvalue().splitlines()) == records


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '1,"' + 'a"",' * 50_000 + '",2'
    assert apply(spark, split_fields, [line]) == [["1", 'a",' * 50_000, "2"]]


@fast_hypothesis_settings
@given(st.lists(NUMBERS, min_size=30, max_size=40))
def test_parse_integer_truncates_toward_zero_without_precision_loss(spark, texts):
    truncated = [int(Decimal(text)) for text in texts]
    expected = [value if -(2**63) <= value < 2**63 else None for value in truncated]
    assert apply(spark, parse_integer, texts) == expected


def test_parse_integer_edge_cases(spark):
    cases = {
        " +3 ": 3,
        "-2.7": -2,
        **{
            "2.": 2,
            ".5": 0,
            "-.5e1": -5,
            "2.e1": 20,
            ".": None,
            "-.e1": None,
            "1.2.": None,
        },
        "0.99999999999999999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
        **dict.fromkeys(
            ["9223372036854775808", "1e99999999999", "three", "--1", "1 2", "0x1F"]
        ),
        **dict.fromkeys(["1d", "\t1", "1\r", "٣", "Infinity", " ", None]),
    }
    assert apply(spark, parse_integer, cases) == list(cases.values())


def test_parse_timestamp_accepts_only_valid_iso_timestamps(spark):
    cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "1500-01-01 23:59:59": datetime(1500, 1, 1, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-1", "2024-01-01 24:00:00", "2024-01-01 10:00:60"]
        ),
        **dict.fromkeys(["2024-01-01 10:00", "2024-01-01T10:00:00Z", "0000-01-01"]),
        **dict.fromkeys(["2024", "today"]),
    }
    assert apply(spark, parse_timestamp, cases) == list(cases.values())


@fast_hypothesis_settings
@given(st.lists(st.tuples(st.none() | NOTES, WALL_CLOCK_TIMES), min_size=40))
def test_csv_export_round_trips(spark, rows):
    df = table(spark, "note string, at timestamp_ntz", rows)
    path = scratch_path(spark, "csv")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, df.schema), rows)
