"""Validation of play events and their aggregation into interactions.

An event has four required columns and any number of extra columns. Deduplication compares all
columns, including the extras, so two rows that differ in any column count as separate plays.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from segue.functions.csv_text import parse_integer, parse_timestamp
from segue.functions.names import column_named
from segue.operators.large_logs import (
    find_skewed_pairs,
    has_supported_types,
    sum_distinct_plays,
)
from segue.schema import USER_SONG_KEY, REQUIRED_COLUMNS
from segue.sources.scratch import materialize

NUMERIC_COLUMNS = ("user_id", "song_id", "play_count")
COPIES_COLUMN = "_copies"
# Logs with up to this many events are aggregated in the JVM to avoid Python worker startup cost.
FEW_EVENTS = 200_000

# Provenance tags.
ORIGINAL = "original"
SYNTHETIC = "synthetic"

# The validation rules, in the order in which they are checked.
MISSING_COLUMN = "missing_column"
MISSING_VALUE = "missing_value"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
COUNT_NOT_POSITIVE = "count_not_positive"
VALIDATION_RULES = (
    MISSING_COLUMN,
    MISSING_VALUE,
    BAD_DATE,
    BAD_NUMBER,
    COUNT_NOT_POSITIVE,
)


class InvalidEventsError(ValueError):
    """Strict validation failed. ``rule`` is the first violated rule in ``VALIDATION_RULES``."""

    def __init__(self, rule: str, detail: str) -> None:
        super().__init__(f"{rule}: {detail}")
        self.rule = rule


def require_columns(columns: Iterable[str], source: str = "the input") -> None:
    """Raise if any required columns are missing, listing them in sorted order."""
    missing_columns = sorted(set(REQUIRED_COLUMNS).difference(columns))
    if missing_columns:
        raise InvalidEventsError(
            MISSING_COLUMN, f"{source} lacks {', '.join(missing_columns)}"
        )


def raise_on_first_violation(rows: DataFrame, violation: Column) -> None:
    """Raise for the first rule, in validation order, reported by ``violation``. Uses one pass."""
    violation_counts = rows.agg(
        *(F.count_if(violation == rule).alias(rule) for rule in VALIDATION_RULES)
    ).first()
    for rule in VALIDATION_RULES:
        if violation_counts[rule]:
            raise InvalidEventsError(rule, f"broken by {violation_counts[rule]} row(s)")


def cast_events(
    rows: DataFrame,
    parse_time: Callable[[Column], Column] = parse_timestamp,
    violation_column: str = "problem",
) -> DataFrame:
    """Cast the required columns and add a column with each row's first violated rule."""
    last_played = F.col("last_played")
    if isinstance(rows.schema["last_played"].dataType, StringType):
        last_played = parse_time(last_played)
    typed_events = rows.withColumns(
        {
            **{
                name: parse_integer(F.col(name).cast("string"))
                for name in NUMERIC_COLUMNS
            },
            "last_played": last_played.cast("timestamp_ntz"),
            violation_column: F.when(_any_null(REQUIRED_COLUMNS), MISSING_VALUE),
        }
    )
    violation = (
        F.when(F.col("last_played").isNull(), BAD_DATE)
        .when(_any_null(NUMERIC_COLUMNS), BAD_NUMBER)
        .when(F.col("play_count") <= 0, COUNT_NOT_POSITIVE)
    )
    return typed_events.withColumn(
        violation_column, F.coalesce(violation_column, violation)
    )


def rejection_reason() -> Column:
    """Return the first rule that a typed event violates, or null if it is valid."""
    return F.when(_any_null(REQUIRED_COLUMNS), MISSING_VALUE).when(
        F.col("play_count") <= 0, COUNT_NOT_POSITIVE
    )


def is_valid() -> Column:
    """Check that ``rejection_reason`` is null, in a form that allows Parquet predicate pushdown."""
    return ~_any_null(REQUIRED_COLUMNS) & (F.col("play_count") > 0)


def is_original() -> Column:
    return F.col("data_origin") == ORIGINAL


def filter_valid_events(events: DataFrame) -> DataFrame:
    require_columns(events.columns)
    return events.filter(is_valid())


def invalid_events(events: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with ``reason`` and ``missing_columns`` added."""
    require_columns(events.columns)
    null_column_names = [
        F.when(F.col(name).isNull(), name) for name in sorted(REQUIRED_COLUMNS)
    ]
    return events.filter(~is_valid()).withColumns(
        {
            "reason": rejection_reason(),
            "missing_columns": F.nullif(
                F.concat_ws(",", *null_column_names), F.lit("")
            ),
        }
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Return the valid events with exact duplicates removed."""
    return filter_valid_events(events).distinct()


def clean_events_with_counts(
    events: DataFrame, count_column: str = COPIES_COLUMN
) -> DataFrame:
    """Return the deduplicated valid events, each with its number of occurrences."""
    grouped = filter_valid_events(events).groupBy(*map(column_named, events.columns))
    return grouped.agg(F.count("*").alias(count_column))


def sum_plays(events: DataFrame) -> DataFrame:
    """Compute total plays and latest play per user and song, without validating or deduplicating."""
    return events.groupBy(USER_SONG_KEY).agg(
        F.sum("play_count").alias("play_count"),
        F.max("last_played").alias("last_played"),
    )


def to_interactions(events: DataFrame) -> DataFrame:
    """Build the core interactions table from the clean events, with one row per user and song."""
    return aggregate_event_log(
        events, lambda df: sum_plays(clean_events(df)), sum_distinct_plays
    )


def aggregate_event_log(
    events: DataFrame,
    aggregate_rows: Callable[[DataFrame], DataFrame],
    aggregate_blocks: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Aggregate per user and song, using whichever of two equivalent strategies shuffles less.

    A file-backed log is counted first and, if large, processed with ``aggregate_blocks``. Only the
    few skewed pairs with too many events for one block then use ``aggregate_rows``, which
    distributes them across all tasks.
    """
    supports_blocks = (
        not events.isStreaming and has_supported_types(events) and events.inputFiles()
    )
    row_count = events.count() if supports_blocks else 0
    if row_count <= FEW_EVENTS:
        return aggregate_rows(events)
    valid_events = filter_valid_events(events)
    skewed_pairs = find_skewed_pairs(valid_events)
    if skewed_pairs.isEmpty():
        return aggregate_blocks(valid_events, row_count)
    skewed_events, other_events = (
        valid_events.join(F.broadcast(skewed_pairs), USER_SONG_KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate_rows(skewed_events).unionByName(
        aggregate_blocks(other_events, row_count)
    )


def merge_new_plays(interactions: DataFrame, new_plays: DataFrame) -> DataFrame:
    """Merge a small batch of plays into ``interactions``, re-aggregating only the affected pairs."""
    affected_rows = interactions.join(
        new_plays, USER_SONG_KEY, "left_semi"
    ).unionByName(new_plays)
    return interactions.join(new_plays, USER_SONG_KEY, "left_anti").unionByName(
        sum_plays(affected_rows)
    )


def rows_of_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Filter rows to the given users and materialize the result.

    Materializing also discards the join's partitioning by user. Downstream stages would otherwise
    inherit it and process the most active user's entire history in a single task.
    """
    user_ids = materialize(users.select("user_id").distinct(), "users")
    return materialize(rows.join(user_ids, "user_id", "left_semi"), "rows-of-users")


def exclude_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the given users' rows. Rows with a null ``user_id`` are kept."""
    return rows.join(users.select("user_id").distinct(), "user_id", "left_anti")


def union_sources(*sources: DataFrame, default_origin: str = ORIGINAL) -> DataFrame:
    """Union event tables by column name, adding a default ``data_origin`` to tables that lack it."""
    tagged_sources = [
        (
            source
            if "data_origin" in source.columns
            else source.withColumn("data_origin", F.lit(default_origin))
        )
        for source in sources
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_sources,
    )


def _any_null(names: Iterable[str]) -> Column:
    return reduce(
        lambda left, right: left | right, (F.col(name).isNull() for name in names)
    )
