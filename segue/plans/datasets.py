"""Jobs that load, validate, quarantine and store an event table, and publish it as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.functions.csv_text import (
    missing_to_null,
    parse_timestamp,
    parse_timestamp_as,
)
from segue.functions.names import column_named, unique_column_name
from segue.operators.events import (
    ORIGINAL,
    union_sources,
    cast_events,
    clean_events_with_counts,
    invalid_events,
    is_original,
    raise_on_first_violation,
    require_columns,
)
from segue.operators.quality import (
    EXPANDED,
    audit_aggregates,
    aggregate_interactions_with_audit,
)
from segue.operators.synthetic import FIRST_USER_ID, clustered_events
from segue.session import run_concurrently
from segue.sources.exports import read_csv, read_csv_text, write_csv, write_parquet
from segue.sources.scratch import materialize


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from Parquet as is, or from a ``.csv`` path with strict validation."""
    if path.lower().endswith(".csv"):
        return parse_events(read_event_csv(spark, path))
    return spark.read.parquet(path)


def read_event_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with identical headers as string columns, with null for missing values."""
    raw_df = read_csv_text(spark, path, multiline)
    require_columns(raw_df.columns, path)
    return raw_df.withColumns(
        {name: missing_to_null(column_named(name)) for name in raw_df.columns}
    )


def parse_events(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Cast rows to the event schema, raising ``InvalidEventsError`` if any row is invalid.

    Without a pattern, timestamps are parsed as for uploads, but fractional seconds are allowed.
    """
    require_columns(raw_df.columns)
    parse_time = partial(parse_timestamp, fractions=True)
    if time_pattern is not None:
        parse_time = partial(parse_timestamp_as, pattern=time_pattern)
    error_col = unique_column_name(raw_df, "problem")
    typed_df = materialize(cast_events(raw_df, parse_time, error_col), "typed")
    raise_on_first_violation(typed_df, F.col(error_col))
    return typed_df.drop(error_col)


def load_and_validate(
    spark: SparkSession, source: str | DataFrame, time_pattern: str | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Return deduplicated events, including extra columns, and their audit counts.

    ``source`` is a DataFrame or a CSV path. ``time_pattern`` is the Spark datetime pattern of
    ``last_played``, for non-ISO dates. Raises ``InvalidEventsError`` on invalid input.
    """
    raw_df = source if isinstance(source, DataFrame) else read_event_csv(spark, source)
    events = parse_events(raw_df, time_pattern)
    return (
        events.distinct(),
        aggregate_interactions_with_audit(events)
        .agg(*audit_aggregates())
        .first()
        .asDict(),
    )


def quarantine(events: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write invalid events and their rejection reasons to ``output/quarantine``.

    If ``strict``, raise after writing when any event was rejected.
    """
    rejected_df = write_parquet(invalid_events(events), f"{output}/quarantine")
    if strict:
        raise_on_first_violation(rejected_df, F.col("reason"))
    return rejected_df


def store_clean_events(events: DataFrame, output: str) -> DataFrame:
    """Write deduplicated valid events, with extra columns and ``copies``, to ``output/events``."""
    return write_parquet(clean_events_with_counts(events, "copies"), f"{output}/events")


def build_datasets(
    events: DataFrame, output: str, synthetic_users: int = 10, seed: int = 42
) -> dict[str, DataFrame]:
    """Add synthetic users with unused ids, and publish the original and expanded datasets."""
    offset_user_id = (
        F.col("user_id")
        - FIRST_USER_ID
        + _find_unused_id_start(events, synthetic_users)
    )
    synthetic_df = clustered_events(events.sparkSession, synthetic_users, seed)
    synthetic_df = synthetic_df.withColumn("user_id", offset_user_id)
    return publish_datasets(union_sources(events, synthetic_df), output)


def publish_datasets(events: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the ``original.csv`` and ``expanded.csv`` directories, and return them reloaded."""
    spark = events.sparkSession
    datasets = {ORIGINAL: events.filter(is_original()), EXPANDED: events}

    def write_and_reload(name: str) -> DataFrame:
        write_csv(datasets[name], f"{output}/{name}.csv")
        return read_csv(spark, f"{output}/{name}.csv", events.schema)

    tables = run_concurrently(
        spark, *(partial(write_and_reload, name) for name in datasets)
    )
    return dict(zip(datasets, tables, strict=True))


def publish_and_reload(events: DataFrame, output: str) -> DataFrame:
    """Publish the datasets and reload the expanded one as the batch job does, adding ``copies``.

    Extra columns are cast back to their original types.
    """
    publish_datasets(events, output)
    reloaded_df = read_events(events.sparkSession, f"{output}/{EXPANDED}.csv")
    typed_cols = [
        column_named(field.name).cast(field.dataType) for field in events.schema
    ]
    return clean_events_with_counts(reloaded_df, "copies").select(*typed_cols, "copies")


def _find_unused_id_start(events: DataFrame, count: int) -> int:
    """Return the first of ``count`` unused user ids: above existing ids, or below on overflow."""
    min_id, max_id = events.agg(F.min("user_id"), F.max("user_id")).first()
    if max_id is None or max_id + count < 2**63:
        return max((max_id or 0) + 1, FIRST_USER_ID)
    if min_id - count < -(2**63):
        raise ValueError(
            "the real user ids leave no room for synthetic ones at either end"
        )
    return min_id - count
