"""Data quality audit for events: duplicates, repeated user-song pairs and missing values.

The audit aggregates in two stages: clean rows are counted per user and song, then those counts
are summed. Both stages use partial aggregation before the shuffle, so skewed keys add no cost.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from segue.functions.names import column_named, unique_column_name
from segue.functions.numeric import total
from segue.operators.events import (
    COPIES_COLUMN,
    ORIGINAL,
    clean_events_with_counts,
    is_original,
    is_valid,
    aggregate_event_log,
)
from segue.operators.large_logs import sum_distinct_plays
from segue.schema import USER_SONG_KEY
from segue.sources.tables import literal_table

EXPANDED = "expanded"
SCOPES = (EXPANDED, ORIGINAL)
AUDIT_COLUMNS = (
    "raw_rows",
    "clean_rows",
    "exact_duplicates_removed",
    "rows_in_repeated_pairs",
    "missing_values",
)


def pair_audit_aggregates(
    missing_count: Column, copies_col: str = COPIES_COLUMN
) -> list[Column]:
    """Return audit aggregates for one user-song pair, given clean rows with ``copies_col``."""
    return [
        F.sum(copies_col).alias("raw_rows"),
        F.count("*").alias("clean_rows"),
        F.sum(F.col(copies_col) * missing_count).alias("missing_values"),
    ]


def audit_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up per-pair counts into ``AUDIT_COLUMNS``."""
    raw = F.col("raw_rows")
    clean = F.col("clean_rows")
    exprs = (raw, clean, raw - clean, F.when(clean > 1, clean), F.col("missing_values"))
    return [
        total(expr).alias(name) for expr, name in zip(exprs, AUDIT_COLUMNS, strict=True)
    ]


def aggregate_interactions_with_audit(events: DataFrame) -> DataFrame:
    """Compute interactions and their per-pair audit counts in a single pass."""
    copies_col = unique_column_name(events, COPIES_COLUMN)
    missing_count = _count_missing_cells(events)

    def aggregate_rows(df: DataFrame) -> DataFrame:
        return (
            clean_events_with_counts(df, copies_col)
            .groupBy(USER_SONG_KEY)
            .agg(
                F.sum("play_count").alias("play_count"),
                F.max("last_played").alias("last_played"),
                *pair_audit_aggregates(missing_count, copies_col),
            )
        )

    return aggregate_event_log(
        events, aggregate_rows, partial(sum_distinct_plays, missing=missing_count)
    )


def audit_by_scope(events: DataFrame) -> DataFrame:
    """Audit all events and original events separately, including rejected row counts."""
    audits = (
        explode_scopes(clean_events_with_counts(events))
        .groupBy("scope", *USER_SONG_KEY)
        .agg(*pair_audit_aggregates(_count_missing_cells(events)))
        .groupBy("scope")
        .agg(*audit_aggregates())
    )
    rejected_counts = (
        explode_scopes(events.filter(~is_valid()))
        .groupBy("scope")
        .agg(F.count("*").alias("rejected_rows"))
    )
    return (
        fill_missing_labels(rejected_counts, "scope", SCOPES)
        .join(audits, "scope", "left")
        .fillna(0)
    )


def explode_scopes(events: DataFrame) -> DataFrame:
    """Explode each event into one row per ``scope`` it belongs to."""
    scopes = F.when(is_original(), F.lit(list(SCOPES))).otherwise(F.lit([EXPANDED]))
    return events.withColumn("scope", F.explode(scopes))


def fill_missing_labels(
    report: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label, with nulls for labels missing from ``report``."""
    label_rows = [{key: label} for label in labels]
    return literal_table(report.sparkSession, label_rows, f"{key} string").join(
        report, key, "left"
    )


def _count_missing_cells(events: DataFrame) -> Column:
    def is_missing(field: StructField) -> Column:
        column = column_named(field.name)
        if isinstance(field.dataType, StringType):
            return column.isNull() | (column == "")
        return column.isNull()

    return sum(is_missing(field).cast("int") for field in events.schema)
