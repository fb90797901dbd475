"""File-level validation that accepts or rejects each upload as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.operators.events import (
    COPIES_COLUMN,
    MISSING_COLUMN,
    VALIDATION_RULES,
    InvalidEventsError,
    cast_events,
    require_columns,
)
from segue.operators.quality import (
    AUDIT_COLUMNS,
    audit_aggregates,
    pair_audit_aggregates,
)
from segue.schema import USER_SONG_KEY, REQUIRED_COLUMNS
from segue.sources.uploads import OPTIONAL_COLUMNS, Uploads

ACCEPTED = "accepted"


def build_required_field_report(uploads: Uploads) -> DataFrame:
    """Report header presence, null count and first null row per file and required column."""
    null_stats = uploads.lines.groupBy("file_id").agg(
        *(
            F.struct(
                F.count_if(F.col(name).isNull()).alias("rows"),
                F.min(F.when(F.col(name).isNull(), F.col("row_no"))).alias("first"),
            ).alias(name)
            for name in REQUIRED_COLUMNS
        )
    )
    column_reports = []
    for name in REQUIRED_COLUMNS:
        is_present = F.array_contains("header", name)
        column_reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                is_present.alias("is_present"),
                F.when(is_present, F.zeroifnull(f"{name}.rows")).alias("missing_rows"),
                F.when(is_present, F.col(f"{name}.first")).alias("first_missing_row"),
            )
        )
    file_stats = uploads.files.join(null_stats, "file_id", "left")
    return file_stats.select("file_id", F.inline(F.array(column_reports)))


def deduplicate_lines(uploads: Uploads) -> DataFrame:
    """Cast and deduplicate each file's lines, with the first ``row_no`` and a ``COPIES_COLUMN`` count."""
    return (
        cast_events(uploads.lines)
        .groupBy("file_id", *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS, "extras", "problem")
        .agg(F.min("row_no").alias("row_no"), F.count("*").alias(COPIES_COLUMN))
    )


def add_file_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each file, plus audit metrics for accepted files.

    ``lines`` is the output of ``deduplicate_lines``.
    """
    rules = F.lit(list(VALIDATION_RULES))
    null_extras_count = F.size("extras") - F.size(F.array_compact("extras"))
    file_audits = (
        lines.groupBy("file_id", *USER_SONG_KEY)
        .agg(
            *pair_audit_aggregates(null_extras_count),
            F.min(F.array_position(rules, F.col("problem"))).cast("int").alias("rule"),
        )
        .groupBy("file_id")
        .agg(*audit_aggregates(), F.get(rules, F.min("rule") - 1).alias("problem"))
    )
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    verdict = F.when(F.size(missing_columns) > 0, MISSING_COLUMN).otherwise(
        F.coalesce("problem", F.lit(ACCEPTED))
    )
    return files.join(file_audits, "file_id", "left").select(
        *files.columns,
        verdict.alias("verdict"),
        *(
            F.when(verdict == ACCEPTED, F.zeroifnull(name)).alias(name)
            for name in AUDIT_COLUMNS
        ),
    )


def require_accepted(verdicts: DataFrame) -> None:
    """Raise for the first rule, in validation order, that any file violates."""
    first_rejected = (
        verdicts.filter(F.col("verdict") != ACCEPTED)
        .orderBy(
            F.array_position(F.lit(list(VALIDATION_RULES)), F.col("verdict")),
            "file_name",
            "file_id",
        )
        .first()
    )
    if first_rejected is not None:
        require_columns(first_rejected.header, first_rejected.file_name)
        raise InvalidEventsError(
            first_rejected.verdict, f"broken by {first_rejected.file_name}"
        )


def select_accepted_events(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the deduplicated lines of accepted files as typed events, including extra fields."""
    accepted_files = verdicts.filter(F.col("verdict") == ACCEPTED)
    return lines.join(accepted_files, "file_id", "left_semi").select(
        "file_id", "row_no", *REQUIRED_COLUMNS, *OPTIONAL_COLUMNS, "extras"
    )
