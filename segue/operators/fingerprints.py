"""File and dataset fingerprints for verifying which data a run processed."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.functions.hashing import row_digest
from segue.sources.scratch import materialize

# Columns included in a logged event's digest, in hashing order.
EVENT_DIGEST_COLUMNS = (
    "user_id",
    "song_id",
    "play_count",
    "last_played",
    "received_at",
    "data_origin",
)


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's size, SHA-256 and the lowest ``file_id`` with identical ``content``.

    ``sha256_lf`` is computed after normalizing CRLF to LF, since line endings vary by platform.
    """
    content = F.col("content").cast("binary")
    normalized_content = F.replace(content.cast("string"), F.lit("\r\n"), F.lit("\n"))
    digests = materialize(
        files.select(
            "file_id",
            F.octet_length(content).cast("long").alias("size_bytes"),
            F.sha2(content, 256).alias("sha256"),
            F.sha2(normalized_content, 256).alias("sha256_lf"),
        ),
        "digests",
    )
    first_file_ids = digests.groupBy("sha256").agg(
        F.min("file_id").alias("first_file_id")
    )
    joined = digests.join(materialize(first_file_ids, "first-files"), "sha256", "left")
    return joined.select(*digests.columns, "first_file_id")


def compute_daily_digests(
    events: DataFrame, columns: Sequence[str] = EVENT_DIGEST_COLUMNS
) -> DataFrame:
    """Compute the row count and an order-independent sum of row digests per arrival date."""
    digest = row_digest([events.schema[name] for name in columns])
    return events.groupBy(F.to_date("received_at").alias("received_on")).agg(
        F.count("*").alias("row_count"), F.sum(digest).cast("string").alias("digest")
    )


def dataset_sha256(table: DataFrame) -> str:
    """Compute a SHA-256 for a table of any size, ignoring row order, column order and file layout."""
    row_count, digest_sum = table.agg(
        F.count("*"), F.sum(whole_row_digest(table))
    ).first()
    return sha256_of_totals(table.columns, row_count, int(digest_sum or 0))


def whole_row_digest(table: DataFrame) -> Column:
    """Return a per-row digest of all columns, sorted by column name."""
    return row_digest(sorted(table.schema, key=lambda field: field.name))


def sha256_of_totals(columns: Sequence[str], row_count: int, digest_sum: int) -> str:
    """Compute ``dataset_sha256`` from a precomputed row count and sum of ``whole_row_digest``."""
    return hashlib.sha256(
        f"{','.join(sorted(columns))}|{row_count}|{digest_sum}".encode()
    ).hexdigest()
