"""Pseudonymized export of listening history for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.hashing import hmac_sha256
from segue.operators.events import exclude_users
from segue.operators.popularity import compute_song_totals
from segue.sources.exports import write_parquet
from segue.sources.scratch import materialize


def export_pseudonymized_history(
    interactions: DataFrame,
    erasures: DataFrame,
    output_path: str,
    hmac_key: str,
    min_listeners: int = 5,
) -> DataFrame:
    """Overwrite ``output_path/release`` with pseudonymized interactions.

    User IDs are replaced with HMAC tokens and dates are truncated to the month. Erased users are
    excluded first, then songs with fewer than ``min_listeners`` listeners are suppressed to limit
    re-identification. Rows are repartitioned and sorted by token and song so that their order does
    not leak the user IDs.
    """
    retained = materialize(exclude_users(interactions, erasures), "interactions")
    eligible_songs = compute_song_totals(retained).filter(
        F.col("listeners") >= min_listeners
    )
    pseudonymized = retained.join(
        materialize(eligible_songs, "common-songs"), "song_id", "left_semi"
    ).select(
        hmac_sha256(hmac_key, F.col("user_id").cast("string")).alias("user_token"),
        "song_id",
        "play_count",
        F.trunc(F.to_date("last_played"), "month").alias("last_played_month"),
    )
    sort_cols = ["user_token", "song_id"]
    return write_parquet(
        pseudonymized.repartition(*sort_cols).sortWithinPartitions(sort_cols),
        f"{output_path}/release",
    )
