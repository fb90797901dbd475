"""Exports of the user-song matrix, labelled with the original IDs on both axes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.matrix import wide_matrix
from segue.schema import USER_SONG_KEY
from segue.session import run_concurrently
from segue.sources.exports import write_parquet
from segue.sources.versions import VersionedFolder

FOUND = "found"
UNKNOWN_USER = "unknown_user"
UNKNOWN_SONG = "unknown_song"
USERS_PER_SHEET = 100_000


class MatrixExport:
    """Sparse matrix export: user IDs, song IDs and positive cells. All other cells are 0."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._versions = VersionedFolder(spark, root)

    def write(self, interactions: DataFrame) -> None:
        """Atomically publish the cell, user ID and song ID tables as a new version."""
        latest = self._versions.latest()
        staging_dir = self._versions.draft()
        cells = write_parquet(
            interactions.select(*USER_SONG_KEY, "play_count"), f"{staging_dir}/cells"
        )
        axes = {
            f"{staging_dir}/{key}s": cells.select(key).distinct()
            for key in USER_SONG_KEY
        }
        write_tasks = [
            partial(axis.write.parquet, folder) for folder, axis in axes.items()
        ]
        run_concurrently(cells.sparkSession, *write_tasks)
        self._versions.publish(latest, [staging_dir])

    def look_up(self, pairs: DataFrame) -> DataFrame:
        """Return the ``outcome`` and ``play_count`` for each distinct, non-null user-song pair.

        The play count is null if either ID is unknown.
        """
        [folder] = self._versions.current().folders
        read_parquet = self._versions.spark.read.parquet
        joined = (
            pairs.select(USER_SONG_KEY)
            .dropna()
            .distinct()
            .join(read_parquet(f"{folder}/cells"), USER_SONG_KEY, "left")
        )
        for key in USER_SONG_KEY:
            axis = read_parquet(f"{folder}/{key}s").withColumn(
                f"has_{key}", F.lit(True)
            )
            joined = joined.join(axis, key, "left")
        outcome = (
            F.when(F.col("has_user_id").isNull(), UNKNOWN_USER)
            .when(F.col("has_song_id").isNull(), UNKNOWN_SONG)
            .otherwise(FOUND)
        )
        play_count = F.when(outcome == FOUND, F.zeroifnull("play_count"))
        return joined.select(
            *USER_SONG_KEY, outcome.alias("outcome"), play_count.alias("play_count")
        )


def write_matrix_sheets(
    interactions: DataFrame, output_path: str, users_per_sheet: int = USERS_PER_SHEET
) -> None:
    """Write the dense matrix to ``output_path/sheets`` as CSV text for spreadsheets.

    The output is partitioned by ``block`` (song range) and ``stripe`` (user range). Each partition
    is a single file with a header row of song IDs.
    """
    matrix = wide_matrix(interactions)
    is_first_row = F.col("user_idx") % users_per_sheet == 0
    header = F.concat_ws(",", F.lit("user_id"), F.col("song_ids").cast("array<string>"))
    row = F.concat_ws(",", "user_id", F.col("plays").cast("array<string>"))
    partition_cols = ["block", "stripe"]
    (
        matrix.withColumn("stripe", F.floor(F.col("user_idx") / users_per_sheet))
        .select(
            *partition_cols,
            "user_idx",
            F.concat_ws("\n", F.when(is_first_row, header), row).alias("lines"),
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "user_idx")
        .drop("user_idx")
        .write.mode("overwrite")
        .partitionBy(partition_cols)
        .text(f"{output_path}/sheets")
    )
