"""Parse uploaded CSV files, each with its own header, into one table of numbered lines.

Spark's CSV reader applies one schema to all files. Uploads differ in column order and extra
columns, and are accepted or rejected individually, so each line is parsed using its file's header.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segue.functions.csv_text import (
    first_line,
    missing_to_null,
    split_fields,
    split_lines,
)
from segue.schema import REQUIRED_COLUMNS
from segue.session import spread
from segue.sources.filesystem import list_file_paths
from segue.sources.scratch import materialize
from segue.sources.tables import file_stream

OPTIONAL_COLUMNS = ("data_origin", "note")

_SOURCE_PATH = "_metadata.file_path"
_SOURCE_TIME = "_metadata.file_modification_time"


@dataclass(frozen=True)
class Uploads:
    """A set of uploaded files.

    Attributes:
        files: One row per file, including empty files: ``file_id``, ``file_name``, ``received_at``
            and ``header`` (an array of column names).
        lines: One row per data line: ``file_id``, ``row_no`` (1-based), the required and optional
            columns as strings, and ``extras`` (all fields outside the required columns).
            Missing values are null.
    """

    files: DataFrame
    lines: DataFrame


def uploads_from_table(event_files: DataFrame) -> Uploads:
    """Parse uploads from a table with one file per row and its contents in ``csv_text``."""
    csv_text = F.col("csv_text")
    files = event_files.withColumn("header_line", first_line(csv_text))
    files = files.withColumn("header", _parse_header(F.col("header_line")))
    lines = (
        files.select(
            "file_id", _column_positions(), split_lines(csv_text).alias("lines")
        )
        .select("file_id", "layout", F.posexplode("lines").alias("row_no", "line"))
        .filter(F.col("row_no") > 0)
    )
    # Repartition the lines before parsing so that a large file doesn't cause a straggler task.
    lines = spread(lines, "file_id", "row_no")
    return Uploads(
        files.select("file_id", "file_name", "received_at", "header"),
        _map_fields_to_columns(lines),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively. ``file_name`` is the path, and ``file_id`` is its stable hash."""
    paths = list_file_paths(spark.read.text(folder, recursiveFileLookup=True))
    return paths.select(_file_id("path"), _file_name("path"))


def uploads_from_folder(
    spark: SparkSession, folder: str, listed: DataFrame | None = None
) -> Uploads:
    """Parse the uploads in a folder, optionally limited to ``listed``, a subset of ``list_files``.

    Large files are split into blocks and read in parallel. Files older than the oldest selected
    file are skipped.
    """
    source = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    if listed is None:
        listed = list_files(spark, folder)
        raw_lines = _read_numbered_lines(source)
    else:
        file_mtimes = _read_binary_files(spark, folder).select(
            _file_id(_SOURCE_PATH), "modificationTime"
        )
        selected_files = file_mtimes.join(listed, "file_id", "left_semi")
        min_mtime = (
            selected_files.agg(F.min(F.unix_micros("modificationTime"))).first()[0] or 0
        )
        recent_lines = source.filter(
            F.col(_SOURCE_TIME) >= F.timestamp_micros(F.lit(min_mtime))
        )
        raw_lines = _read_numbered_lines(recent_lines).join(
            listed, "file_id", "left_semi"
        )
    raw_lines = materialize(raw_lines, "lines")
    file_window = Window.partitionBy("file_id").orderBy("block")
    blocks = materialize(
        raw_lines.groupBy("file_id", "received_at", "block")
        .agg(
            F.count("*").alias("size"),
            F.min("serial").alias("first_serial"),
            F.min_by("line", "serial").alias("first_line"),
        )
        .withColumn("lines_before", F.sum("size").over(file_window) - F.col("size"))
        .withColumn("header_line", F.first("first_line").over(file_window))
        .withColumn("header", _parse_header(F.col("header_line"))),
        "blocks",
    )
    offset = (F.col("lines_before") - F.col("first_serial")).alias("offset")
    lines = (
        raw_lines.join(
            blocks.select("file_id", "block", offset, _column_positions()),
            ["file_id", "block"],
        )
        .withColumn("row_no", F.col("serial") + F.col("offset"))
        .filter(F.col("row_no") > 0)
    )
    files = listed.join(
        blocks.filter(F.col("lines_before") == 0), "file_id", "left"
    ).select(
        "file_id",
        "file_name",
        "received_at",
        _parse_header(F.col("header_line")).alias("header"),
    )
    return Uploads(files, _map_fields_to_columns(lines))


def file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and binary ``content`` for each non-empty file."""
    files = _read_binary_files(spark, folder)
    return files.select(_file_id(_SOURCE_PATH), _file_name(_SOURCE_PATH), "content")


def stream_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder with one row per non-empty file, as expected by ``uploads_from_table``."""
    files = file_stream(spark).text(folder, wholetext=True, recursiveFileLookup=True)
    csv_text = F.col("value").alias("csv_text")
    return files.select(
        _file_id(_SOURCE_PATH), _file_name(_SOURCE_PATH), _received_at(), csv_text
    )


def _read_numbered_lines(source: DataFrame) -> DataFrame:
    """Return the non-empty lines of text files. ``serial`` increments within each ``block``."""
    lines = source.select(
        _file_id(_SOURCE_PATH),
        F.col("_metadata.file_block_start").alias("block"),
        _received_at(),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines.filter(F.col("line") != "").withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _file_name(uri_col: str) -> Column:
    # Normalize local paths: file listings use file:///a, while row metadata uses file:/a.
    return F.regexp_replace(uri_col, r"\A(\w+):///", "$1:/").alias("file_name")


def _file_id(uri_col: str) -> Column:
    return F.xxhash64(_file_name(uri_col)).alias("file_id")


def _received_at() -> Column:
    return F.col(_SOURCE_TIME).cast("timestamp_ntz").alias("received_at")


def _parse_header(line: Column) -> Column:
    return F.coalesce(split_fields(line), F.array().cast("array<string>"))


def _column_positions() -> Column:
    """Return the header index of each known column (-1 if absent) and of all extra columns."""
    positions = {
        name: (F.array_position("header", name) - 1).cast("int")
        for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    }
    all_positions = F.transform("header", lambda _, index: index)
    extra_positions = F.array_except(
        all_positions, F.array([positions[name] for name in REQUIRED_COLUMNS])
    )
    position_cols = [position.alias(name) for name, position in positions.items()]
    return F.struct(*position_cols, extra_positions.alias("extras")).alias("layout")


def _map_fields_to_columns(lines: DataFrame) -> DataFrame:
    fields = F.transform(split_fields(F.col("line")), missing_to_null)
    return lines.withColumn("cells", fields).select(
        "file_id",
        F.col("row_no").cast("long"),
        *(
            F.get("cells", F.col(f"layout.{name}")).alias(name)
            for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
        ),
        F.transform("layout.extras", lambda position: F.get("cells", position)).alias(
            "extras"
        ),
    )
