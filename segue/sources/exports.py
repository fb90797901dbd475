"""CSV, JSON and Parquet exports. Each overwrites existing output and round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segue.functions.names import column_named

# Multiline CSV files aren't splittable, so limit the number of rows per file.
ROWS_PER_CSV_FILE = 2_000_000

_NTZ = "timestamp_ntz"
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write CSV files with a header, encoding null as an empty field and empty strings as ``""``."""
    # Cast timestamps to strings so that fractional seconds are written only when nonzero.
    timestamp_casts = {
        name: column_named(name).cast("string")
        for name, dtype in frame.dtypes
        if dtype == _NTZ
    }
    frame.withColumns(timestamp_casts).write.options(
        **_CSV_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(folder, mode="overwrite")


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read files in the ``write_csv`` dialect, with LF or CRLF line endings, as string columns.

    Files can be split across tasks only if ``multiline`` is false, which requires that no field
    contains a line break.
    """
    # Spark's default nullValue would also read "" as null, so use a sentinel that matches no field.
    return spark.read.options(
        **_CSV_DIALECT,
        multiLine=multiline,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    ).csv(path)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, selecting and casting the schema's columns by name."""
    raw_df = read_csv_text(spark, folder)
    return raw_df.select(
        [column_named(field.name).cast(field.dataType) for field in schema]
    )


def write_json(frame: DataFrame, folder: str) -> DataFrame:
    """Write one JSON object per row and return a DataFrame that reads the output."""
    frame.write.json(folder, mode="overwrite", ignoreNullFields=False)
    return frame.sparkSession.read.schema(frame.schema).json(folder, mode="FAILFAST")


def write_parquet(
    frame: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads the output."""
    frame.write.parquet(folder, mode="overwrite", partitionBy=partition_by)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(folder)
        .select(frame.columns)
    )
