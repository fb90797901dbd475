"""Queries on the uploaded CSV files in ``event_files``."""

from pyspark.sql import DataFrame, SparkSession

from segue.operators.events import cast_events
from segue.operators.file_checks import build_required_field_report
from segue.operators.fingerprints import fingerprint_files
from segue.operators.quality import AUDIT_COLUMNS
from segue.plans.file_loading import UploadStore, validate_uploads
from segue.schema import REQUIRED_COLUMNS
from segue.sources.scratch import scratch_path
from segue.sources.tables import read_table
from segue.sources.uploads import Uploads, uploads_from_table


def scan_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data row into string columns, using the header of its own file."""
    return _load_uploads(spark, data_dir).lines.drop("extras")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and missing value counts for each file."""
    return build_required_field_report(_load_uploads(spark, data_dir))


def cast_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data row with typed values and its first validation error, if any."""
    typed = cast_events(_load_uploads(spark, data_dir).lines)
    return typed.select("file_id", "row_no", *REQUIRED_COLUMNS, "problem")


def validate_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result, with data quality metrics for accepted files."""
    return validate_uploads(_load_uploads(spark, data_dir)).select(
        "file_id", "verdict", *AUDIT_COLUMNS
    )


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted files and return the typed, deduplicated events."""
    store = UploadStore(spark, scratch_path(spark, "uploads"))
    store.load_table(read_table(spark, data_dir, "event_files"))
    return store.events().drop("extras")


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size, checksums and the id of the first file with identical content."""
    files = read_table(spark, data_dir, "event_files")
    return fingerprint_files(files.withColumnRenamed("csv_text", "content"))


def _load_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    return uploads_from_table(read_table(spark, data_dir, "event_files"))
