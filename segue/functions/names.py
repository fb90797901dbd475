"""Helpers for column names that come from input data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a helper column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
