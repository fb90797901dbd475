"""Adapters from other logs to the interactions schema, so the model can recommend any item type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.functions.numeric import is_finite
from segue.schema import USER_SONG_KEY

# Spark's JSON parser is lenient by default; these options enforce standard JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def purchase_interactions(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Sum the whole units purchased per customer (as ``user_id``) and part (as ``song_id``)."""
    quantity = F.col("l_quantity")
    valid_line_items = lineitem.filter(
        F.col("l_partkey").isNotNull() & (quantity >= 1) & is_finite(quantity)
    )
    valid_orders = orders.filter(F.col("o_custkey").isNotNull())
    return (
        valid_line_items.distinct()
        .join(valid_orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy(
            F.col("o_custkey").alias("user_id"), F.col("l_partkey").alias("song_id")
        )
        .agg(F.sum(F.floor(quantity)).alias("play_count"))
    )


def activity_interactions(activity: DataFrame, item_field: str = "k") -> DataFrame:
    """Count each distinct row as one play of the integer id at ``item_field`` in the ``props`` JSON."""
    # Wrap in an array: the parser ignores trailing content after a top-level value, but not after
    # an array element.
    wrapped_json = F.concat(F.lit("["), F.col("props"), F.lit(",null]"))
    parsed = F.from_json(
        wrapped_json, f"array<struct<`{item_field}` long>>", _STRICT_JSON_OPTIONS
    )
    item_id = F.when(F.array_size(parsed) == 2, F.get(parsed, 0)[item_field])
    return (
        activity.filter(F.col("user_id").isNotNull())
        .distinct()
        .groupBy("user_id", item_id.alias("song_id"))
        .agg(F.count("*").alias("play_count"))
        .dropna(subset=USER_SONG_KEY)
    )
