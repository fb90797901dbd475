"""Tests for the physical plan properties that scalability depends on."""

import io
import re
import threading
from contextlib import redirect_stdout
from statistics import median
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from segue.queries.events import aggregate_interactions
from segue.queries.experiments import parameter_sweep
from segue.queries.recommendations import answer_requests
from segue.queries.uploads import load_event_files
from segue.recommend.scoring import expand_candidates
from segue.similarity.vectors import add_dots
from segue.sources.scratch import materialize
from tests.support import collect_rows, session_conf

LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_filters_are_pushed_down_and_partial_aggregation_precedes_each_shuffle(
    spark, data_root
):
    plan = explain_plan(aggregate_interactions(spark, f"{data_root}/sf0.001"))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*GreaterThan\(play_count,0\)", plan
    )
    assert re.findall(r"Exchange \(\d+\)\s+\+- (\w+)", plan) == ["HashAggregate"] * 2


def test_core_jobs_avoid_python_udfs_and_cross_joins(spark, data_root):
    plans = []
    original_write = DataFrameWriter.parquet
    stdout_lock = threading.Lock()

    def explain_and_write(writer, *args, **kwargs):
        with stdout_lock:
            plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
        for query in (load_event_files, answer_requests, parameter_sweep):
            query(spark, f"{data_root}/sf0.001")
    all_plans = "".join(plans)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|ExistingRDD", all_plans
    )
    assert re.search(r"row_number\(\), 4, Partial", all_plans)


def test_skewed_song_is_split_across_tasks_when_neighbors_are_not_broadcast(spark):
    song = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("song_id")
    history = materialize(
        spark.range(80_000).select(F.col("id").alias("user_id"), song), "history"
    )
    neighbors = spark.range(80_000).selectExpr(
        "id song_id", "id + 1 neighbor_id", "1d similarity"
    )
    with session_conf(spark, LARGE_DATA_CONF):
        candidates = expand_candidates(history, neighbors).withColumn(
            "task", F.spark_partition_id()
        )
        sizes = collect_rows(
            candidates.groupBy("task").agg(F.count("user_id").alias("rows")), ["rows"]
        )
    assert max(sizes) < (80_000 / 6,)


def shuffle_reads(node):
    """Yield the bytes read per task for each shuffle in an executed plan."""
    name = node.nodeName()
    if name == "AQEShuffleRead":
        partition_specs = node.partitionSpecs().mkString(" ")
        yield [int(size) for size in re.findall(r"(\d+)\)+(?: |$)", partition_specs)]
        yield from shuffle_reads(node.child().plan())
    elif name.endswith("QueryStage"):
        if name == "ShuffleQueryStage":
            yield list(node.mapStats().get().bytesByPartitionId())
        yield from shuffle_reads(node.plan())
    else:
        for index in range(node.children().size()):
            yield from shuffle_reads(node.children().apply(index))


def test_dot_product_lookup_splits_skewed_item_across_tasks(spark):
    # Item 0 has the most cells (a third of the total) but the smallest norm.
    is_hot_item = F.col("id") % 3 == 0
    cells = spark.range(300_000, numPartitions=16).select(
        F.when(is_hot_item, 0).otherwise(F.col("id")).alias("item"),
        F.floor(F.col("id") / 3).alias("feature"),
        F.when(is_hot_item, 1.0).otherwise(1000.0).alias("value"),
    )
    pairs = spark.range(1, 300_000, 3, 16).selectExpr(
        "id AS item", "id * 0 AS other", "1d AS dot"
    )
    with session_conf(spark, LARGE_DATA_CONF):
        dots = add_dots(pairs, cells).agg(F.min("dot"), F.max("dot"), F.count("*"))
        assert dots.collect() == [(1001.0, 1001.0, 100_000)]
        reads = list(
            shuffle_reads(dots._jdf.queryExecution().executedPlan().executedPlan())
        )
    max_task_bytes = max(map(max, reads))
    assert len(reads) >= 6 and max_task_bytes <= 3 * max(map(median, reads))
