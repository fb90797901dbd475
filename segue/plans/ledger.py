"""The run ledger: one row per tracked run, with its settings, metrics, tags and output path."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segue.operators.run_history import FAILED, FINISHED, RUNNING
from segue.schema import SETTINGS_SCHEMA
from segue.settings import Settings
from segue.sources.keyed_table import KeyedTable
from segue.sources.tables import literal_table

LEDGER_SCHEMA = (
    "run_id string, experiment string, run_status string, "
    f"started_at timestamp_ntz, ended_at timestamp_ntz, {SETTINGS_SCHEMA}, "
    "run_tags map<string, string>, "
    "metric_log array<struct<metric_name string, metric_value double, logged_at timestamp_ntz>>, "
    "output_path string"
)


@dataclass
class ActiveRun:
    """A run in progress. Its ``metrics`` and ``tags`` are recorded when it ends."""

    run_id: str
    tags: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)


class RunLedger:
    """Persistent table of runs in ``LEDGER_SCHEMA``. See ``operators.run_history`` for reports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._table = KeyedTable(spark, root, ["run_id"])
        self._writing = threading.Lock()

    def runs(self) -> DataFrame:
        return self._table.read() if self._table.exists() else self._rows()

    def import_runs(self, runs: DataFrame) -> None:
        """Upsert runs from another ledger, filling missing columns with nulls.

        If ``run_tags`` is a struct, each of its non-null fields becomes a tag.
        """
        tags_type = (
            runs.schema["run_tags"].dataType if "run_tags" in runs.columns else None
        )
        if isinstance(tags_type, StructType):
            values = F.array(
                [F.col("run_tags")[name].cast("string") for name in tags_type.names]
            )
            tag_map = F.map_from_arrays(F.lit(tags_type.names), values)
            non_null_tags = F.map_filter(tag_map, lambda _, value: value.isNotNull())
            runs = runs.withColumn(
                "run_tags", F.when(F.col("run_tags").isNotNull(), non_null_tags)
            )
        empty = self._rows()
        self._record(
            empty.unionByName(runs, allowMissingColumns=True).select(empty.columns)
        )

    def tags(self) -> DataFrame:
        """Return one row per tag, with ``run_id``, ``tag_key`` and ``tag_value``."""
        return self.runs().select(
            "run_id", F.explode("run_tags").alias("tag_key", "tag_value")
        )

    def set_tags(self, tags: DataFrame) -> None:
        """Upsert tags in a single commit, overwriting matching keys and preserving other tags.

        Rows with a null or an unknown run ID are ignored. If a run has several new values for the
        same key, the maximum is used.
        """
        tag_map = F.map_from_entries(F.collect_list(F.struct("tag_key", "tag_value")))
        updates = (
            tags.dropna(subset=["tag_key", "tag_value"])
            .groupBy("run_id", "tag_key")
            .agg(F.max("tag_value").alias("tag_value"))
            .groupBy("run_id")
            .agg(tag_map.alias("given"))
        )
        unchanged = F.map_filter(
            "run_tags", lambda key, _: ~F.map_contains_key("given", key)
        )
        merged = F.coalesce(F.map_concat(unchanged, "given"), "given")
        self._record(
            self.runs()
            .join(updates, "run_id")
            .withColumn("run_tags", merged)
            .drop("given")
        )

    @contextmanager
    def track(
        self, experiment: str, settings: Settings, output_path: str
    ) -> Iterator[ActiveRun]:
        """Track the enclosed block as a run.

        The run is marked RUNNING on entry, FINISHED if the block completes and FAILED if it
        raises. If the application is killed, the run remains RUNNING.
        """
        run = ActiveRun(uuid.uuid4().hex)
        start_fields = {
            "run_id": run.run_id,
            "experiment": experiment,
            "started_at": _utc_now_iso(),
            "output_path": output_path,
            **asdict(settings),
        }
        self._record(self._rows(start_fields | {"run_status": RUNNING}))
        status = FAILED
        try:
            yield run
            status = FINISHED
        finally:
            ended_at = _utc_now_iso()
            metric_log = [
                {"metric_name": name, "metric_value": value, "logged_at": ended_at}
                for name, value in run.metrics.items()
            ]
            end_fields = {
                "run_status": status,
                "ended_at": ended_at,
                "run_tags": run.tags,
                "metric_log": metric_log,
            }
            self._record(self._rows(start_fields | end_fields))

    def _rows(self, *rows: Mapping[str, Any]) -> DataFrame:
        return literal_table(self.spark, rows, LEDGER_SCHEMA)

    def _record(self, runs: DataFrame) -> None:
        with self._writing:
            self._table.upsert(runs)


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
