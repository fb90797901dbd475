import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from segue import (
    InvalidEventsError,
    RunLedger,
    Settings,
    run_batch,
    run_sweep,
)
from segue.operators.fingerprints import dataset_sha256
from segue.plans.batch_run import prepare_dataset
from segue.schema import SETTINGS_SCHEMA
from segue.settings import DEFAULTS
from segue.sources.versions import VersionedFolder
from tests.demo import base_events, expanded_events
from tests.support import assert_same_rows, collect_rows, stop_at, table


def read_csv_rows(directory):
    files = [
        path.read_text().splitlines() for path in sorted(Path(directory).glob("*.csv"))
    ]
    return [row for lines in files for row in csv.DictReader(lines)]


def read_json_rows(directory):
    return [
        json.loads(line)
        for path in Path(directory).glob("*.json")
        for line in path.open()
    ]


def test_dataset_hash_includes_duplicate_and_invalid_rows(spark, folder):
    valid = base_events(spark).withColumns(
        {"reason": F.lit("extra"), "digest": F.lit(7)}
    )
    invalid = valid.withColumn(
        "play_count", F.when(F.col("user_id") > 1, F.lit(0).cast("long"))
    )
    events = valid.union(valid).union(invalid)
    stats = prepare_dataset(events, folder, [DEFAULTS]).figures
    assert stats["dataset_sha256"] == dataset_sha256(events)
    assert stats["rejected_rows"] == invalid.count()


def test_strict_run_raises_on_invalid_row(spark, folder):
    with pytest.raises(InvalidEventsError, match="count_not_positive"):
        run_batch(base_events(spark).replace(7, 0, "play_count"), folder, strict=True)
    assert not Path(folder, "summary").exists()


def test_tracking_updates_run_status_and_preserves_existing_runs(
    spark, folder, data_root
):
    existing_runs = spark.read.parquet(f"{data_root}/sf0.001/experiment_runs.parquet")
    ledger = RunLedger(spark, folder)
    ledger.import_runs(existing_runs)
    with ledger.track("trial", Settings(), "somewhere") as run:
        assert (
            ledger.runs().filter(f"run_id = '{run.run_id}'").first().run_status
            == "RUNNING"
        )
        run.tags["Any name/é"] = " any value "
    assert (run.run_id, "Any name/é", " any value ") in collect_rows(ledger.tags())
    tags = F.col("run_tags")
    fields = F.struct(
        [tags[name].alias(name) for name in ("dataset_sha256", "data_type", "note")]
    )
    all_runs = ledger.runs().withColumn("run_tags", F.when(tags.isNotNull(), fields))
    all_runs = all_runs.select(existing_runs.columns)
    assert existing_runs.exceptAll(all_runs).isEmpty()
    assert collect_rows(
        all_runs.exceptAll(existing_runs), ["run_id", "run_status"]
    ) == [(run.run_id, "FINISHED")]


def test_sweep_records_each_config_once(spark, folder):
    rows = [
        (1, 3, 3, "l2", "simple"),
        (2, 5, 0, "l2", "simple"),
        (3, None, None, "l1", None),
    ]
    configs = table(spark, f"config_id long, {SETTINGS_SCHEMA}", rows)
    events = expanded_events(spark)
    run_sweep(events, configs.filter("config_id = 1"), folder)
    run_sweep(events, configs, folder)
    results = run_sweep(events, configs, folder).select("config_id", "outcome", "hits")
    assert_same_rows(results, [(1, "ok", 5), (2, "bad_k", None), (3, "ok", 6)])


def test_sweep_reevaluates_when_settings_or_events_change(spark, folder):
    def collect_sweep_results(events, n_neighbors, k):
        rows = [(1, n_neighbors, k, None, None)]
        configs = table(spark, f"config_id long, {SETTINGS_SCHEMA}", rows)
        results = run_sweep(events, configs, folder)
        return collect_rows(results, ["n_neighbors", "users_evaluated", "hits"])

    assert collect_sweep_results(expanded_events(spark), 3, 3) == [(3, 13, 5)]
    assert collect_sweep_results(expanded_events(spark), 5, 5) == [(5, 13, 6)]
    assert collect_sweep_results(base_events(spark), 5, 5) == [(5, 3, 2)]


def test_set_tags_upserts_by_key_and_is_atomic(spark, folder):
    def make_tags(*rows):
        return table(spark, "run_id string, tag_key string, tag_value string", rows)

    ledger = RunLedger(spark, folder)
    ledger.import_runs(table(spark, "run_id string", [("a",), ("b",)]))
    ledger.set_tags(
        make_tags(("a", "x", "1"), ("a", "X", ""), ("b", "x", None), ("c", "x", "1"))
    )
    with stop_at(VersionedFolder, "publish"):
        ledger.set_tags(make_tags(("a", "X", "lost")))
    ledger.set_tags(make_tags(("a", "x", "2")))
    assert_same_rows(ledger.tags(), [("a", "x", "2"), ("a", "X", "")])
