from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from segue.session import run_concurrently
from segue.sources import keyed_table
from segue.sources.keyed_table import KeyedTable
from segue.sources.scratch import materialize, scratch_scope, shared_folder
from segue.sources.versions import ChangeId, VersionedFolder
from tests.support import assert_same_rows, table


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_file = first_file(materialize(spark.range(3), "lasting"))
    with scratch_scope(spark):
        [scoped_file] = run_concurrently(
            spark, lambda: first_file(materialize(spark.range(3), "passing"))
        )
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_versions_increment_and_conflicting_publish_fails(spark, folder):
    versions = VersionedFolder(spark, folder)
    for version_number in range(10):
        base_version = versions.latest()
        assert base_version.number == version_number
        versions.publish(base_version, [], note=version_number)
    with pytest.raises(FileExistsError):
        versions.publish(base_version, [], note="late")
    assert versions.latest().details == {"note": 9}


def test_compaction_preserves_upserts_and_deletes(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "_FOLDERS_PER_MERGE", 3)
    target_table, expected = KeyedTable(spark, folder, ["key"]), {}
    for step in range(11):
        changes = [(step % 4, step, False), (4 + step % 3, step, step % 2 == 1)]
        target_table.upsert(
            table(spark, "key long, value long, _deleted boolean", changes)
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_same_rows(
            target_table.read(), [row for row in expected.items() if row[1] is not None]
        )
    assert len(VersionedFolder(spark, folder).latest().folders) == 3


def test_counters_accumulate_and_skip_replayed_changes(spark, folder):
    counters = KeyedTable(spark, folder, ["key"], [F.sum("n").alias("n")])
    increments_df = table(spark, "key long, n long", [(1, 1), (1, 2)])
    for batch_id in (0, 1, 1, 0, 2):
        counters.upsert(increments_df, ChangeId("stream", batch_id))
    assert_same_rows(counters.read(), [(1, 9)])
    counters.replace(increments_df)
    assert_same_rows(counters.read(), [(1, 3)])
    assert not counters.has_applied(ChangeId("stream", 0))
