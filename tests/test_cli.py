import pytest

from segue import cli
from segue.plans.file_loading import UploadStore
from segue.sources.exports import write_csv
from segue.sources.tables import STREAM_SCHEMAS
from tests.demo import base_events
from tests.support import DEFAULT_DATE, assert_same_rows, table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_fit_from_csv_then_serve_requests(spark, folder):
    write_csv(base_events(spark), f"{folder}/events.csv")
    rows = [(1, 3, 2, DEFAULT_DATE), (2, 99, 1, DEFAULT_DATE), (3, 1, 11, DEFAULT_DATE)]
    table(spark, STREAM_SCHEMAS["rec_requests"], rows).write.parquet(
        f"{folder}/requests"
    )
    cli.main(["fit", f"{folder}/events.csv", f"{folder}/model", "--norm", "l1"])
    cli.main(["serve", f"{folder}/model", f"{folder}/requests", f"{folder}/out"])
    responses_df = spark.read.parquet(f"{folder}/out/answers").select(
        "request_id", "song_id", "score"
    )
    assert_same_rows(responses_df, [(1, 101, 1.550453), (2, 104, 18.0)])
    rejected_df = spark.read.parquet(f"{folder}/out/rejected").select(
        "request_id", "reason"
    )
    assert_same_rows(rejected_df, [(3, "bad_k")])


def test_published_datasets_are_valid_uploads(spark, folder, capsys):
    base_events(spark).drop("data_origin").write.parquet(f"{folder}/events")
    cli.main(["datasets", f"{folder}/events", f"{folder}/sets"])
    assert "|expanded|13   |18   |77 " in capsys.readouterr().out
    cli.main(["load", f"{folder}/sets", f"{folder}/store"])
    origin_counts_df = (
        UploadStore(spark, f"{folder}/store").events().groupBy("data_origin").count()
    )
    assert_same_rows(origin_counts_df, [("original", 2 * 16), ("synthetic", 63)])


def test_builtin_query_writes_and_prints_results(data_root, folder, capsys):
    cli.main(
        ["query", "event_quality_audit", f"{data_root}/sf0.001", f"{folder}/audit"]
    )
    assert "expanded" in capsys.readouterr().out


def test_missing_model_exits_with_error_message(folder, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["serve", folder, f"{folder}/requests", f"{folder}/out"])
    assert "no complete model" in capsys.readouterr().err
