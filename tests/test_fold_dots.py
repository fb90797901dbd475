"""Tests that aggregated fold dot products join to the training rows without an extra shuffle."""

from segue.evaluation import folds
from tests.blocks import spy
from tests.support import plays_table, random_plays, session_conf
from tests.test_plans import explain_plan


def test_training_rows_are_shuffled_once_to_join_dot_products(spark):
    no_broadcasts = session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, spy(folds, "materialize") as materialize_spy:
        folds.build_folds(plays_table(spark, random_plays(2)), 2)
        (train,) = (
            call.args[0]
            for call in materialize_spy.call_args_list
            if call.args[1] == "train"
        )
        assert explain_plan(train).count(") Exchange") == 2
