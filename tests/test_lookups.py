"""Tests that a batched lookup returns the same rows as a left join."""

import pytest

from segue.functions import lookups
from segue.sources.scratch import materialize
from tests.blocks import as_if_large, assert_shuffles_less
from tests.support import assert_same_rows


@pytest.mark.parametrize("busy_from", [25, 50_000])
@pytest.mark.parametrize("keys", [["a"], ["b", "a"]])
def test_lookup_matches_left_join_for_null_missing_and_skewed_keys(
    spark, monkeypatch, keys, busy_from
):
    key_expr = "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN null ELSE id % 301 - 9 END"
    df = spark.range(2000).selectExpr("id % 2 AS n", f"{key_expr} AS a", "id % 3 AS b")
    lookup_df = spark.range(200).selectExpr(
        "nullif(id, 3) AS a", "id % 3 AS b", "id / 3 AS value"
    )
    df = materialize(df, "rows")
    lookup_df = lookup_df.select("value", *keys)
    monkeypatch.setattr(lookups, "FEW_ROWS", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_KEY", busy_from)
    with as_if_large():
        assert_same_rows(
            lookups.look_up(df, 2000, lookup_df, keys), df.join(lookup_df, keys, "left")
        )


def test_large_lookup_shuffles_fewer_bytes_than_join(spark, monkeypatch):
    df = spark.range(60_000).selectExpr("pmod(xxhash64(id), 3000) AS a", "id % 7 AS n")
    df, lookup_df = materialize(df, "rows"), spark.range(3000).selectExpr(
        "id AS a", "-id AS b"
    )
    monkeypatch.setattr(lookups, "FEW_ROWS", 0)
    assert_shuffles_less(
        spark,
        lambda: df.join(lookup_df, "a", "left"),
        lambda: lookups.look_up(df, 60_000, lookup_df, ["a"]),
        0.5,
    )
