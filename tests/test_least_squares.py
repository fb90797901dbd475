"""Tests that factors are solved locally in the block that holds their ratings."""

import numpy as np

from segue.learning import least_squares
from segue.learning.factors import FactorSettings, fit_factors
from tests.blocks import as_if_large, spy
from tests.support import plays_table, random_plays, collect_rows


def test_multi_block_fit_gives_same_factors_without_shuffling_partial_sums(spark):
    plays = plays_table(spark, random_plays(3))

    def fit_user_factors():
        users, _ = fit_factors(plays, FactorSettings(rank=4, iterations=1))
        return [factors for _, factors in sorted(collect_rows(users))]

    expected = fit_user_factors()
    with as_if_large(5), spy(least_squares, "spread") as shuffle_spy:
        assert np.allclose(fit_user_factors(), expected)
    assert not any("id" in call.args[1:] for call in shuffle_spy.call_args_list)
