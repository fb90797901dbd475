import random
import re
from collections import Counter

import pytest

from segue.llm import mixing
from segue.llm.mixing import plan_mix
from tests.llm.corpus import collect_by_id, documents


def make_rows_with_sizes(sizes_by_source):
    source_size_pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]


def skewed_rows():
    rng = random.Random(0)
    doc_counts = {"Z": 900, "a": 150, "b": 4, "é": 60, "😀": 200, "～": 30, None: 100}
    return make_rows_with_sizes(
        {
            source: rng.choices(range(30), k=count)
            for source, count in doc_counts.items()
        }
    )


@pytest.fixture(scope="module")
def rows(spark):
    return documents(spark, skewed_rows())


@pytest.fixture(scope="module")
def mix(rows):
    return plan_mix(rows, [1, 2, 3])


def test_targets_when_budget_redistribution_caps_a_second_source(spark):
    # Of the 120-word budget, c is allocated 60 but capped at 6. Redistributing the excess
    # raises b's allocation to 76, which is capped at 60.
    docs_df = documents(
        spark, make_rows_with_sizes({"a": [7] * 14, "b": [5] * 4, "c": [2, 0]})
    )
    usage = plan_mix(docs_df, [1, 2, 3]).usage().collect()
    assert {(row.source, row.source_size, row.target) for row in usage} == {
        ("a", 98, 54.0),
        ("b", 20, 60.0),
        ("c", 2, 6.0),
    }
    expected = {("a", 7): 7, ("a", 0): 7, ("b", 15): 4, ("c", 6): 1, ("c", 0): 1}
    assert Counter((row.source, row.taken) for row in usage) == expected


def test_mix_matches_sort_by_finish_time_truncated_at_budget(rows, mix):
    queued_rows = sorted(mix.queues.collect(), key=lambda row: row.draw)
    cumulative_sizes, candidates = Counter(), []
    for row in [row for row in queued_rows if row.size] * 3:
        cumulative_sizes[row.source] += row.size
        candidates.append(
            (cumulative_sizes[row.source] / row.target, row.queue, row.size, row.doc_id)
        )
    remaining_budget = sum(row.size for row in queued_rows)
    expected = []
    for _, _, size, doc_id in sorted(candidates):
        remaining_budget -= size
        if remaining_budget >= 0:
            expected.append(doc_id)
    assert [row.doc_id for row in mix.apply(rows).collect()] == expected
    assert Counter(collect_by_id(mix.usage(), "copies")) == Counter(expected)


def test_sources_are_weighted_in_code_point_order_and_within_one_document_of_target(
    mix,
):
    usage = mix.usage().collect()
    targets = {row.source: row.target for row in usage}
    source_sizes = {row.source: row.source_size for row in usage}
    for source, weight in zip(
        ["Z", "a", "b", "é", "～", "😀", None], [1, 2, 3, 1, 2, 3, 1]
    ):
        assert targets[source] == pytest.approx(
            min(weight * targets["Z"], 3 * source_sizes[source])
        )
        sampled_words = sum(row.taken for row in usage if row.source == source)
        assert abs(sampled_words - targets[source]) < 30
    assert sum(targets.values()) == pytest.approx(sum(source_sizes.values()))
    assert all(row.taken <= 3 * row.size for row in usage)


def test_mix_depends_on_seed_but_not_on_partitioning(rows, mix, monkeypatch):
    baseline = collect_by_id(mix.usage(), "taken")
    monkeypatch.setattr(mixing, "LOTS", 8)
    monkeypatch.setattr(mixing, "PERIODS", 8)
    assert (
        collect_by_id(plan_mix(rows.repartition(7), [1, 2, 3]).usage(), "taken")
        == baseline
    )
    assert collect_by_id(plan_mix(rows, [1, 2, 3], seed=1).usage(), "taken") != baseline


def test_supports_named_weights_explicit_budget_and_duplicate_rows(spark):
    duplicate_rows = [(1, "a b", "en", "kept")] * 10
    docs_df = documents(
        spark, [*duplicate_rows, (2, "a b", "en", "unlisted"), (3, "c", "en", None)]
    )
    mixed_df = plan_mix(docs_df, {"kept": 7.0, None: 1.0}, budget=16).apply(docs_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 7, 3: 2}


def test_query_plan_has_no_python_udfs_or_cross_joins(rows, mix):
    for df in (mix.usage(), mix.apply(rows)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
