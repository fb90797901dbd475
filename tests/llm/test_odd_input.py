"""Test every text operator and pipeline stage on edge-case rows and on empty input.

The input also has extra columns to check for column name collisions.
"""

import random
from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segue.llm.backoff import score_corpus
from segue.llm.bpe import encode_and_decode
from segue.llm.licenses import scan_licenses
from segue.llm.mixing import plan_mix
from segue.llm.pseudonyms import pseudonymize
from segue.llm.quality_rules import apply_quality_rules, fit_quality_rules
from segue.llm.secret_scan import scan_secrets
from segue.llm.settings import load_vocabulary
from segue.llm.site_quality import classify_with_site_priors, fit_document_classifier
from segue.llm.text_dedup import near_duplicates
from segue.session import run_concurrently
from tests.llm.corpus import make_documents_table, prose

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo the pseudonyms")

RNG = random.Random(0)
REPEATED, TIED = prose(RNG, 40), prose(RNG, 40)
ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (None, prose(RNG, 40), "en", "a"),
    (None, None, None, None),
    (4, REPEATED, "en", "b"),
    (4, REPEATED, "en", "b"),
    (5, TIED, None, "b"),
    (6, TIED, "de", None),
    (-(2**63), prose(RNG, 250_000), "en", "a"),
    (2**63 - 1, "x" * 50_000, "en", ""),
]
EXTRA_COLUMNS = (
    "kept n_words size count row draw range batch node host path pii secrets licenses token_ids "
    "c0 _1 Position quality odd.name"
).split()

# Maps each name to (operator, output column, expected value for null or blank text).
OPERATORS = {
    "secrets": (lambda docs_df, _: scan_secrets(docs_df), "secrets", []),
    "near_duplicates": (lambda docs_df, _: near_duplicates(docs_df), "kept", True),
    "quality_rules": (
        lambda docs_df, labels_df: apply_quality_rules(
            docs_df, fit_quality_rules(docs_df, labels_df)
        ),
        "kept",
        False,
    ),
    "mixing": (lambda docs_df, _: plan_mix(docs_df, [1, 2, 3]).usage(), "taken", 0),
    "site_quality": (
        lambda docs_df, labels_df: classify_with_site_priors(
            docs_df,
            fit_document_classifier(docs_df, labels_df),
            F.col("source"),
            F.col("lang"),
        ),
        "quality_score",
        0.0,
    ),
    "licenses": (lambda docs_df, _: scan_licenses(docs_df), "licenses", []),
    "bpe": (
        lambda docs_df, _: encode_and_decode(docs_df, load_vocabulary()).select(
            "doc_id", F.regexp_replace("decoded", r"\s", "").alias("decoded")
        ),
        "decoded",
        "",
    ),
    "backoff": (lambda docs_df, _: score_corpus(docs_df), "perplexity", None),
    "pseudonyms": (lambda docs_df, _: pseudonymize(docs_df, "key"), "pii", []),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    docs_table = make_documents_table(ROWS)
    for name in EXTRA_COLUMNS:
        docs_table = docs_table.append_column(name, [[name] * len(docs_table)])
    pq.write_table(docs_table, corpus_dir / "odd.parquet")
    pq.write_table(docs_table.slice(0, 0), corpus_dir / "empty.parquet")
    labels_table = pa.table(
        {"doc_id": [1, 4, 4, 5, None], "quality": [None, 1, 1, 1, 0]}
    )
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def run_on_edge_case_and_empty_input(spark, data_dir, transform):
    def run(dataset_name):
        return transform(
            spark.read.parquet(f"{data_dir}/{dataset_name}.parquet")
        ).toArrow()

    edge_case_result, empty_result = run_concurrently(
        spark, partial(run, "odd"), partial(run, "empty")
    )
    assert (
        len(empty_result) == 0
        and empty_result.column_names == edge_case_result.column_names
    )
    assert (
        len({name.lower() for name in edge_case_result.column_names})
        == edge_case_result.num_columns
    )
    return edge_case_result


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_with_defaults_for_blank_text(
    spark, data_dir, name
):
    operator, column, expected_for_blank = OPERATORS[name]
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = run_on_edge_case_and_empty_input(
        spark, data_dir, lambda docs_df: operator(docs_df, labels_df)
    ).to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    assert [row[column] for row in rows if row["doc_id"] in (1, 2, 3)] == [
        expected_for_blank
    ] * 3


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_columns_and_returns_expected_rows(spark, data_dir, name):
    result = run_on_edge_case_and_empty_input(
        spark, data_dir, lambda docs_df: STAGES[name](spark, docs_df, data_dir)
    )
    all_ids = [row[0] for row in ROWS]
    expected_ids = {
        "quality_rules": [None, 4, 4, 5, 6, -(2**63)],
        "near_dedup": [1, 2, 3, None, None, 4, 5, -(2**63), 2**63 - 1],
        "pii": all_ids,
        "bpe": all_ids,
    }
    id_counts = Counter(result["doc_id"].to_pylist())
    if name == "mixing":
        assert id_counts[4] >= 4 and id_counts <= Counter(all_ids[3:] * 3)
    else:
        assert id_counts == Counter(expected_ids[name])
    if name == "bpe":
        assert all(result["lossless"].to_pylist())
    else:
        input_table = pq.read_table(f"{data_dir}/odd.parquet")
        assert result.column_names == input_table.column_names
        assert all(row in input_table.to_pylist() for row in result.to_pylist())
