import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from segue.llm.batches import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    append_text_columns,
)
from segue.llm.queries import backoff_scores, embedding_near_duplicates
from tests.llm.corpus import collect_by_id, documents


def test_keep_text_false_drops_text_column_unless_overwritten(spark):
    docs_df = documents(spark, ["ab", None]).select("text", "doc_id")
    for output_column, expected_columns in {
        "loud": ["doc_id", "loud"],
        "text": ["text", "doc_id"],
    }.items():
        added_schema = f"{output_column} string"
        upper_df = append_text_columns(
            docs_df, lambda texts: [pc.utf8_upper(texts)], added_schema, keep_text=False
        )
        assert upper_df.columns == expected_columns
        assert collect_by_id(upper_df, output_column) == {0: "AB", 1: None}


def test_long_texts_reach_python_intact_in_size_limited_arrow_batches(spark):
    def measure_sizes(texts):
        return pc.binary_length(texts), [texts.get_total_buffer_size()] * len(texts)

    length = 1 << 20
    text_col = F.rpad(F.col("id").cast("string"), length, "x").alias("text")
    texts_df = spark.newSession().range(40, numPartitions=1).select(text_col)
    rows = append_text_columns(
        texts_df, measure_sizes, "length long, held long", keep_text=False
    ).collect()
    assert [row.length for row in rows] == [length] * 40
    assert max(row.held for row in rows) < ARROW_BATCH_BYTES + 2 * length


def test_preserves_session_arrow_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    original_limit = session.conf.get(ARROW_BATCH_BYTES_CONF)
    append_text_columns(documents(session, ["a"]), lambda texts: [texts], "copy string")
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == original_limit


@pytest.mark.parametrize("query", [backoff_scores, embedding_near_duplicates])
def test_results_are_unchanged_when_groups_span_multiple_arrow_batches(
    spark, data_root, query
):
    def run_with_batch_limit(limit):
        session = spark.newSession()
        session.conf.set(ARROW_BATCH_BYTES_CONF, limit)
        return sorted(query(session, f"{data_root}/sf0.001").collect())

    assert run_with_batch_limit("1k") == run_with_batch_limit("64m")
