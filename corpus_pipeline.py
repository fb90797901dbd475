"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last preserve their input columns.
Every stage handles nulls in any column, texts of any length, duplicate rows, extra columns and
empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm.bpe import replace_text_with_tokens
from segue.llm.mixing import plan_mix
from segue.llm.pseudonyms import replace_personal_data
from segue.llm.quality_rules import drop_low_quality, fit_quality_rules
from segue.llm.settings import SOURCE_WEIGHTS, load_vocabulary, get_pseudonym_key
from segue.llm.text_dedup import drop_near_duplicates
from segue.sources.scratch import scratch_path, scratch_scope
from segue.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality rule trees on the ``labels`` table and drop the documents they reject.

    Null and blank texts are dropped. The filter depends only on the text, so duplicate rows are
    either all kept or all dropped.
    """
    return drop_low_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles).

    One row is kept per id. Rows with no words or a null id never match other rows.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise personal data, preserving all rows and leaving null texts null.

    A date's pseudonym may differ in length, in which case ``n_chars`` is adjusted to match.
    """
    key = get_pseudonym_key(spark)
    if "n_chars" not in docs.columns:
        return replace_personal_data(docs, key)
    text_length = F.zeroifnull(F.length("text"))
    masked_df = replace_personal_data(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), key
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight in training order, using the input word count as the budget.

    Each document is sampled zero to three times, and documents with no words are excluded. A
    null source is treated as the last source.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and ``lossless`` for each row.

    ``lossless`` is true if the ids decode to the original text. Null text is treated as empty.
    """
    encoded_df = replace_text_with_tokens(
        docs.select("doc_id", "source", "text"), load_vocabulary()
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "source", "token_ids", n_tokens, "lossless")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
