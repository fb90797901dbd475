"""Queries that run each corpus operator on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.llm.backoff import score_corpus
from segue.llm.bpe import encode_and_decode
from segue.llm.embedding_dedup import find_embedding_duplicates
from segue.llm.licenses import scan_licenses
from segue.llm.mixing import plan_mix
from segue.llm.pseudonyms import pseudonymize
from segue.llm.quality_rules import apply_quality_rules, fit_quality_rules
from segue.llm.secret_scan import FIXED_KINDS, scan_secrets
from segue.llm.settings import SOURCE_WEIGHTS, load_vocabulary, get_pseudonym_key
from segue.llm.site_quality import classify_with_site_priors, fit_document_classifier
from segue.llm.text_dedup import near_duplicates
from segue.sources.tables import read_table


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of fixed-pattern secrets, plus all secrets' spans.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """
    scanned_df = scan_secrets(_read_texts(spark, data_dir)).withColumn(
        "secrets", _full_match_spans("secrets")
    )
    count_cols = [_count_kind("secrets", kind) for kind in FIXED_KINDS]
    fixed_secrets = F.filter(
        "secrets", lambda secret: secret["kind"].isin(*FIXED_KINDS)
    )
    return scanned_df.select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans(fixed_secrets), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the thresholds and boosted trees."""
    texts_df = _read_texts(spark, data_dir)
    model = fit_quality_rules(texts_df, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = ("base_failed", "kept", "quality_score")
    return apply_quality_rules(texts_df, model).select(
        "doc_id", *count_cols, *result_cols
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their word bigrams."""
    return near_duplicates(_read_texts(spark, data_dir), width=2, percent=80)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a source mix the same size as the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, given its text and site.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the site section.
    """
    documents = read_table(spark, data_dir, "documents")
    classifier = fit_document_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    return classify_with_site_priors(
        documents, classifier, F.col("source"), F.col("lang")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category and supporting evidence."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.array_join(F.array_distinct("licenses.name"), ",").alias("licenses"),
        "license_category",
        F.array_join("license_sentences", ",").alias("sentences"),
        _format_spans(F.col("licenses"), "name").alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(_read_texts(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_corpus(_read_texts(spark, data_dir), order=3)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and spans of the replaced PII."""
    return pseudonymize(_read_texts(spark, data_dir), get_pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("pii").cast("long").alias("n_pii"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _full_match_spans(secrets_col: str) -> Column:
    """Extend each span to its match start and sort by it. Fixed kinds sort first on ties."""

    def to_full_span(secret: Column) -> Column:
        kind_rank = F.nullifzero(
            F.array_position(F.lit(list(FIXED_KINDS)), secret["kind"])
        )
        return F.struct(
            secret["match_start"].alias("start"),
            F.coalesce(kind_rank, F.lit(len(FIXED_KINDS) + 1)).alias("order"),
            secret["kind"].alias("kind"),
            secret["end"].alias("end"),
        )

    return F.sort_array(F.transform(secrets_col, to_full_span))


def _count_kind(spans_col: str, kind: str) -> Column:
    matching_spans = F.filter(spans_col, lambda span: span["kind"] == kind)
    return F.size(matching_spans).cast("long").alias(f"n_{kind}")


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
