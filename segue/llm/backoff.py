"""Stupid-backoff language model scoring (Brants et al., 2007) as a join with n-gram counts.

    documents -> exploded n-grams --sum by hash partition--> count table
                        |                                        |
                        +-------- join, partition by partition --+--> sum per document

A corpus has several times more n-grams than words, and a Spark row is far wider than an n-gram
hash. N-grams are therefore packed in sorted order: the exploded table has one row per hash
partition and document batch, and the count table has one row per hash partition. N-grams are
pre-aggregated within each batch, so frequent ones cause no skew. The model is never broadcast or
collected.

Packing is effective as long as a batch has many more words than there are partitions. The defaults
suit tasks with a few hundred megabytes of memory and up to about 100 GB of text. For larger
corpora, increase ``batch_bytes`` and ``partition_words``: doubling both handles four times the
data at the same cost per word.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_start_mask,
    to_binary,
)
from segue.llm.batches import append_text_columns, chunk_boundaries
from segue.llm.words import hash_words, hash_ngrams, find_word_spans
from segue.operators.ranking import with_positions

BACKOFF_FACTOR = 0.4
BATCH_BYTES = 6 << 20
PARTITION_WORDS = 1 << 20

# Number of hash bits that identify an n-gram within its partition. The partition count grows with
# the corpus, so the collision rate stays at or below about one in a million at any scale.
_KEY_BITS = 40
_OVERFLOW_COUNT = 255
# Per-row overhead in a batch, excluding the text.
_ROW_BYTES = 32
_PARTITION_COLUMNS = ["n", "part"]
_KEYS_SCHEMA = "key_heads binary, key_tails binary"
_COUNTS_SCHEMA = "counts binary, large_counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_backoffs long, log10_score double"
)


@dataclass(frozen=True)
class NgramLayout:
    """Partitioning scheme: 2 ** ``partition_bits`` partitions for each n from 1 to ``order``."""

    order: int
    partition_bits: int

    @property
    def key_bits(self) -> int:
        return min(_KEY_BITS, 64 - self.partition_bits)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate each hash to its partition id followed by its key within that partition."""
        return hashes >> (64 - self.partition_bits - self.key_bits)


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram model: a count ``table``, which can be saved and reloaded, and the corpus size."""

    table: DataFrame
    layout: NgramLayout
    words: int


@dataclass(frozen=True)
class _DocumentBatches:
    """Compressed documents, each with a ``batch`` id and the number of ``copies`` it represents."""

    rows: DataFrame
    words: int
    most_copies: int


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    batch_bytes: int = BATCH_BYTES,
    partition_words: int = PARTITION_WORDS,
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in each row's full text, ignoring ASCII case."""
    batches = _batch_documents(corpus, batch_bytes)
    layout = _plan_layout(corpus, order, batches.words, partition_words)
    return NgramCounts(
        _build_count_table(_explode_ngrams(batches, layout), least=1),
        layout,
        batches.words,
    )


def score_documents(
    documents: DataFrame,
    model: NgramCounts,
    backoff: float = BACKOFF_FACTOR,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` under a model.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied
    by ``backoff`` for each context word dropped (totalled in ``n_backoffs``). Out-of-vocabulary
    words (counted in ``n_unknown``) back off once more, to the frequency of a word seen once.

    Texts are never truncated. A null or blank text scores 0 and has a null perplexity. Null and
    duplicate ids are preserved, with one output row per input row. Other columns are ignored, and
    an empty input produces an empty result.
    """
    batches = _batch_documents(documents, batch_bytes)
    return _compute_scores(
        batches, _explode_ngrams(batches, model.layout), model, backoff, held_out=False
    )


def score_corpus(
    corpus: DataFrame,
    order: int = 3,
    backoff: float = BACKOFF_FACTOR,
    batch_bytes: int = BATCH_BYTES,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Score each row like ``score_documents``, using leave-one-out counts from the other rows.

    A document's own n-grams are excluded because they would always match, making the score
    uninformative. N-grams from its duplicates still count.
    """
    batches = _batch_documents(corpus, batch_bytes)
    layout = _plan_layout(corpus, order, batches.words, partition_words)
    exploded = _explode_ngrams(batches, layout)
    # Prune singletons: their leave-one-out count is 0 for the only document that looks them up.
    model = NgramCounts(_build_count_table(exploded, least=2), layout, batches.words)
    return _compute_scores(batches, exploded, model, backoff, held_out=True)


def _batch_documents(documents: DataFrame, batch_bytes: int) -> _DocumentBatches:
    """Assign documents to batches by content hash, so that task retries are deterministic.

    Texts are compressed into ``packed`` before the shuffle, because the shuffle codec compresses
    prose poorly. Duplicate rows hash to the same batch, so they are first collapsed into one row
    with a count if they would exceed the batch size.
    """

    def count_bytes_and_words(texts: pa.Array):
        data, offsets = from_binary(texts)
        return np.diff(offsets), np.diff(
            np.searchsorted(find_word_spans(data, offsets)[0], offsets)
        )

    def compress_texts(texts: pa.Array):
        data, offsets = from_binary(pc.ascii_lower(texts))
        compress = pa.Codec("zstd").compress
        return np.diff(offsets), [
            compress(data[a:b], asbytes=True) for a, b in pairwise(offsets)
        ]

    row_hash = F.xxhash64("doc_id", "text")
    hashed = documents.select(row_hash.alias("draw"), "text")
    hash_stats = (
        append_text_columns(
            hashed, count_bytes_and_words, "bytes long, words long", keep_text=False
        )
        .groupBy("draw")
        .agg(F.sum(F.col("bytes") + _ROW_BYTES), F.sum("words"), F.count("*"))
        .toDF("draw", "bytes", "words", "copies")
    )
    has_skew = F.bool_or((F.col("copies") > 1) & (F.col("bytes") > batch_bytes))
    totals = hash_stats.agg(
        F.sum("bytes"), F.sum("words"), F.when(has_skew, F.max("copies"))
    )
    n_bytes, n_words, max_copies = totals.first()
    cores = documents.sparkSession.sparkContext.defaultParallelism
    batch = F.pmod(
        row_hash, F.lit(max(cores, math.ceil((n_bytes or 0) / batch_bytes)))
    ).alias("batch")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", batch
    )
    rows = append_text_columns(
        texts, compress_texts, "bytes long, packed binary", keep_text=False
    )
    if max_copies:
        rows = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    else:
        rows = rows.withColumn("copies", F.lit(1).cast("long"))
    return _DocumentBatches(rows, n_words or 0, max_copies or 1)


def _plan_layout(
    corpus: DataFrame, order: int, n_words: int, partition_words: int
) -> NgramLayout:
    if order < 1:
        raise ValueError("order must be positive")
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    return NgramLayout(
        order, math.ceil(math.log2(max(cores, n_words / partition_words)))
    )


def _explode_ngrams(batches: _DocumentBatches, layout: NgramLayout) -> DataFrame:
    def explode_batch(batch: pa.Table) -> pa.Table:
        words, offsets = _extract_words(batch)
        extra_copies = batch["copies"].to_numpy() - 1
        dup_rows = np.flatnonzero(extra_copies)
        tables = []
        for n in range(1, layout.order + 1):
            hashes, ngram_offsets = hash_ngrams(words, offsets, n)[:2]
            keys, counts = np.unique(layout.keys(hashes), return_counts=True)
            sizes = np.diff(ngram_offsets)[dup_rows]
            dup_keys = layout.keys(hashes[ranges(ngram_offsets[dup_rows], sizes)])
            np.add.at(
                counts,
                np.searchsorted(keys, dup_keys),
                np.repeat(extra_copies[dup_rows], sizes),
            )
            partition_ids = (keys >> layout.key_bits).view(np.int64)
            starts = np.flatnonzero(run_start_mask(partition_ids))
            bounds = np.append(starts, len(keys))
            group_cols = {
                "n": np.full(len(starts), n),
                "part": partition_ids[starts],
                "batch": pa.repeat(batch["batch"][0], len(starts)),
            }
            tables.append(
                pa.table(
                    group_cols | _pack_keys(keys, bounds) | _pack_counts(counts, bounds)
                )
            )
        return pa.concat_tables(tables)

    schema = f"n long, part long, batch long, {_KEYS_SCHEMA}, {_COUNTS_SCHEMA}"
    return batches.rows.groupBy("batch").applyInArrow(explode_batch, schema)


def _build_count_table(exploded: DataFrame, least: int) -> DataFrame:
    def sum_counts(rows: pa.Table) -> pa.Table:
        keys, _ = _unpack_keys(rows)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        starts = np.flatnonzero(run_start_mask(keys))
        totals = np.add.reduceat(_unpack_counts(rows)[sort_order], starts)
        keys = keys[starts[totals >= least]]
        totals = totals[totals >= least]
        bounds = np.array([0, len(keys)])
        group_cols = {name: rows[name][:1] for name in _PARTITION_COLUMNS}
        return pa.table(
            group_cols | _pack_keys(keys, bounds) | _pack_counts(totals, bounds)
        )

    schema = f"n long, part long, {_KEYS_SCHEMA}, {_COUNTS_SCHEMA}"
    return exploded.groupBy(*_PARTITION_COLUMNS).applyInArrow(sum_counts, schema)


def _compute_scores(
    batches: _DocumentBatches,
    exploded: DataFrame,
    model: NgramCounts,
    backoff: float,
    held_out: bool,
) -> DataFrame:
    if not 0 < backoff <= 1:
        raise ValueError("backoff must be in (0, 1]")
    table = model.table.toDF(*model.table.columns)
    joined = (
        exploded.groupBy(*_PARTITION_COLUMNS)
        .cogroup(table.groupBy(*_PARTITION_COLUMNS))
        .applyInArrow(_join_counts, f"n long, part long, batch long, {_COUNTS_SCHEMA}")
    )
    score_fn = partial(_score_batch, model.layout, model.words, backoff, held_out)
    scores = (
        batches.rows.groupBy("batch")
        .cogroup(joined.groupBy("batch"))
        .applyInArrow(
            lambda batch, found: score_fn(batch, found),
            f"{_SCORES_SCHEMA}, copies long",
        )
    )
    scores = with_positions(scores, F.col("copies"), batches.most_copies).drop(
        "copies", "position"
    )
    mean_score = F.try_divide("log10_score", "n_words")
    return scores.withColumn("perplexity", F.pow(F.lit(10.0), -mean_score))


def _join_counts(exploded: pa.Table, table: pa.Table) -> pa.Table:
    """Look up each n-gram's model count (0 if absent). The result keeps key order but omits keys."""
    lookup_keys, bounds = _unpack_keys(exploded)
    model_keys = np.append(_unpack_keys(table)[0], np.uint64(1 << _KEY_BITS))
    indices = np.searchsorted(model_keys, lookup_keys)
    counts = np.append(_unpack_counts(table), 0)[indices] * (
        model_keys[indices] == lookup_keys
    )
    group_cols = {name: exploded[name] for name in (*_PARTITION_COLUMNS, "batch")}
    return pa.table(group_cols | _pack_counts(counts, bounds))


def _score_batch(
    layout: NgramLayout,
    corpus_words: int,
    backoff: float,
    held_out: bool,
    batch: pa.Table,
    found: pa.Table,
) -> pa.Table:
    words, offsets = _extract_words(batch)
    lengths = np.diff(offsets)
    doc_indices = offsets_to_row_indices(offsets)
    # For each word, the count of the (n-1)-gram starting there: the denominator for order n.
    context_counts = np.maximum(corpus_words - held_out * lengths, 1)[doc_indices]
    frequency = 1 / context_counts
    matched_order = np.zeros(len(words), np.int8)
    for n in range(1, layout.order + 1):
        hashes, _, starts = hash_ngrams(words, offsets, n)
        totals = _unpack_counts(found.filter(pc.equal(found["n"], n)).sort_by("part"))
        _, ngram_ids = np.unique(layout.keys(hashes), return_inverse=True)
        counts = totals[ngram_ids]
        if held_out:
            counts -= _count_occurrences(ngram_ids * len(lengths) + doc_indices[starts])
        known = (counts > 0) & (counts <= context_counts[starts])
        last_words = starts[known] + n - 1
        frequency[last_words], matched_order[last_words] = (
            counts[known] / context_counts[starts[known]],
            n,
        )
        context_counts[starts] = counts
    n_backoffs = (
        np.minimum(np.arange(len(words)) - offsets[doc_indices] + 1, layout.order)
        - matched_order
    )
    scores = np.log10(frequency) + n_backoffs * math.log10(backoff)
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "n_words": lengths,
            "n_unknown": row_sums(matched_order == 0, offsets),
            "n_backoffs": row_sums(n_backoffs, offsets),
            "log10_score": row_sums(scores, offsets),
            "copies": batch["copies"],
        }
    )


def _extract_words(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompress = partial(pa.Codec("zstd").decompress, asbytes=True)
    decompressed = map(
        decompress, batch["packed"].to_pylist(), batch["bytes"].to_pylist()
    )
    texts = pa.array(list(decompressed), pa.large_binary())
    chunks = [
        hash_words(texts[start:end]) for start, end in pairwise(chunk_boundaries(texts))
    ]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return np.concatenate([words for words, _ in chunks]), sizes_to_offsets(lengths)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _pack_keys(keys: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Pack sorted keys, storing the high bytes separately because their runs compress well."""
    key_bytes = keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    tail_len = _KEY_BITS // 8 - 1
    return {
        "key_heads": to_binary(key_bytes[:, tail_len], bounds),
        "key_tails": to_binary(key_bytes[:, :tail_len], bounds),
    }


def _unpack_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    heads, bounds = from_binary(rows["key_heads"])
    tail_len = _KEY_BITS // 8 - 1
    key_bytes = np.zeros((len(heads), 8), np.uint8)
    key_bytes[:, tail_len], key_bytes[:, :tail_len] = heads, from_binary(
        rows["key_tails"]
    )[0].reshape(-1, tail_len)
    return key_bytes.view("<u8").reshape(-1), bounds


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, storing the few that overflow separately as int64."""
    overflow = np.flatnonzero(counts >= _OVERFLOW_COUNT)
    return {
        "counts": to_binary(
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), bounds
        ),
        "large_counts": to_binary(
            counts[overflow].astype("<i8"), np.searchsorted(overflow, bounds)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary(rows["counts"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = from_binary(rows["large_counts"])[0].view("<i8")
    return counts
