"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in shuffled order, repeated for several epochs. A document's
virtual finish time is its queue's cumulative word count, including the document itself, divided by
the source's target. The mix merges all queues by finish time and is truncated at the budget. Any
contiguous slice of it matches the target proportions to within one document per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segue.llm.joins import broadcast_if_small
from segue.llm.words import WORD_PATTERN
from segue.operators.ranking import first_per_group, add_row_numbers
from segue.sources.scratch import materialize

# Running totals are range-partitioned on the sort key, and each bucket is sorted and summed
# independently. Queues are split into ``LOTS`` buckets and virtual time into ``PERIODS`` buckets.
LOTS = 1 << 10
PERIODS = 1 << 14


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that holds document keys and sizes, but no text."""

    queues: DataFrame
    schedule: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, and the words ``taken``."""
        copy_counts_df = self.schedule.groupBy("queue", "served").count()
        copies = F.when(F.col("size") > 0, F.zeroifnull("count")).otherwise(0)
        return self.queues.join(copy_counts_df, ["queue", "served"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def apply(self, documents_df: DataFrame) -> DataFrame:
        """Return the planned documents with all columns, in mix order and repeated as scheduled.

        Rows with the same id, source and text are deduplicated before the join, so one row is
        used for all of their scheduled positions.
        """
        keyed_df = documents_df.select(
            _shuffle_key(self.seed).alias("draw"), F.struct("*").alias("row")
        )
        if not self.queues.groupBy("draw").count().filter(F.col("count") > 1).isEmpty():
            keyed_df = first_per_group(
                keyed_df, ["draw"], [F.xxhash64(F.col("row").cast("string"))]
            )
        positions_df = materialize(
            self.schedule.select("draw", "position"), "positions"
        )
        return (
            keyed_df.join(broadcast_if_small(positions_df), "draw")
            .orderBy("position")
            .select("row.*")
        )


def plan_mix(
    documents_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words, which defaults to the documents' total word count.

    ``weights`` maps each ``source`` to its weight, and unlisted sources get 0. A sequence is
    assigned round-robin to the sources in code point order, nulls last. The budget is allocated in
    proportion to weight. Each target is capped at ``max_epochs`` times its source's size, and the
    excess is redistributed. The result is deterministic for the same rows and seed.

    Texts are counted in full regardless of length. A null or blank text has size 0 and is never
    selected. Null is treated as its own source, and rows with null or duplicate ids are queued
    like any other. Ties in finish time are broken by source. Other columns are ignored, and empty
    input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or max_epochs < 1:
        raise ValueError(
            "give at least one weight, none negative, and at least one epoch"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    doc_sizes_df = documents_df.select(
        "doc_id", "source", word_count.alias("size"), _shuffle_key(seed).alias("draw")
    )
    doc_sizes_df = materialize(doc_sizes_df, "sizes")
    sources_df, budget = _allocate_budget(
        _assign_source_weights(doc_sizes_df, weights), budget, max_epochs
    )

    joined_df = doc_sizes_df.join(
        sources_df, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    # Use the high bits of the signed hash as its range bucket.
    hash_bucket = F.shiftright("draw.lot", 64 - (LOTS - 1).bit_length())
    queues_df = materialize(
        _add_running_total(joined_df, ["queue"], hash_bucket, ["draw"], "served"),
        "queues",
    )

    epoch = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    finish_time = (F.col("epoch") * F.col("source_size") + F.col("served")) / F.col(
        "target"
    )
    candidates_df = (
        queues_df.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", epoch)
        .select("draw", "queue", "served", "size", finish_time.alias("finish"))
    )
    # Words are served at a uniform rate in virtual time, so the bucket boundaries need no sampling.
    time_bucket = F.floor(PERIODS - PERIODS / (1 + F.col("finish")))
    sort_keys = ["finish", "queue", "served"]
    schedule_df = _add_running_total(
        candidates_df, [], time_bucket, sort_keys, "position", limit=budget
    )
    return MixPlan(queues_df, schedule_df, seed)


def _shuffle_key(seed: int) -> Column:
    """Return a seeded pseudorandom sort key that also identifies the row."""
    row_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.col("source").isNull(), "source", "text"
    )
    return F.struct(row_hash.alias("lot"), F.col("doc_id").alias("doc_id"))


def _assign_source_weights(
    doc_sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source_sizes_df = doc_sizes_df.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    sources_df = add_row_numbers(
        materialize(source_sizes_df, "sources"), [F.asc_nulls_last("name")], "queue"
    )
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("name").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        weight = F.coalesce(*cases, F.lit(0))
    else:
        weight = F.array(*map(F.lit, weights))[
            (F.col("queue") % len(weights)).cast("int")
        ]
    return materialize(
        sources_df.withColumn("weight", weight.cast("double")), "weights"
    )


def _allocate_budget(
    sources_df: DataFrame, budget: int | None, max_epochs: int
) -> tuple[DataFrame, int]:
    """Allocate the budget to sources by water-filling.

    The words per unit of weight are raised until the uncapped sources cover the remaining budget.
    """
    if budget is None:
        budget = sources_df.agg(F.sum("source_size")).first()[0] or 0
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        totals_df = sources_df.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        )
        capped_words, uncapped_weight = totals_df.first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(capacity.cast("double"), words_per_weight * weight)
    return (
        sources_df.select("name", "queue", "source_size", target.alias("target")),
        budget,
    )


def _add_running_total(
    rows: DataFrame,
    within: Sequence[str],
    range_bucket: Column,
    order: Sequence[str],
    name: str,
    limit: int | None = None,
) -> DataFrame:
    """Add the running total of ``size`` per group, dropping rows whose total exceeds ``limit``.

    ``range_bucket`` must be non-decreasing in ``order``. Each bucket is summed independently and
    offset by the totals of the preceding buckets, so a window partition holds only one bucket of a
    group, or one row per bucket.
    """
    rows = rows.withColumn("range", range_bucket)
    bucket_keys = [*within, "range"]
    totals_df = rows.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    offset = F.sum("size").over(Window.partitionBy(*within).orderBy("range")) - F.col(
        "size"
    )
    offsets_df = totals_df.select(*bucket_keys, offset.alias("before"))
    if limit is not None:
        offsets_df = offsets_df.filter(F.col("before") < limit)
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = rows.join(offsets_df, bucket_keys).withColumn(
        name, F.col("before") + F.sum("size").over(running_window)
    )
    result_df = result_df.drop("range", "before")
    return result_df if limit is None else result_df.filter(F.col(name) <= limit)
