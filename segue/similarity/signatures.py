"""SimHash signatures that let a join filter out dissimilar pairs before they are shuffled.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability angle / pi (Charikar, 2002), so the Hamming distance estimates their angle.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.session import estimate_task_count
from segue.sources.scratch import materialize

_WORD_BITS = 32
_SIGNATURE_COLUMNS = [f"signature_{i}" for i in range(8)]


@dataclass(frozen=True)
class SignatureFilter:
    """The signature of each ``item`` and the maximum Hamming distance allowed within a pair."""

    signatures: DataFrame
    most_differences: int

    def passes(self, left_alias: str, right_alias: str) -> Column:
        """Return the filter predicate for two joined tables that both have signature columns."""
        xor_words = (
            F.col(f"{left_alias}.{name}").bitwiseXOR(F.col(f"{right_alias}.{name}"))
            for name in _SIGNATURE_COLUMNS
        )
        return sum(map(F.bit_count, xor_words)) <= self.most_differences


def build_signature_filter(
    cells: DataFrame, similarity: float, miss_rate: float, seed: int
) -> SignatureFilter:
    """Build a filter with a false-negative rate of about ``miss_rate`` at the given similarity.

    More similar pairs are rejected less often. ``cells`` must hold complete vectors, since sampling
    widens the angle between two vectors. Cells are range-partitioned before aggregation, so a long
    vector is split across tasks while a short one stays in one partition.
    """
    word_index = F.explode(F.sequence(F.lit(0), F.lit(len(_SIGNATURE_COLUMNS) - 1)))
    projection_signs = [
        F.sum(F.col("value") * _hyperplane_coordinate(bit)) > 0
        for bit in range(_WORD_BITS)
    ]
    bits = [
        F.shiftleft(sign.cast("long"), bit) for bit, sign in enumerate(projection_signs)
    ]
    words = [
        F.max(F.when(F.col("word") == i, F.col("bits")))
        for i in range(len(_SIGNATURE_COLUMNS))
    ]
    signatures = (
        cells.repartitionByRange(estimate_task_count(cells), "item", "feature")
        .withColumn("word", word_index)
        .withColumn("draw", F.xxhash64(F.lit(seed), "word", "feature"))
        .groupBy("item", "word")
        .agg(reduce(Column.bitwiseOR, bits).alias("bits"))
        .groupBy("item")
        .agg(*map(Column.alias, words, _SIGNATURE_COLUMNS))
    )
    return SignatureFilter(
        materialize(signatures, "signatures"),
        _max_hamming_distance(similarity, miss_rate),
    )


def _hyperplane_coordinate(plane_index: int) -> Column:
    """Return a feature's coordinate in a hyperplane's normal vector.

    The coordinate is a scaled sum of 63 random signs, which is approximately Gaussian.
    """
    return (
        F.bit_count(F.shiftrightunsigned(F.xxhash64("draw", F.lit(plane_index)), 1))
        - 31.5
    )


def _max_hamming_distance(similarity: float, miss_rate: float) -> int:
    """Return the smallest cutoff that misses at most ``miss_rate`` of pairs at this similarity."""
    num_bits = len(_SIGNATURE_COLUMNS) * _WORD_BITS
    p = math.acos(similarity) / math.pi
    tail_probability = 0.0
    for distance in range(num_bits, 0, -1):
        tail_probability += (
            math.comb(num_bits, distance)
            * p**distance
            * (1 - p) ** (num_bits - distance)
        )
        if tail_probability > miss_rate:
            return distance
    return 0
