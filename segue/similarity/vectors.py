"""Long-format sparse vectors, split by feature frequency, and their dot products."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from segue.functions.lookups import look_up
from segue.functions.numeric import exact_product, square, total
from segue.session import disable_broadcast, run_concurrently, spread
from segue.similarity.products import LowFrequencyFeatures
from segue.similarity.signatures import SignatureFilter
from segue.sources.scratch import materialize

# A feature with more items than this is high-frequency. A cell of any other feature appears in
# fewer than this many pairs, which keeps the total pair count linear in the input size.
FREQUENT_FEATURE_THRESHOLD = 1000
# Target number of items per salted join key within a high-frequency feature.
TILE_SIZE = 500
# Up to this many products are computed as rows in the JVM to avoid starting Python workers.
FEW_PRODUCTS = 200_000
# Below this limit, a sum of integer products is exact in double precision.
EXACT_FLOAT_LIMIT = 2.0**53

CELL_COLUMNS = ["item", "feature", "value"]
# The two item ids of a pair and their squared norms.
PAIR_COLUMNS = ["item", "other", "item_sq", "other_sq"]
# The ids of a pair and its additive columns, which can be updated incrementally.
DOT_COLUMNS = ["item", "other", "dot", "shared"]


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors prepared for similarity search. Build them with ``prepare``.

    Attributes:
        items: The materialized norms table.
        small_pairs: One row per pair (``item`` < ``other``) that shares a low-frequency feature.
            It has the ``PAIR_COLUMNS``; ``dot``, the dot product over those features; ``shared``,
            their count; ``place``, the best rank by weight of either item in any of them; and
            ``headroom``, an upper bound on what high-frequency features can add to the cosine.
        crowded: The cells of high-frequency features: ``item``, ``feature``, ``value``,
            ``sq_norm`` and the feature's frequency, ``size``. None if there are no such features.
        small: The low-frequency features, used to find individual pairs without generating every
            row of ``small_pairs``. None if those pairs were precomputed, signature-filtered or
            few in number, or if the item ids aren't integers.
    """

    items: DataFrame
    small_pairs: DataFrame
    crowded: DataFrame | None
    small: LowFrequencyFeatures | None = None

    def leading_pairs(
        self, count: int, required_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Return directed ``small_pairs`` covering ``required_pairs`` and all top-k candidates."""
        if self.small is not None:
            return self.small.leading_pairs(count, required_pairs)
        pairs = self.small_pairs
        if self.crowded is None:
            pairs = (
                _prune_dominated_pairs(pairs, count)
                if required_pairs is None
                else materialize(pairs, "pairs")
            )
        return _symmetrize_pairs(pairs, "dot", "headroom")

    def with_dots(
        self, pairs: DataFrame, leading_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Add the full ``dot`` product, possibly 0, to distinct rows with the ``PAIR_COLUMNS``.

        If ``leading_pairs`` is given, pairs missing from it get only their dot product over
        high-frequency features.
        """
        join_keys = ["item", "other"]
        if leading_pairs is None:
            leading_pairs = self.leading_pairs(0, pairs)
        # Use a shuffle hash join on the few requested pairs to avoid sorting the larger side.
        partial_dots = pairs.hint("shuffle_hash").join(
            leading_pairs.select(*join_keys, "dot"), join_keys, "left"
        )
        partial_dots = partial_dots.select(
            *pairs.columns, F.zeroifnull("dot").alias("dot")
        )
        return (
            partial_dots
            if self.crowded is None
            else add_dots(partial_dots, self.crowded)
        )

    def with_crowds(self, leading_pairs: DataFrame) -> DataFrame:
        """Add the high-frequency contribution to the ``dot`` of materialized ``leading_pairs``.

        The result has the ``PAIR_COLUMNS`` and ``dot``.
        """
        join_keys = ["item", "other"]
        columns = [*PAIR_COLUMNS, "dot"]
        if self.crowded is None:
            return leading_pairs.select(columns)
        is_complete = F.col("headroom") == 0
        complete_pairs, partial_pairs = (
            leading_pairs.filter(condition).select(columns)
            for condition in (is_complete, ~is_complete)
        )
        product_sum = F.sum(F.col("short_value") * F.col("long_value")).alias("added")
        frequent_dots = (
            join_shared_features(partial_pairs.select(join_keys), self.crowded)
            .groupBy(join_keys)
            .agg(product_sum)
        )
        joined = look_up(
            partial_pairs,
            partial_pairs.count(),
            materialize(frequent_dots, "crowd-dots"),
            join_keys,
        )
        return complete_pairs.union(
            joined.select(*PAIR_COLUMNS, F.col("dot") + F.zeroifnull("added"))
        )

    def small_dots(self) -> DataFrame:
        """Return the materialized ``DOT_COLUMNS`` of ``small_pairs``."""
        if self.small is not None:
            return self.small.all_dots()
        return materialize(self.small_pairs.select(DOT_COLUMNS), "pairs")

    def all_pairs(self) -> DataFrame:
        """Return every pair that shares a feature, with its full ``dot`` and ``shared`` count.

        The output is inherently quadratic in feature frequency. High-frequency features are salted
        into tiles to avoid skew in the self-join.
        """
        low_frequency_pairs = self.small_pairs.select(*PAIR_COLUMNS, "dot", "shared")
        if self.crowded is None:
            return low_frequency_pairs
        num_tiles = F.ceil(F.col("size") / TILE_SIZE)
        item_tile = F.pmod(F.xxhash64("item"), num_tiles)
        all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        cells = spread(self.crowded, "item", "feature")
        tile_keys = ["feature", "row", "column"]
        left = spread(
            cells.withColumn("row", item_tile).withColumn("column", all_tiles),
            *tile_keys,
        )
        right = spread(
            cells.withColumn("row", all_tiles).withColumn("column", item_tile),
            *tile_keys,
        )
        return (
            _join_cells(left, disable_broadcast(right), tile_keys)
            .select(*_product_columns(), F.lit(1).alias("shared"))
            .unionByName(low_frequency_pairs)
            .groupBy(PAIR_COLUMNS)
            .agg(F.sum("dot").alias("dot"), F.sum("shared").alias("shared"))
        )


def prepare(
    cells: DataFrame,
    norms: DataFrame,
    crowd_size: int = FREQUENT_FEATURE_THRESHOLD,
    reuse: bool = False,
    screen: SignatureFilter | None = None,
) -> SparseVectors:
    """Split features by frequency and build the pairs that share a low-frequency feature.

    Args:
        cells: A materialized table of ``item``, ``feature`` and a positive ``value``.
        norms: One row per ``item`` with ``sq_norm``, the squared norm used to normalize its dot
            products, and any other columns.
        crowd_size: The item count above which a feature is high-frequency. It affects
            performance, never results.
        reuse: Whether to materialize ``small_pairs`` because they will be read more than once.
        screen: Signature filter for approximate search. Low-frequency features generate only the
            pairs that pass it.
    """
    items, item_norms, cells, frequent_cells, num_products = (
        _split_by_feature_frequency(cells, norms, crowd_size)
    )
    pairs = _low_frequency_pairs(cells.join(item_norms, "item"), screen)
    has_integer_ids = isinstance(cells.schema["item"].dataType, IntegralType)
    use_block_scoring = (
        has_integer_ids and screen is None and num_products > FEW_PRODUCTS
    )
    low_frequency_features = (
        LowFrequencyFeatures(cells, item_norms, num_products)
        if use_block_scoring
        else None
    )
    should_materialize = reuse or (
        frequent_cells is not None and low_frequency_features is None
    )
    return SparseVectors(
        items,
        materialize(pairs, "pairs") if should_materialize else pairs,
        frequent_cells,
        low_frequency_features,
    )


def prepare_from_dots(
    dots: DataFrame,
    cells: DataFrame,
    norms: DataFrame,
    crowd_size: int = FREQUENT_FEATURE_THRESHOLD,
) -> SparseVectors:
    """Build vectors like ``prepare``, from precomputed low-frequency pairs in ``DOT_COLUMNS``."""
    items, item_norms, _, frequent_cells, _ = _split_by_feature_frequency(
        cells, norms, crowd_size
    )
    pairs = (
        dots.join(item_norms.toDF("item", "item_sq", "item_reach"), "item")
        .join(item_norms.toDF("other", "other_sq", "other_reach"), "other")
        .withColumns(
            {"headroom": F.col("item_reach") * F.col("other_reach"), "place": F.lit(0)}
        )
        .drop("item_reach", "other_reach")
    )
    return SparseVectors(
        items,
        pairs if frequent_cells is None else materialize(pairs, "pairs"),
        frequent_cells,
    )


def sum_dot_products(partial_dots: DataFrame) -> DataFrame:
    """Aggregate rows in ``DOT_COLUMNS`` to one row per pair."""
    sums = [F.sum(name).alias(name) for name in ("dot", "shared")]
    return partial_dots.groupBy("item", "other").agg(*sums)


def add_dots(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the contribution of ``cells`` to the ``dot`` of distinct (``item``, ``other``) pairs."""
    group_keys = [name for name in pairs.columns if name != "dot"]
    pairs = materialize(pairs, "asked-pairs")
    product = (F.col("short_value") * F.col("long_value")).alias("dot")
    partial_dots = (
        join_shared_features(pairs, cells)
        .select(*group_keys, product)
        .unionByName(pairs)
    )
    return partial_dots.groupBy(group_keys).agg(F.sum("dot").alias("dot"))


def join_shared_features(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per pair and shared ``feature``, with ``short_value`` and ``long_value``.

    Expands the vector with fewer cells and looks up its features in the other. All joins are inner
    joins, so adaptive query execution can split a skewed item on either side.
    """
    vector_sizes = materialize(cells.groupBy("item").count(), "vector-sizes")
    is_other_shorter = F.col("other_cells") < F.col("item_cells")
    shorter_item = (
        F.when(is_other_shorter, F.col("other")).otherwise(F.col("item")).alias("short")
    )
    longer_item = (
        F.when(is_other_shorter, F.col("item")).otherwise(F.col("other")).alias("long")
    )
    values = cells.select(CELL_COLUMNS)
    return (
        pairs.join(vector_sizes.toDF("item", "item_cells"), "item")
        .join(vector_sizes.toDF("other", "other_cells"), "other")
        .select(*pairs.columns, shorter_item, longer_item)
        .join(values.toDF("short", "feature", "short_value"), "short")
        .join(values.toDF("long", "feature", "long_value"), ["long", "feature"])
        .drop("short", "long")
    )


def exact_dots(
    pairs: DataFrame,
    cells: DataFrame,
    frequent_cells: DataFrame | None,
    leading_pairs: DataFrame,
) -> DataFrame:
    """Compute the exact ``dot`` product of integer cells as a decimal.

    ``pairs`` must be materialized and distinct, and each must share a feature. The low-frequency
    contribution is read from ``leading_pairs``, which must include these pairs. The contribution of
    ``frequent_cells``, and any sum too large to be exact in a double, is computed from ``cells``.
    Other leading pairs also appear with partial dot products, so join the result back to ``pairs``.
    """
    join_keys = ["item", "other"]

    def compute_exact_products(
        pair_subset: DataFrame, cell_subset: DataFrame
    ) -> DataFrame:
        return join_shared_features(pair_subset, cell_subset).select(
            *join_keys, exact_product("short_value", "long_value")
        )

    is_exact = F.col("dot") < EXACT_FLOAT_LIMIT
    partial_dots = [
        leading_pairs.filter(is_exact).select(
            *join_keys, F.col("dot").cast("long").cast("decimal(38,0)")
        )
    ]
    if frequent_cells is not None:
        frequent_features = materialize(
            frequent_cells.select("feature").distinct(), "crowds"
        )
        partial_dots.append(
            compute_exact_products(
                pairs,
                materialize(cells.join(frequent_features, "feature"), "crowd-cells"),
            )
        )
        cells = cells.join(frequent_features, "feature", "left_anti")
    if not leading_pairs.filter(~is_exact).isEmpty():
        partial_dots.append(
            compute_exact_products(
                pairs.join(leading_pairs.filter(~is_exact), join_keys, "left_semi"),
                cells,
            )
        )
    products = reduce(DataFrame.union, partial_dots).toDF(*join_keys, "dot")
    return products.groupBy(join_keys).agg(F.sum("dot").alias("dot"))


def shared_dot_products(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute ``dot`` between two sets of cells, one of which must have few items per feature."""
    return (
        left.alias("a")
        .join(right.alias("b"), "feature")
        .select(_product_columns())
        .filter(F.col("item") != F.col("other"))
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("dot").alias("dot"))
    )


def squared_weight() -> Column:
    """Return a cell's squared value as a fraction of its item's squared norm."""
    return square(F.col("value")) / F.col("sq_norm")


def order_by_weight_desc() -> list[Column]:
    """Return the sort order for a feature's items: descending normalized weight, then id."""
    return [squared_weight().desc(), F.asc("item")]


def cosine() -> Column:
    """Return the cosine similarity of a pair from its ``dot`` product and squared norms."""
    return F.col("dot") / F.sqrt(F.col("item_sq") * F.col("other_sq"))


def _split_by_feature_frequency(
    cells: DataFrame, norms: DataFrame, crowd_size: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame | None, int]:
    """Split cells into low-frequency and high-frequency features.

    Returns the materialized norms; each item's ``sq_norm`` and ``reach``, the norm of its unit
    vector over high-frequency features; the low-frequency cells; the high-frequency cells, or None;
    and the number of products within low-frequency features.
    """
    frequencies = cells.groupBy("feature").agg(F.count("*").alias("size"))
    frequency = F.col("size")
    frequent_features = frequencies.filter(frequency > crowd_size)
    product_count = total(F.when(frequency <= crowd_size, frequency * frequency))
    stats = frequencies.agg(F.count_if(frequency > crowd_size), product_count)
    (num_frequent_features, num_products), items = run_concurrently(
        cells.sparkSession, stats.first, lambda: materialize(norms, "items")
    )
    item_norms = items.select("item", "sq_norm")
    if not num_frequent_features:
        return (
            items,
            item_norms.withColumn("reach", F.lit(0.0)),
            cells,
            None,
            num_products,
        )

    frequent_features = materialize(frequent_features, "crowds")
    frequent_cells = materialize(
        cells.join(frequent_features, "feature").join(item_norms, "item"), "crowded"
    )
    frequent_norms = frequent_cells.groupBy("item").agg(
        F.sqrt(F.sum(squared_weight())).alias("reach")
    )
    item_norms = materialize(
        item_norms.join(frequent_norms, "item", "left").fillna({"reach": 0.0}),
        "lengths",
    )
    return (
        items,
        item_norms,
        cells.join(frequent_features, "feature", "left_anti"),
        frequent_cells,
        num_products,
    )


def _product_columns() -> list[Column]:
    """Return the pair columns and ``dot`` contribution of joined cells aliased ``a`` and ``b``."""
    return [
        F.col("a.item").alias("item"),
        F.col("b.item").alias("other"),
        F.col("a.sq_norm").alias("item_sq"),
        F.col("b.sq_norm").alias("other_sq"),
        (F.col("a.value") * F.col("b.value")).alias("dot"),
    ]


def _low_frequency_pairs(cells: DataFrame, screen: SignatureFilter | None) -> DataFrame:
    if screen:
        cells = cells.join(screen.signatures, "item")
    weight_rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(*order_by_weight_desc())
    )
    cells = spread(cells, "feature").withColumn("place", weight_rank)
    # By Cauchy-Schwarz, high-frequency features add at most the product of the two items' norms
    # over those features.
    max_frequent_contribution = (F.col("a.reach") * F.col("b.reach")).alias("headroom")
    return (
        _join_cells(cells, cells, ["feature"])
        .filter(screen.passes("a", "b") if screen else F.lit(True))
        .select(
            *_product_columns(),
            max_frequent_contribution,
            F.least("a.place", "b.place").alias("place"),
        )
        .groupBy("item", "other")
        .agg(
            *(F.max(name).alias(name) for name in ("item_sq", "other_sq", "headroom")),
            F.sum("dot").alias("dot"),
            F.count("*").alias("shared"),
            F.min("place").alias("place"),
        )
    )


def _prune_dominated_pairs(small_pairs: DataFrame, count: int) -> DataFrame:
    """Drop pairs whose only shared feature has ``count`` better candidates for both items."""
    return small_pairs.filter((F.col("shared") > 1) | (F.col("place") <= count + 1))


def _symmetrize_pairs(pairs: DataFrame, *kept: str) -> DataFrame:
    """Emit each pair in both directions, passing through the ``kept`` columns."""
    swapped_columns = [
        F.col(PAIR_COLUMNS[i ^ 1]).alias(name) for i, name in enumerate(PAIR_COLUMNS)
    ]
    return pairs.select(
        F.inline(F.array(F.struct(*PAIR_COLUMNS), F.struct(swapped_columns))), *kept
    )


def _join_cells(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join cells, aliased ``a`` and ``b``, on keys that each have a bounded number of items."""
    return (
        left.alias("a")
        .join(right.alias("b"), join_keys)
        .filter(F.col("a.item") < F.col("b.item"))
    )
