"""Exact itemset support counts over shopping baskets of any size.

A basket is the set of products that one customer bought on one UTC day. Most baskets are small, so
enumerating their pairs is cheap. A shared account can buy the whole catalog every day, so large
baskets are never exploded into pairs. They are stored as bitmasks instead, one per customer, product
and 64-day span. An itemset is counted by intersecting masks, and only if an upper bound on its count
shows that it could affect the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    shiftright,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.functions.times import DAY, floor_div, time_bucket
from tillstream.operators.joins import salted_join, look_up
from tillstream.operators.ordered import assign_range_blocks, with_prefix_sums
from tillstream.sources.workspace import materialize

# A customer's baskets in a span are treated as large if their total pair count exceeds this threshold.
# It affects only the execution strategy, never the results.
MAX_LISTED_PAIRS = 125_000

PAIR_KEYS = ["productId", "companion_id"]
SPAN_KEYS = ["customerId", "span"]
_BASKET_KEYS = [*SPAN_KEYS, "day"]
_MEMBERS_PER_TILE = 256
_MAX_BROADCAST_SPANS = 100_000

# Takes a pair's shared basket count, then each product's basket count. It must be monotonic: once true,
# it stays true when the first argument increases or the others decrease.
PairPredicate = Callable[[Column, Column, Column], Column]


@dataclass(frozen=True)
class Baskets:
    """A collection of `count` baskets, split by size into two DataFrames.

    `small` has one row per basket with its sorted `products`. `large` has one row per `SPAN_KEYS` and product,
    with a bit set in `days` for each large basket containing the product; it is None if no basket is large.
    """

    count: int
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, sales: DataFrame, max_listed_pairs: int = MAX_LISTED_PAIRS
    ) -> "Baskets":
        """Build baskets from sales with a customer, a product, a date and a positive quantity."""
        day = time_bucket("transactionDate", DAY)
        items = (
            sales.filter(col("productQuantity") > 0)
            .dropna(subset=["customerId", "productId", "transactionDate"])
            .select(
                "customerId",
                shiftright(day, 6).alias("span"),
                day.bitwiseAND(63).alias("day"),
                "productId",
            )
        )
        size = col("size")
        spans = (
            items.groupBy(*_BASKET_KEYS)
            .agg(count_distinct("productId").alias("size"))
            .groupBy(*SPAN_KEYS)
            .agg(
                F.count("*").alias("baskets"),
                (F.sum(size * (size - 1) / 2) > max_listed_pairs).alias("is_large"),
            )
        )
        # Keep one row per span of large baskets, and aggregate all other spans into one row with null keys.
        keys_if_large = {key: when(col("is_large"), col(key)) for key in SPAN_KEYS}
        basket_counts = materialize(
            _sum_basket_counts(spans.withColumns(keys_if_large), SPAN_KEYS)
        )
        num_baskets, num_large_spans = basket_counts.agg(
            zeroifnull(F.sum("baskets")), F.count("span")
        ).first()

        large = None
        if num_large_spans:
            basket_counts = (
                broadcast(basket_counts)
                if num_large_spans <= _MAX_BROADCAST_SPANS
                else basket_counts
            )
            day_bit = call_function(
                "shiftleft", lit(1).cast("long"), col("day").cast("int")
            )
            large_basket_items = items.join(basket_counts, SPAN_KEYS, "left_semi")
            large = materialize(
                large_basket_items.groupBy(*SPAN_KEYS, "productId").agg(
                    bit_or(day_bit).alias("days")
                )
            )
            items = items.join(basket_counts, SPAN_KEYS, "left_anti")
        return cls(num_baskets, _listed(items), large)

    @cached_property
    def products(self) -> DataFrame:
        """Each product's total basket count (`held_in`) and large basket count (`in_large`)."""
        counts = self.small.select(explode("products"), lit(1), lit(0)).toDF(
            "productId", "held_in", "in_large"
        )
        if self.large is not None:
            counts = counts.union(
                self.large.select("productId", bit_count("days"), bit_count("days"))
            )
        sums = [F.sum(name).alias(name) for name in ("held_in", "in_large")]
        return materialize(counts.groupBy("productId").agg(*sums))

    def restricted_to(self, products: DataFrame) -> "Baskets":
        """Filter the contents of each basket to the distinct `productId` values in `products`."""
        products = materialize(products.select("productId"))
        items = self.small.select(*_BASKET_KEYS, explode("products").alias("productId"))
        large = self.large
        if large is not None:
            large = materialize(
                large.join(products, "productId", "left_semi").select(*large.columns)
            )
        return Baskets(
            self.count, _listed(items.join(products, "productId", "left_semi")), large
        )

    def twins(self) -> DataFrame:
        """Group products with identical basket sets into equivalence classes.

        Returns each product with its class size (`twins`, including itself) and the smallest ID in its class
        (`first_twin`). Basket sets are compared by an order-independent 128-bit hash to avoid collecting them.
        """
        occurrences = self.small.select(
            explode("products").alias("productId"), *_BASKET_KEYS
        )
        if self.large is not None:
            occurrences = occurrences.union(
                self.large.select("productId", *SPAN_KEYS, "days")
            )
        hash_halves = [
            bit_xor(xxhash64(lit(half), *_BASKET_KEYS)).alias(half)
            for half in ("low", "high")
        ]
        fingerprints = materialize(occurrences.groupBy("productId").agg(*hash_halves))
        classes = fingerprints.groupBy("low", "high").agg(
            F.count("*").alias("twins"), F.min("productId").alias("first_twin")
        )
        return materialize(
            look_up(fingerprints, classes, ["low", "high"]).drop("low", "high")
        )

    def with_product_counts(self, pairs: DataFrame) -> DataFrame:
        """Join the counts in `products` to both sides of each pair, prefixing the companion's with `companion_`."""
        companions = self.products.toDF(
            "companion_id", "companion_held_in", "companion_in_large"
        )
        return pairs.join(self.products, "productId").join(companions, "companion_id")

    def small_pairs(self) -> DataFrame:
        """Count the small `baskets` containing each pair, with `productId` < `companion_id`."""
        exploded = self.small.select(
            "products", posexplode("products").alias("place", "productId")
        )
        pairs = exploded.select(
            "productId",
            explode(_slice_after("products", "place")).alias("companion_id"),
        )
        return pairs.groupBy(*PAIR_KEYS).agg(F.count("*").alias("baskets"))

    def pairs_that(self, predicate: PairPredicate) -> DataFrame:
        """Return exact shared `baskets` counts for pairs satisfying `predicate`, with `productId` < `companion_id`."""
        basket_count = col("held_in")
        large_count = col("in_large")
        companion_basket_count = col("companion_held_in")
        pairs = self.small_pairs()
        if self.large is not None:
            is_candidate = predicate(
                col("ceiling"), basket_count, companion_basket_count
            )
            # With no shared small basket, the best case is a companion found in exactly the product's large baskets.
            eligible_masks = self.large.join(self.products, "productId").filter(
                predicate(large_count, basket_count, large_count)
            )
            large_pairs = find_large_basket_pairs(
                eligible_masks, assign_tiles(eligible_masks), is_candidate
            )
            large_pairs = large_pairs.filter(col("productId") < col("companion_id"))
            pairs = self.complete_pairs(
                self.with_ceiling(pairs).filter(is_candidate), large_pairs
            )
        matching_pairs = self.with_product_counts(pairs).filter(
            predicate(col("baskets"), basket_count, companion_basket_count)
        )
        return matching_pairs.select(*PAIR_KEYS, "baskets")

    def with_ceiling(self, small_pairs: DataFrame) -> DataFrame:
        """Add product counts and `ceiling`, an upper bound on each pair's shared baskets, including large ones."""
        upper_bound = col("baskets") + least("in_large", "companion_in_large")
        return self.with_product_counts(small_pairs).withColumn("ceiling", upper_bound)

    def complete_pairs(
        self, small_pairs: DataFrame, other_pairs: DataFrame
    ) -> DataFrame:
        """Add shared large basket counts to `small_pairs` and to `other_pairs`, whose counts start at 0."""
        pairs = small_pairs.select(*PAIR_KEYS, "baskets").union(
            other_pairs.select(*PAIR_KEYS, lit(0))
        )
        pairs = materialize(_sum_basket_counts(pairs, PAIR_KEYS))
        return _sum_basket_counts(
            pairs.union(self._in_large(pairs, PAIR_KEYS)), PAIR_KEYS
        )

    def count_sets(self, itemsets: DataFrame) -> DataFrame:
        """Add a `baskets` count to distinct `itemsets`, whose columns are product IDs in ascending order.

        Itemsets found in no basket are dropped. Within a basket, an itemset is extended one product at
        a time and pruned as soon as it is not a prefix of any requested itemset.
        """
        item_cols = itemsets.columns
        matches = self.small.filter(F.size("products") >= len(item_cols))
        for size, item_col in enumerate(item_cols, start=1):
            matches = matches.select(
                "*", posexplode("products").alias("place", item_col)
            )
            matches = matches.join(
                itemsets.select(*item_cols[:size]), item_cols[:size], "left_semi"
            )
            matches = matches.withColumn(
                "products", _slice_after("products", "place")
            ).drop("place")
        matches = matches.select(*item_cols, lit(1).alias("baskets"))
        return _sum_basket_counts(
            (
                matches
                if self.large is None
                else matches.union(self._in_large(itemsets, item_cols))
            ),
            item_cols,
        )

    def _in_large(self, itemsets: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        """Count the large baskets containing each itemset, per span."""
        matches = itemsets.select(*item_cols).join(
            self.large.withColumnRenamed("productId", item_cols[0]), item_cols[0]
        )
        for item_col in item_cols[1:]:
            matches = matches.join(
                self.large.toDF(*SPAN_KEYS, item_col, "member_days"),
                [*SPAN_KEYS, item_col],
            )
            matches = matches.withColumn(
                "days", col("days").bitwiseAND(col("member_days"))
            ).drop("member_days")
        return matches.filter(col("days") != 0).select(
            *item_cols, bit_count("days").alias("baskets")
        )


def assign_tiles(masks: DataFrame) -> DataFrame:
    """Group masks, joined with their product counts, into companion tiles for `find_large_basket_pairs`.

    Companions of similar frequency share a bucket (`shelf`), within which `tile` increases with product ID.
    """
    bucket_keys = [*SPAN_KEYS, "shelf"]
    bucketed = masks.withColumns({"shelf": floor(log2("in_large")), "members": lit(1)})
    indexed = with_prefix_sums(
        assign_range_blocks(bucketed, *bucket_keys, "productId"),
        bucket_keys,
        ["productId"],
        ["members"],
    )
    return materialize(
        indexed.select(
            *bucket_keys,
            floor_div(col("members_before"), _MEMBERS_PER_TILE).alias("tile"),
            col("productId").alias("companion_id"),
            *[
                col(name).alias(f"companion_{name}")
                for name in ("held_in", "in_large", "days")
            ],
        )
    )


def find_large_basket_pairs(
    masks: DataFrame, companions: DataFrame, is_candidate: Column
) -> DataFrame:
    """Find product-companion pairs that share a large basket and satisfy `is_candidate`, once per span.

    `is_candidate` may reference the columns of `masks`, `companion_id`, `companion_held_in` and `ceiling`,
    an upper bound on the pair's shared large baskets. It must stay true for a smaller ID, fewer baskets
    or a higher bound, because a whole tile is pruned if its best-case values fail the condition.
    """
    tile_keys = [*SPAN_KEYS, "shelf", "tile"]
    tile_bounds = companions.groupBy(*tile_keys).agg(
        F.min("companion_id").alias("companion_id"),
        F.min("companion_held_in").alias("companion_held_in"),
        F.max("companion_in_large").alias("companion_in_large"),
    )
    candidate_tiles = (
        salted_join(masks, tile_bounds, SPAN_KEYS, spread_by="productId")
        .withColumn("ceiling", least("in_large", "companion_in_large"))
        .filter(is_candidate)
        .select(*masks.columns, "shelf", "tile")
    )
    shared_in_span = bit_count(col("days").bitwiseAND(col("companion_days")))
    other_spans_bound = least(
        *[
            col(f"{prefix}in_large") - bit_count(f"{prefix}days")
            for prefix in ("", "companion_")
        ]
    )
    return (
        salted_join(candidate_tiles, companions, tile_keys, spread_by="productId")
        .withColumn("ceiling", shared_in_span + other_spans_bound)
        .filter(
            (shared_in_span > 0)
            & (col("productId") != col("companion_id"))
            & is_candidate
        )
    )


def _listed(items: DataFrame) -> DataFrame:
    return materialize(
        items.groupBy(*_BASKET_KEYS).agg(
            sort_array(collect_set("productId")).alias("products")
        )
    )


def _slice_after(array_col: str, index_col: str) -> Column:
    """Return the elements of `array_col` after the zero-based position in `index_col`."""
    return F.slice(array_col, col(index_col) + 2, F.size(array_col))


def _sum_basket_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("baskets").alias("baskets"))
