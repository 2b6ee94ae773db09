"""Market basket analysis: top co-purchased products, frequent itemsets and product families. All counts are exact."""

from fractions import Fraction
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    getbit,
    inline,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillstream.operators.baskets import (
    PAIR_KEYS,
    SPAN_KEYS,
    Baskets,
    assign_tiles,
    find_large_basket_pairs,
)
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import look_up
from tillstream.operators.ordered import top_k_per_group
from tillstream.sources.workspace import materialize

# Growth factor of the tile range per companion search iteration. Up to this many tiles take a single iteration.
_TILE_GROWTH = 8


def top_companions(baskets: Baskets, k: int = 5) -> DataFrame:
    """Return each product's top `k` companions by shared basket count, breaking ties by ID.

    `confidence` is the fraction of the product's baskets that contain the companion, and `lift` is
    the confidence divided by the companion's support across all baskets.
    """
    small_pairs = baskets.small_pairs()
    both_directions = arrays_zip(array(*PAIR_KEYS), array(*reversed(PAIR_KEYS)))
    pairs = small_pairs.select(inline(both_directions).alias(*PAIR_KEYS), "baskets")
    top_pairs = (
        _best(pairs, k)
        if baskets.large is None
        else _top_pairs_with_large_baskets(baskets, materialize(pairs), k)
    )
    confidence = col("baskets") / col("held_in")
    return baskets.with_product_counts(top_pairs).select(
        "productId",
        "companion_rank",
        "companion_id",
        col("baskets").alias("shared_baskets"),
        confidence.alias("confidence"),
        (confidence / (col("companion_held_in") / baskets.count)).alias("lift"),
    )


def frequent_bundles(
    baskets: Baskets,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of two to `max_size` products that meet both `min_baskets` and `min_support`.

    Uses Apriori (Agrawal and Srikant, 1994): infrequent products are pruned first, then itemsets grow
    one product at a time, and a candidate is counted only if all its subsets are frequent. Items are
    in ascending order from `product_1`; unused columns are null.
    """
    min_count = max(min_baskets, ceil(baskets.count * min_support))
    baskets = baskets.restricted_to(
        baskets.products.filter(col("held_in") >= min_count)
    )
    product_cols = [f"product_{position}" for position in range(1, max_size + 1)]
    bundles = itemsets = materialize(
        baskets.pairs_that(lambda shared_count, *_: shared_count >= min_count).toDF(
            *product_cols[:2], "baskets"
        )
    )
    pairs = itemsets.drop("baskets")
    for size in range(3, max_size + 1):
        item_cols = product_cols[:size]
        prev_itemsets = itemsets.drop("baskets")
        candidates = prev_itemsets.join(pairs.toDF(*item_cols[-2:]), item_cols[-2])
        for subset in list(combinations(item_cols, size - 1))[1:]:
            candidates = candidates.join(
                prev_itemsets.toDF(*subset), list(subset), "left_semi"
            )
        candidates = materialize(candidates.select(*item_cols))
        itemsets = materialize(
            baskets.count_sets(candidates).filter(col("baskets") >= min_count)
        )
        bundles = bundles.unionByName(itemsets, allowMissingColumns=True)
    return bundles.select(
        *product_cols,
        F.size(array_compact(array(*product_cols))).alias("bundle_size"),
        "baskets",
        (col("baskets") / baskets.count).alias("support"),
    )


def product_families(
    baskets: Baskets, min_baskets: int = 2, min_overlap: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Assign each product to a family: its connected component, identified by the smallest product ID.

    Two products are linked if they share at least `min_baskets` baskets and their basket sets have a
    Jaccard similarity of at least `min_overlap`. Products with identical basket sets have the same edges,
    so they are collapsed into one representative, and the edges among them are counted without enumeration.
    """

    def is_linked(
        shared_count: Column, left_count: Column, right_count: Column
    ) -> Column:
        union_count = left_count + right_count - shared_count
        return (shared_count >= min_baskets) & (
            shared_count * min_overlap.denominator
            >= union_count * min_overlap.numerator
        )

    equivalence_classes = baskets.twins()
    representatives = equivalence_classes.filter(
        col("productId") == col("first_twin")
    ).select("productId", "twins")
    edges = materialize(
        baskets.restricted_to(representatives).pairs_that(is_linked).select(*PAIR_KEYS)
    )
    directed_edges = edges.select(
        inline(arrays_zip(array(*PAIR_KEYS), array(*reversed(PAIR_KEYS)))).alias(
            "node", "productId"
        )
    )
    external_degrees = (
        directed_edges.join(representatives, "productId")
        .groupBy("node")
        .agg(F.sum("twins").alias("outward"))
    )
    components = connected_components(edges.toDF("source", "target"))

    # Equivalent products in too few baskets to be linked to each other have no edges at all.
    is_class_linked = is_linked(*[col("held_in")] * 3)
    nodes = equivalence_classes.join(baskets.products, "productId").select(
        "productId",
        when(is_class_linked, col("first_twin"))
        .otherwise(col("productId"))
        .alias("node"),
        when(is_class_linked, col("twins") - 1).otherwise(0).alias("inward"),
    )
    members = look_up(
        nodes, external_degrees.join(components, "node", "left"), ["node"]
    ).select(
        "productId",
        coalesce("root", "node").alias("family_id"),
        (col("inward") + zeroifnull("outward")).alias("links"),
    )
    family_sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return look_up(members, family_sizes, ["family_id"]).select(
        "productId", "family_id", "family_size", "links"
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, ["productId"], [desc("baskets"), "companion_id"], k, "companion_rank"
    )


def _top_pairs_with_large_baskets(
    baskets: Baskets, small_pairs: DataFrame, k: int
) -> DataFrame:
    """Compute each product's exact top `k` pairs without enumerating all pairs in large baskets.

    A few seed candidates are counted first, and the k-th best sets the product's threshold (`bar`).
    Further pairs are counted only if their upper bound (`ceiling`) reaches it. All tiles are searched,
    in exponentially growing batches from the smallest IDs up. Smaller IDs win ties, so each batch
    tightens the threshold for the next.
    """
    masks = materialize(baskets.large.join(baskets.products, "productId"))
    seed_pairs = find_large_basket_pairs(
        masks, assign_tiles(_select_seed_candidates(masks, k + 1)), lit(True)
    )
    top_pairs = materialize(
        _best(baskets.complete_pairs(_best(small_pairs, k), seed_pairs), k)
    )

    upper_bound = col("ceiling")
    threshold = col("bar")
    is_candidate = (upper_bound > threshold) | (
        (upper_bound == threshold) & (col("companion_id") <= col("bar_id"))
    )
    companions = assign_tiles(masks)
    last_tile = companions.agg(F.max("tile")).first()[0]
    start = 0
    end = _TILE_GROWTH if last_tile < _TILE_GROWTH else 1
    while start <= last_tile:
        thresholds = (
            top_pairs.filter(col("companion_rank") == k)
            .select(*PAIR_KEYS, "baskets")
            .toDF("productId", "bar_id", "bar")
        )
        # A product without a threshold has fewer than k companions, all of which are already in top_pairs.
        small_candidates = (
            baskets.with_ceiling(small_pairs)
            .join(thresholds, "productId", "left")
            .filter(threshold.isNull() | is_candidate)
        )
        batch = companions.filter(col("tile").between(start, end - 1))
        large_candidates = find_large_basket_pairs(
            _select_prefix_filter_masks(masks.join(thresholds, "productId")),
            batch,
            is_candidate,
        )
        pair_counts = baskets.complete_pairs(
            small_candidates,
            large_candidates.select(*PAIR_KEYS).union(top_pairs.select(*PAIR_KEYS)),
        )
        top_pairs = materialize(_best(pair_counts, k))
        start, end = end, end * _TILE_GROWTH
    return top_pairs


def _select_prefix_filter_masks(masks: DataFrame) -> DataFrame:
    """Apply prefix filtering to each product's masks, ordered by descending bit count.

    Keeps enough masks that a companion overlapping none of them cannot reach the threshold (`bar`).
    """
    product_window = Window.partitionBy("productId").orderBy(
        bit_count("days").desc(), *SPAN_KEYS
    )
    preceding_count = F.sum(bit_count("days")).over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = col("in_large") - zeroifnull(preceding_count)
    eligible_masks = masks.filter(col("in_large") >= col("bar"))
    return (
        eligible_masks.withColumn("remaining", remaining)
        .filter(col("remaining") >= col("bar"))
        .drop("remaining")
    )


def _select_seed_candidates(masks: DataFrame, k: int) -> DataFrame:
    """Select the masks of each large basket's `k` most frequent products and `k` smallest IDs, which win ties."""
    is_member = getbit("days", col("day")) == 1
    items = masks.withColumn("day", explode(sequence(lit(0), lit(63)))).filter(
        is_member
    )
    most_frequent = top_k_per_group(
        items, [*SPAN_KEYS, "day"], [desc("in_large"), "productId"], k, "place"
    )
    first_by_id = top_k_per_group(items, [*SPAN_KEYS, "day"], ["productId"], k, "place")
    return most_frequent.union(first_by_id).select(*masks.columns).distinct()
