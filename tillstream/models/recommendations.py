"""Item-to-item product recommendations based on co-occurrence in purchase histories.

Two products co-occur once for each customer whose history has them within the same context window,
as in a skip-gram language model. Each purchase is paired with a bounded number of others, so the cost
is linear in the number of purchases, even for an account that has bought the whole catalog.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillstream.operators.ordered import (
    assign_range_blocks,
    top_k_per_group,
    with_prefix_sums,
)
from tillstream.sources.workspace import materialize

_CUSTOMER_PRODUCT_KEYS = ["customerId", "productId"]
# Affinities are stored as fixed-point integers so that their sums do not depend on aggregation order.
_AFFINITY_SCALE = 10**6


@dataclass(frozen=True)
class Recommender:
    """Item-based collaborative filtering model.

    `owned` holds each customer's purchased products, `companions` each product's nearest neighbours,
    and `chart` the product popularity ranking.
    """

    owned: DataFrame
    companions: DataFrame
    chart: DataFrame

    @classmethod
    def fit(
        cls, sales: DataFrame, window_size: int = 10, max_companions: int = 20
    ) -> "Recommender":
        """Fit on sales with a customer, a product and a positive quantity, ignoring repeat purchases.

        Each customer's products are ordered by first purchase, and each is paired with the `window_size`
        products before and after it. A product's `affinity` to another is the fraction of its buyers for
        whom the two co-occur. The model keeps the top `max_companions` per product.
        """
        order_by = ["first_bought", "productId"]
        first_purchases = (
            _filter_purchases(sales)
            .groupBy(*_CUSTOMER_PRODUCT_KEYS)
            .agg(F.min("transactionDate").alias("first_bought"))
        )
        with_blocks = assign_range_blocks(
            first_purchases, "customerId", *order_by
        ).withColumn("products", lit(1))
        indexed = with_prefix_sums(with_blocks, ["customerId"], order_by, ["products"])
        purchases = materialize(
            indexed.select(
                *_CUSTOMER_PRODUCT_KEYS,
                col("products_before").alias("turn"),
                "products_total"
            )
        )
        popularity = _rank_by_popularity(purchases)

        # Collect each chunk of a history together with the next, so no group exceeds twice the window size.
        chunk_id = floor(col("turn") / window_size)
        chunks = (
            purchases.withColumn(
                "stretch", explode(sequence(greatest(chunk_id - 1, lit(0)), chunk_id))
            )
            .groupBy("customerId", "stretch")
            .agg(
                sort_array(collect_list(struct("turn", "productId")))[
                    "productId"
                ].alias("products")
            )
        )
        pairs = (
            chunks.select(
                "products",
                posexplode(F.slice("products", 1, window_size)).alias("at", "one"),
            )
            .select(
                "one",
                explode(F.slice("products", col("at") + 2, window_size)).alias("other"),
            )
            .select(inline(arrays_zip(array("one", "other"), array("other", "one"))))
            .toDF("productId", "companion")
        )
        pair_counts = pairs.groupBy("productId", "companion").count()
        top_pairs = top_k_per_group(
            pair_counts,
            ["productId"],
            [desc("count"), "companion"],
            max_companions,
            "rank",
        )
        affinity = ceil(col("count") / col("buyers") * _AFFINITY_SCALE).alias(
            "affinity"
        )
        affinities = top_pairs.join(popularity, "productId").select(
            "productId", "companion", affinity
        )
        return cls(purchases, materialize(affinities), popularity)

    def picks(self, k: int = 5) -> DataFrame:
        """Recommend each customer's top `k` unpurchased products by total affinity to their purchases.

        Popularity breaks ties and is the fallback when there are too few companions.
        """
        related = self.owned.join(self.companions, "productId").select(
            "customerId", "companion", "affinity"
        )
        return self._best(self._chart_offers(k).union(related), k)

    def best_sellers(self, k: int = 5) -> DataFrame:
        """Return each customer's top `k` unpurchased products by number of buyers."""
        return self._best(self._chart_offers(k), k)

    def hit_rates(
        self, recommendations: DataFrame, holdout_sales: DataFrame, k: int = 5
    ) -> DataFrame:
        """Compute the hit rate of `recommendations` and of a top-`k` popularity baseline on `holdout_sales`.

        The hit rate is the fraction of evaluated customers (`judged`) who bought a recommended product.
        A customer is evaluated only if they later bought a product that could have been recommended to them.
        """
        new_purchases = (
            _filter_purchases(holdout_sales)
            .select(*_CUSTOMER_PRODUCT_KEYS)
            .distinct()
            .join(self.owned, _CUSTOMER_PRODUCT_KEYS, "left_anti")
            .join(self.chart, "productId", "left_semi")
            .join(self.owned.filter(col("turn") == 0), "customerId", "left_semi")
        )
        methods = {"companions": recommendations, "popularity": self.best_sellers(k)}
        for method, recommended in methods.items():
            new_purchases = new_purchases.join(
                recommended.select(*_CUSTOMER_PRODUCT_KEYS, lit(True).alias(method)),
                _CUSTOMER_PRODUCT_KEYS,
                "left",
            )
        return (
            new_purchases.groupBy("customerId")
            .agg(*[F.max(method).alias(method) for method in methods])
            .unpivot([], list(methods), "method", "hit")
            .groupBy("method")
            .agg(count("*").alias("judged"), count("hit").alias("hits"))
            .withColumn("hit_rate", col("hits") / col("judged"))
        )

    def _chart_offers(self, k: int) -> DataFrame:
        """Generate popularity candidates: the top n + k products for a customer who has purchased n.

        At most n of these are already purchased, so lower-ranked products are never needed.
        """
        purchase_index = col("turn")
        ranks = explode(
            sequence(
                when(purchase_index == 0, 1).otherwise(purchase_index + k + 1),
                purchase_index + k + 1,
            )
        )
        candidates = self.owned.select("customerId", ranks.alias("place")).join(
            self.chart, "place"
        )
        return candidates.select(*_CUSTOMER_PRODUCT_KEYS, lit(0).alias("affinity"))

    def _best(self, candidates: DataFrame, k: int) -> DataFrame:
        scores = candidates.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
            F.sum("affinity").alias("affinity")
        )
        unpurchased = scores.join(self.owned, _CUSTOMER_PRODUCT_KEYS, "left_anti").join(
            self.chart, "productId"
        )
        top_k = top_k_per_group(
            unpurchased, ["customerId"], [desc("affinity"), "place"], k, "pick_rank"
        )
        return top_k.select("customerId", "pick_rank", "productId")


def _filter_purchases(sales: DataFrame) -> DataFrame:
    return sales.filter(col("productQuantity") > 0).dropna(
        subset=_CUSTOMER_PRODUCT_KEYS
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's number of `buyers` and popularity rank (`place`), breaking ties by product ID."""
    buyer_counts = purchases.groupBy("productId").agg(
        count("*").alias("buyers"), lit(1).alias("entries")
    )
    order_by = [desc("buyers"), "productId"]
    ranked = with_prefix_sums(
        assign_range_blocks(buyer_counts, *order_by), [], order_by, ["entries"]
    )
    return materialize(
        ranked.select("productId", "buyers", (col("entries_before") + 1).alias("place"))
    )
