"""Analytical queries over a data directory's stored sales."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import affinity, charges, customers, products
from tillstream.operators.baskets import Baskets
from tillstream.sources.dataset import stored_transactions


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of unit prices per currency and category."""
    return products.price_histogram(stored_transactions(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by revenue share in each currency."""
    return products.abc_classes(stored_transactions(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price is an outlier for the product, such as amounts sent in cents."""
    return products.price_outliers(stored_transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases repeated under a new transaction ID within one minute."""
    return charges.double_charges(stored_transactions(spark, data_dir))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase, if any."""
    return charges.match_returns(stored_transactions(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly stored revenue to net revenue by subtracting replays, double charges and refunds."""
    return charges.revenue_bridge(stored_transactions(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM), per currency."""
    return customers.rfm_scores(stored_transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates by week for each weekly cohort of new customers."""
    return customers.cohort_retention(stored_transactions(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active customer counts, plus new customer counts."""
    return customers.active_customers(stored_transactions(spark, data_dir))


def brand_switching_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project long-run brand shares from customer transitions between brands."""
    return customers.brand_switching(stored_transactions(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return affinity.top_companions(Baskets.of(stored_transactions(spark, data_dir)))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products that customers buy on the same day."""
    return affinity.frequent_bundles(Baskets.of(stored_transactions(spark, data_dir)))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families by finding connected components of the co-purchase graph."""
    return affinity.product_families(Baskets.of(stored_transactions(spark, data_dir)))
