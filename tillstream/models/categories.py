"""Category classification of sales from their product fields.

The model is a decision list (Yarowsky, 1994) stored as a table, so it scales with the catalog.
Each feature, such as a product id, a word in the name or a brand, yields a rule that predicts its
most frequent category. A sale is classified by its highest-confidence matching rule, so established
products are classified by id, and new ones by name, brand and price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from tillstream.operators.joins import look_up

_FEATURE_KEYS = ["kind", "clue"]
_PRICE_BANDS_PER_DOUBLING = 2


def learn_rules(sales: DataFrame) -> DataFrame:
    """Learn one rule per feature from labelled sales: a `predicted_category` and its confidence, `dependability`."""
    labelled = sales.filter(col("productCategory").isNotNull())
    return (
        labelled.groupBy(_product_struct(), "productCategory")
        .agg(count("*").alias("sales"))
        .select(_extract_features(), "productCategory", "sales")
        .dropna(subset=["clue"])
        .groupBy(*_FEATURE_KEYS, "productCategory")
        .agg(F.sum("sales").alias("sales"))
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.min(struct(-col("sales"), "productCategory"))["productCategory"].alias(
                "predicted_category"
            ),
            _wilson_lower_bound(F.max("sales"), F.sum("sales")).alias("dependability"),
        )
    )


def predict_categories(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_category`, ignoring any existing label. The prediction is null only if `rules` is empty."""
    rule_sort_key = struct(-col("dependability"), "predicted_category")
    predictions = (
        sales.select(_product_struct())
        .distinct()
        .select("product", _extract_features())
        .join(rules, _FEATURE_KEYS)
        .groupBy("product")
        .agg(F.min(rule_sort_key)["predicted_category"].alias("predicted_category"))
    )
    return look_up(sales.select("*", _product_struct()), predictions, ["product"]).drop(
        "product"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled sales (`judged`) and the prediction accuracy on them."""
    correct_count = count_if(col("productCategory") == col("predicted_category"))
    labelled_count = count("productCategory")
    return predictions.agg(
        labelled_count.alias("judged"),
        try_divide(correct_count, labelled_count).alias("accuracy"),
    )


def _product_struct() -> Column:
    """Pack the model's input fields into a struct, which also serves as a null-safe join key."""
    price = col("productPrice")
    band = when(price < float("inf"), floor(log2(price) * _PRICE_BANDS_PER_DOUBLING))
    return struct("productId", "productName", "productBrand", band.alias("band")).alias(
        "product"
    )


def _extract_features() -> Column:
    """Explode a product into (`kind`, `clue`) feature rows. The `any` kind matches every sale as a fallback."""

    def make_feature(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("clue"))

    words = regexp_extract_all(lower("product.productName"), lit(r"\S+"), 0)
    field_features = array(
        make_feature("id", col("product.productId")),
        make_feature("name", nullif(array_join(words, " "), lit(""))),
        make_feature("brand", lower(trim("product.productBrand"))),
        make_feature("price", col("product.band").cast("string")),
        make_feature("any", lit("")),
    )
    word_features = transform(
        array_distinct(words), lambda word: make_feature("word", word)
    )
    return inline(coalesce(concat(word_features, field_features), field_features))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson score lower bound (z = 1) of a success rate, so that 3 of 3 ranks below 97 of 100."""
    return (
        successes + 0.5 - sqrt(successes / trials * (trials - successes) + 0.25)
    ) / (trials + 1)
