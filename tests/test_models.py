"""Test models against brute-force reference fits and held-out sales."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import (
    at,
    documents,
    read_table,
    collect_dicts,
    sale,
    collect_sorted_tuples,
    write_tables,
)
from tillstream.functions.money import has_revenue, revenue_cents
from tillstream.models import categories
from tillstream.models.anomalies import SCORE_COMPONENTS, anomaly_scores
from tillstream.models.forecast import backtest
from tillstream.models.recommendations import Recommender
from tillstream.models.repeat_purchase import RepeatPurchaseModel
from tillstream.models.segments import FEATURES, SegmentModel, compute_customer_activity
from tillstream.plans.predictions import queries as predictions
from tillstream.plans.predictions.queries import AS_OF, CUTOFF
from tillstream.plans.upkeep.queries import store_deduplicate
from tillstream.session import scoped_settings
from tillstream.sources.dataset import stored_transactions
from tillstream.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def stored(sample_dir):
    return read_table(sample_dir, "stored_transactions")


@pytest.fixture(scope="module")
def other_future_dir(stored, tmp_path_factory):
    """Write the sales in reverse order, altering those on or after the cutoff to detect data leakage."""
    overrides = {"customerId": "somebody else", "productCategory": "novelties"}
    rows = [
        (
            row | overrides
            if row["transactionDate"] and row["transactionDate"] >= CUTOFF
            else row
        )
        for row in stored
    ]
    return write_tables(
        tmp_path_factory.mktemp("other_future"), stored_transactions=rows[::-1]
    )


def purchases(stored):
    return [
        row
        for row in stored
        if (row["productQuantity"] or 0) > 0
        and row["customerId"] is not None
        and row["transactionDate"]
    ]


def read_quality_metrics(spark, output_dir):
    return collect_dicts(VersionedTable(spark, f"{output_dir}/quality").read())


def test_segments_are_compact_deterministic_and_persisted(spark, sample_dir, tmp_path):
    segments_df = predictions.customer_segments(spark, sample_dir, str(tmp_path))
    matrix = np.array(collect_sorted_tuples(segments_df, *FEATURES, "segment"))
    points, labels = np.log1p(matrix[:, :3]), matrix[:, 3]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.3 * (points**2).sum()
    )

    activity_df = compute_customer_activity(
        stored_transactions(spark, sample_dir).repartition(5), AS_OF
    )
    for model in (
        SegmentModel.fit(activity_df),
        SegmentModel.load(VersionedTable(spark, f"{tmp_path}/model")),
    ):
        assert collect_sorted_tuples(
            model.assign(activity_df)
        ) == collect_sorted_tuples(segments_df)


def test_segment_model_handles_fewer_customers_than_segments(spark):
    sales = [
        sale(customerId="future", productQuantity=None),
        sale(customerId="twin", productQuantity=-1),
    ]
    sales += [
        sale(customerId="old", transactionDate=at(days=-11)),
        sale(customerId=None),
        sale(transactionDate=None),
    ]
    activity_df = compute_customer_activity(documents(spark, sales), AS_OF)
    assignments = collect_sorted_tuples(
        SegmentModel.fit(activity_df).assign(activity_df)
    )
    assert assignments == [
        ("future", 0, 1, 0, 0),
        ("old", 10, 1, 3, 1),
        ("twin", 0, 1, 0, 0),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_forecasts_match_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    start_date = date(2024, 1, 1)
    revenue_df = stored_transactions(spark, data_dir).filter(has_revenue())
    daily_cents = defaultdict(lambda: [0] * 182)
    revenue_df = revenue_df.select(
        "currency", "productCategory", "transactionDate", revenue_cents().alias("cents")
    )
    for currency, category, timestamp, cents in collect_sorted_tuples(
        revenue_df.dropna()
    ):
        if 0 <= (timestamp.date() - start_date).days < 182:
            daily_cents[currency, category][
                (timestamp.date() - start_date).days
            ] += cents
    design_matrix = np.column_stack([np.arange(196), np.tile(np.eye(7), (28, 1))])
    forecasts = collect_dicts(predictions.revenue_forecast(spark, data_dir))
    assert len(forecasts) == 14 * len(daily_cents)
    for row in forecasts:
        series = (
            np.array(daily_cents[row["currency"], row["productCategory"]], dtype=float)
            / 100
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:182], series)[0]
        tolerance = 1e-12 * abs(series).max() + 1e-6
        assert row["forecast"] == pytest.approx(
            fitted[182 + (row["forecast_day"] - AS_OF).days], abs=tolerance
        )
        assert row["fit_error"] == pytest.approx(
            np.sqrt(np.mean((series - fitted[:182]) ** 2)), abs=tolerance
        )


def test_backtest_trains_only_on_days_before_forecast(spark):
    """Revenue has a linear trend of 1 per day plus weekly seasonality, with no sales on the last day."""
    revenues = [100.0 + day + 10 * (day % 7) for day in range(35)]
    sales = [
        sale(transactionDate=at(days=day), productPrice=revenue, productQuantity=1)
        for day, revenue in enumerate(revenues[:-1])
    ]
    [metrics] = collect_sorted_tuples(
        backtest(documents(spark, sales), at(days=35).date(), history_weeks=3)
    )
    naive_error = (7 * 7 + 6 * 14 + revenues[20]) / 14
    assert metrics[2:] == pytest.approx(
        (sum(revenues[21:-1]), sum(revenues[21:]), revenues[-1] / 14, naive_error)
    )


def test_category_accuracy_meets_product_lookup_baseline(
    spark, sample_dir, other_future_dir, stored, tmp_path
):
    train_counts, held_out = defaultdict(Counter), {}
    for row in stored:
        if (
            row["productCategory"] is not None
            and row["transactionDate"]
            and row["transactionDate"] < CUTOFF
        ):
            train_counts[row["productId"]][row["productCategory"]] += 1
        else:
            held_out[row["_id"]] = row
    lookup = {
        product: min(counts, key=lambda name: (-counts[name], name))
        for product, counts in train_counts.items()
        if product
    }
    columns = ["_id", "predicted_category"]
    predicted = dict(
        collect_sorted_tuples(
            predictions.category_prediction(spark, sample_dir, str(tmp_path)), *columns
        )
    )
    assert predicted.keys() == held_out.keys() and None not in predicted.values()

    labeled_rows = [
        row for row in held_out.values() if row["productCategory"] is not None
    ]
    accuracy = np.mean(
        [predicted[row["_id"]] == row["productCategory"] for row in labeled_rows]
    )
    assert accuracy >= np.mean(
        [lookup.get(row["productId"]) == row["productCategory"] for row in labeled_rows]
    )
    assert read_quality_metrics(spark, tmp_path) == [
        {"judged": len(labeled_rows), "accuracy": pytest.approx(accuracy)}
    ]
    assert (
        dict(
            collect_sorted_tuples(
                predictions.category_prediction(spark, other_future_dir), *columns
            )
        )
        == predicted
    )


def test_unknown_products_fall_back_to_name_then_most_frequent_category(spark):
    known = [sale(productId=f"k{n}", productName=f"model{n} kettle") for n in range(6)]
    known += [
        sale(productId=f"t{n}", productName=f"model{n} tent", productCategory="sports")
        for n in range(5)
    ]
    unknown = [
        sale(
            productId="new",
            productName="padding " * 2000 + "TENT",
            productPrice=math.nan,
        ),
        {},
    ]
    rules = categories.learn_rules(documents(spark, known))
    predicted_df = categories.predict_categories(documents(spark, unknown), rules)
    assert [
        row[1]
        for row in collect_sorted_tuples(predicted_df, "_id", "predicted_category")
    ] == ["sports", "home"]


def area_under_roc(scores, labels):
    positive_scores = np.array(scores)[labels]
    negative_scores = np.array(scores)[~labels]
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def test_repeat_purchase_prediction_has_no_data_leakage(
    spark, sample_dir, other_future_dir, stored, tmp_path
):
    purchase_times = defaultdict(list)
    for row in purchases(stored):
        purchase_times[row["customerId"]].append(row["transactionDate"])
    expected = [
        (
            customer,
            len(history),
            max(history),
            any(CUTOFF <= ts < CUTOFF + timedelta(days=30) for ts in timestamps),
        )
        for customer, timestamps in purchase_times.items()
        if (history := [ts for ts in timestamps if ts < CUTOFF])
    ]
    predicted = collect_sorted_tuples(
        predictions.repeat_purchase_prediction(spark, sample_dir, str(tmp_path))
    )
    assert [row[:4] for row in predicted] == sorted(expected)

    labels = np.array([row[3] for row in predicted])
    probabilities = np.array([row[4] for row in predicted])
    auc = area_under_roc(probabilities, labels)
    mse = np.mean((probabilities - labels) ** 2)
    recency_auc = area_under_roc([row[2].timestamp() for row in predicted], labels)
    assert auc >= recency_auc and mse < labels.var()
    quality_rows = read_quality_metrics(spark, tmp_path)
    metrics = {
        row["predictor"]: (row["area_under_roc"], row["mean_squared_error"])
        for row in quality_rows
    }
    assert metrics == {
        "model": pytest.approx((auc, mse)),
        "recency": (pytest.approx(recency_auc), None),
        "constant": pytest.approx((0.5, labels.var())),
    }
    altered_predictions = collect_sorted_tuples(
        predictions.repeat_purchase_prediction(spark, other_future_dir)
    )
    assert [row[4] for row in altered_predictions] == pytest.approx(probabilities)


def test_single_class_training_data_falls_back_to_base_rate(spark):
    sales = [
        sale(customerId=customer, transactionDate=datetime(2024, 1, 5, tzinfo=UTC))
        for customer in "abc"
    ]
    assert RepeatPurchaseModel.fit(
        documents(spark, sales), CUTOFF
    ) == RepeatPurchaseModel(math.log(1 / 4), [0.0] * 4)


def test_recommendations_outperform_popularity_baseline(
    spark, sample_dir, other_future_dir, stored, tmp_path
):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for row in purchases(stored):
        if row["productId"] is not None:
            (train if row["transactionDate"] < CUTOFF else held_out)[
                row["customerId"]
            ].add(row["productId"])
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    rows = collect_sorted_tuples(
        predictions.product_recommendations(spark, sample_dir, str(tmp_path))
    )
    recommended = defaultdict(set)
    assert [row[:2] for row in rows] == [
        (customer, rank) for customer in sorted(train) for rank in range(1, 6)
    ]
    for customer, _, product in rows:
        recommended[customer].add(product)
    hit_counts = Counter()
    for customer, products in train.items():
        candidates = [product for product in best_sellers if product not in products]
        assert len(recommended[customer].intersection(candidates)) == 5
        items_by_method = {
            "judged": candidates,
            "popularity": candidates[:5],
            "companions": recommended[customer],
        }
        hit_counts.update(
            method
            for method, items in items_by_method.items()
            if held_out[customer].intersection(items)
        )
    assert hit_counts["companions"] > 1.3 * hit_counts["popularity"]
    assert {
        (row["method"], row["judged"], row["hits"])
        for row in read_quality_metrics(spark, tmp_path)
    } == {
        (method, hit_counts["judged"], hit_counts[method])
        for method in ("popularity", "companions")
    }
    assert (
        collect_sorted_tuples(
            predictions.product_recommendations(spark, other_future_dir)
        )
        == rows
    )


def test_recommends_only_unpurchased_products_when_few_remain(spark):
    purchased = {"all": "abcdefgh", "most": "abcdefg", "one": "b"}
    sales = [
        sale(customerId=customer, productId=product)
        for customer in purchased
        for product in purchased[customer]
    ]
    actual = collect_sorted_tuples(
        Recommender.fit(
            documents(spark, sales + sales + [sale(productQuantity=-1)])
        ).picks()
    )
    assert actual == [
        ("most", 1, "h"),
        *[("one", rank, product) for rank, product in enumerate("acdef", start=1)],
    ]


def test_recommendations_are_personalized_for_two_small_preference_groups(spark):
    held_out = {
        f"{group} {i}": f"{group} {i % 5}"
        for group in ("tea", "tools")
        for i in range(10)
    }
    preferred = {
        customer: [f"{customer.split()[0]} {i}" for i in range(5)]
        for customer in held_out
    }
    sales = [
        sale(customerId=c, productId=product)
        for c in held_out
        for product in preferred[c]
        if product != held_out[c]
    ]
    assert (
        dict(
            collect_sorted_tuples(
                Recommender.fit(documents(spark, sales)).picks(1),
                "customerId",
                "productId",
            )
        )
        == held_out
    )


def test_recommendations_outperform_popularity_baseline_on_large_catalog(spark):
    # Each group of five customers shares ten products. Per customer, nine are used for training and one is held out.
    customer_id = floor(col("id") / 10)
    item_index = col("id") % 10
    sales_df = spark.range(250_000).select(
        customer_id.cast("string").alias("customerId"),
        (floor(customer_id / 5) * 10 + item_index).cast("string").alias("productId"),
        lit(at()).alias("transactionDate"),
        lit(1).alias("productQuantity"),
        (item_index == customer_id % 5).alias("later"),
    )
    recommender = Recommender.fit(sales_df.filter("NOT later"))
    assert recommender.chart.count() == 50_000
    hit_rates = dict(
        collect_sorted_tuples(
            recommender.hit_rates(recommender.picks(), sales_df.filter("later")),
            "method",
            "hit_rate",
        )
    )
    assert hit_rates["companions"] == 1 and hit_rates["popularity"] < 0.01


def test_unseen_product_and_outlier_amounts_score_above_normal_sales(spark):
    random_price = random.Random(6).uniform
    normal_sales = [
        sale(
            customerId=f"c{n % 3}",
            productId=f"product{n % 4}",
            productPrice=random_price(95, 109),
        )
        for n in range(600)
    ]
    outlier_prices = (0.0, 0.01, -102.0, 2e9, math.inf, math.nan)
    anomalies = [
        sale(customerId="c0", transactionId="amount", productPrice=price)
        for price in outlier_prices
    ]
    anomalies.append(
        sale(
            customerId="c0",
            transactionId="product",
            productId="never sold",
            productPrice=102.0,
        )
    )
    scored = collect_dicts(
        anomaly_scores(documents(spark, normal_sales + anomalies)).orderBy(
            "anomaly_score", ascending=False
        )
    )
    assert all(
        row["main_reason"] == row["transactionId"] for row in scored[: len(anomalies)]
    )


def test_injected_anomalies_get_top_scores_and_correct_reason(spark):
    rng = random.Random(2)

    def make_profile(customer):
        """Return a customer's typical field values, keyed by score component.

        Every injected value is normal for another customer, so only a per-customer baseline can detect it.
        """
        return {
            "amount": {
                "productPrice": (20, 2000)[customer % 2] * rng.uniform(0.9, 1.1)
            },
            "time": {
                "transactionDate": at(
                    days=-rng.randrange(90), hours=12 * (customer % 2)
                )
            },
            "product": {
                "productId": f"product{customer % 2}",
                "productCategory": ("home", "sports")[customer % 2],
            },
            "payment": {"paymentMethod": ("credit_card", "debit_card")[customer % 2]},
        }

    def make_purchase(customer, transaction_id, **overrides):
        fields = {
            field: value
            for values in (make_profile(customer) | overrides).values()
            for field, value in values.items()
        }
        return sale(customerId=f"c{customer}", transactionId=transaction_id, **fields)

    normal_sales = [
        make_purchase(customer, "ordinary") for customer in range(8) for _ in range(60)
    ]
    anomalies = [
        make_purchase(n, component, **{component: make_profile(n + 1)[component]})
        for n, component in enumerate(SCORE_COMPONENTS)
    ]
    cold_start_sales = [
        make_purchase(0, "stranger") | {"customerId": customer}
        for customer in (None, "new")
    ] + [dict.fromkeys(sale())]
    scores_df = anomaly_scores(
        documents(spark, normal_sales + anomalies + cold_start_sales)
    )
    scored = collect_dicts(scores_df.orderBy("anomaly_score", ascending=False))
    assert len(scored) == len(normal_sales + anomalies + cold_start_sales)
    known = [row for row in scored if row["transactionId"] != "stranger"]
    assert {(row["transactionId"], row["main_reason"]) for row in known[:4]} == {
        (component, component) for component in SCORE_COMPONENTS
    }
    cold_start_scores = [
        row["anomaly_score"] for row in scored if row["transactionId"] == "stranger"
    ]
    assert cold_start_scores == pytest.approx([4, 4], abs=0.2)
    assert (scored[-1]["anomaly_score"], scored[-1]["main_reason"]) == (0, None)


def test_anomaly_scores_are_independent_of_partition_count_on_skewed_data(spark):
    random_choice = random.Random(4).choice
    values = {
        "customerId": [None, *["busy"] * 8, *"abcdefgh"],
        "productId": [None, "product1", "product2", "product3"],
        "productCategory": [None, "home", "sports"],
        "productPrice": [None, math.nan, -5.0, 20.0, 700.0],
        "currency": [None, "USD", "GBP"],
        "transactionDate": [None, at(), at(hours=6)],
        "paymentMethod": [None, "credit_card", "debit_card"],
    }
    sales_df = documents(
        spark,
        [
            sale(**{field: random_choice(values[field]) for field in values})
            for _ in range(400)
        ],
    )
    columns = ["_id", *(f"{component}_score" for component in SCORE_COMPONENTS)]
    multi_partition = collect_sorted_tuples(anomaly_scores(sales_df), *columns)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition = collect_sorted_tuples(anomaly_scores(sales_df), *columns)
    assert (
        [row[:1] for row in multi_partition]
        == [row[:1] for row in single_partition]
        == collect_sorted_tuples(sales_df, "_id")
    )
    assert [row[1:] for row in multi_partition] == [
        pytest.approx(row[1:], abs=1e-9) for row in single_partition
    ]


def test_edge_case_sales_get_finite_anomaly_scores(spark, awkward_dir):
    scores = collect_sorted_tuples(
        predictions.transaction_anomaly_scores(spark, awkward_dir),
        "_id",
        "anomaly_score",
    )
    assert [row[:1] for row in scores] == collect_sorted_tuples(
        store_deduplicate(spark, awkward_dir), "_id"
    )
    assert all(0 <= score < math.inf for _, score in scores)
