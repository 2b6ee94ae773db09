"""Tests for dashboards and ad hoc SQL."""

import pytest

from tests.support import (
    assert_same_rows,
    at,
    documents,
    collect_dicts,
    sale,
    collect_sorted_tuples,
)
from tillstream.operators import reports
from tillstream.operators.dashboard import (
    MEASURES,
    SALES_OVERVIEW,
    Question,
    compute_dashboard,
    run_sales_query,
    questions_from_json,
)
from tillstream.plans.reports.queries import dashboard_questions
from tillstream.sources.dataset import stored_transactions


def test_overview_matches_individual_reports(spark, awkward_dir):
    sales_df = stored_transactions(spark, awkward_dir)
    cards_df = dashboard_questions(spark, awkward_dir)
    total_columns = ["transactions", "units", "total_revenue"]

    def collect_card(title, *columns):
        return collect_dicts(
            cards_df.filter(cards_df.question == title).select("currency", *columns)
        )

    assert set(collect_sorted_tuples(cards_df, "question")) == {
        (question.title,) for question in SALES_OVERVIEW
    }
    assert_same_rows(
        collect_card("Headline totals", *MEASURES),
        collect_dicts(reports.summarize_sales(sales_df)),
    )
    assert_same_rows(
        collect_card("Payment methods", "label", *total_columns),
        collect_dicts(reports.revenue_by(sales_df, "paymentMethod")),
    )
    returns_df = reports.revenue_by(
        sales_df.filter("productQuantity < 0"), "productCategory"
    )
    assert_same_rows(
        collect_card("Returns by category", "label", *total_columns),
        collect_dicts(returns_df),
    )
    top_customers_df = reports.top_by_revenue(sales_df, ["customerId"]).drop(
        "dimension"
    )
    card_rows = collect_card("Top customers", "position", "label", "total_revenue")
    rows_with_revenue = [row for row in card_rows if row["total_revenue"] is not None]
    assert_same_rows(rows_with_revenue, collect_dicts(top_customers_df))


def test_saved_questions_support_filters_time_dimensions_and_limits(spark):
    sales = [
        sale(),
        sale(productId="p2", productQuantity=9, productPrice=1.0),
        sale(transactionDate=at(hours=12)),
    ]
    questions_json = """[
        {"title": "When", "by": ["weekday", "hour_of_day"], "where": "revenue > 10"},
        {"title": "Most units", "by": ["productId"], "top": 1, "rank_by": "units"},
        {"title": "Periods", "by": ["week", "hour"], "top": 2, "count_customers": true}
    ]"""
    cards_df = compute_dashboard(
        documents(spark, sales), questions_from_json(questions_json)
    )
    assert collect_sorted_tuples(
        cards_df, "question", "label", "series", "position", "units", "customers"
    ) == [
        ("Most units", "p2", None, 1, 9, None),
        ("Periods", "2024-07-01", "2024-07-02T12:00:00.000000", 1, 12, 1),
        ("Periods", "2024-07-01", "2024-07-03T00:00:00.000000", 2, 3, 1),
        ("When", "Tue", "12", None, 3, None),
        ("When", "Wed", "00", None, 3, None),
    ]


@pytest.mark.parametrize(
    "mistake",
    [{"by": "day"}, {"by": ["a", "b", "c"]}, {"rank_by": "customers"}, {"top": 0}],
)
def test_invalid_question_error_includes_title(mistake):
    with pytest.raises(ValueError, match="My card"):
        Question("My card", **mistake)


def test_ad_hoc_sql_binds_parameters_as_literals(spark):
    sales_df = documents(spark, [sale(), sale(customerId="o'neil")])
    result_df = run_sales_query(
        sales_df,
        "SELECT sum(revenue_cents) FROM sales WHERE customerId = :who",
        {"who": "o'neil"},
    )
    assert collect_sorted_tuples(result_df) == [(5997,)]
