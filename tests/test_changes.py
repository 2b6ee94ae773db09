"""Tests for sale change log results and query plans on edge-case and skewed topics."""

import random
import re

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    executed_plans,
    make_message,
    payload,
    sale,
    with_ids,
    write_tables,
)
from tillstream.plans.upkeep.queries import sale_change_log

pytestmark = pytest.mark.usefixtures("like_big_data")

QUERY_NAME = "upkeep/sale_change_log"


def extract_final_plans(plans):
    """Return the executed operator trees, omitting AQE initial plans and per-operator details."""
    return "\n".join(
        plan.partition("\n\n")[0].partition("== Initial Plan ==")[0] for plan in plans
    )


def write_change_tables(data_dir, ids):
    """Write synthetic resends, updates, tombstones, malformed payloads and duplicates for IDs sampled from `ids`."""
    rng = random.Random(5)

    def generate_sale_fields():
        price = rng.choice([1.0, 2.0, None])
        currency = rng.choice(["USD", "", None])
        return {
            "transactionId": rng.choice(ids),
            "productPrice": price,
            "currency": currency,
        }

    messages = []
    for offset in range(600):
        fields = generate_sale_fields()
        timestamp = at(seconds=rng.randrange(40))
        value = rng.choices([payload(**fields), None, "", "{"], [20, 4, 1, 1])[0]
        messages.append(
            make_message(
                offset,
                value,
                fields["transactionId"],
                rng.randrange(3),
                timestamp=timestamp,
            )
        )
    stored_rows = with_ids([sale(**generate_sale_fields()) for _ in range(60)])
    return write_tables(
        data_dir,
        stored_transactions=stored_rows,
        topic_messages=messages + messages[::10],
    )


def test_unskewed_keys_use_single_shuffle_and_sort(spark, tmp_path):
    data_dir = write_change_tables(tmp_path, [None, "", *(f"t{n}" for n in range(60))])
    with executed_plans(spark) as plans:
        change_log_df = sale_change_log(spark, data_dir)
    assert_matches_sql(change_log_df, data_dir, QUERY_NAME)
    window_plans = [plan for plan in plans if "Window" in extract_final_plans([plan])]
    assert len(window_plans) == 1
    assert len(re.findall(r"\bExchange\b", extract_final_plans(window_plans))) == 1
    assert len(re.findall(r"\bSort\b", extract_final_plans(window_plans))) == 1
    assert not any("rangepartitioning" in plan for plan in plans)


def test_hot_keys_are_range_partitioned_once_and_numbered_across_partitions(
    spark, tmp_path
):
    data_dir = write_change_tables(
        tmp_path, [None, *["hot"] * 40, *[""] * 25, *(f"t{n}" for n in range(40))]
    )
    with executed_plans(spark) as plans:
        change_log_df = sale_change_log(spark, data_dir)
    assert_matches_sql(change_log_df, data_dir, QUERY_NAME)
    assert sum("rangepartitioning" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "values", [[], [None, "", payload(transactionId=None)], [payload(), payload()]]
)
def test_change_log_is_empty_when_topic_has_no_changes(spark, tmp_path, values):
    messages = [make_message(offset, value) for offset, value in enumerate(values)]
    data_dir = write_tables(
        tmp_path, stored_transactions=with_ids([sale()]), topic_messages=messages
    )
    assert sale_change_log(spark, data_dir).isEmpty()
