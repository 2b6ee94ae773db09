"""Generate a small dataset of edge cases: ties, boundary values, nulls and malformed payloads.

All data is synthetic, and the corrupted text is intentional.
"""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import (
    NOON,
    at,
    make_progress_record,
    make_message,
    payload,
    make_receipt,
    with_ids,
    write_tables,
)

_TICK = timedelta(microseconds=1)
_ANCHORS = [
    datetime(2024, month, day, tzinfo=UTC)
    for month, day in [(1, 1), (3, 1), (3, 10), (3, 31), (5, 1), (6, 1), (6, 30)]
]
_STEPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 30, 60, 120, 300, 600, 1170, 1200, 1800, 3600, 9000, 86400)
]

# Maps each field to (typical values, edge-case values).
_FIELD_VALUES = {
    "productId": (
        [f"product{n}" for n in (1, 1, 1, 2, 2, 3, 4, 5, 10, 11)],
        ["", "Ｚ", "😀", "product1 "],
    ),
    "productName": (
        ["kettle", "steel kettle"],
        ["", " \t", "Caf\u00e9", "cafe\u0301", 'say "hi"\\\r\n', "x y " * 3000],
    ),
    "productCategory": (
        ["home", "electronic", "sports"],
        ["", "HOME", " home", "\u00a0home"],
    ),
    "productPrice": (
        [19.99, 19.99, 19.99, 20.0, 10.0],
        [
            0.0,
            -0.0,
            0.004,
            1.005,
            -1.005,
            2.675,
            9.999,
            39.98,
            1000.0,
            1000.001,
            1e9,
            1.1e9,
        ]
        + [math.nan, math.inf, -math.inf],
    ),
    "productQuantity": ([1, 1, 1, 2, -1], [0, -3, 500, 2**31 - 1, -(2**31)]),
    "productBrand": (["acme", "bolt", "crest"], ["", "Acme", "a\tb"]),
    "currency": (["USD", "USD", "GBP"], ["", "usd", " GBP", "EUR"]),
    "customerId": (
        ["guest", "guest", "guest", "ann", "bo", "cy", "di", "ed"],
        ["", "Ann", "😀"],
    ),
    "paymentMethod": (
        ["credit_card", "debit_card", "online_transfer"],
        ["", "Credit_Card", "other_methods"],
    ),
}

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"null",
    b"{}",
    b"17",
    b"till 7 is alive",
    b"\x00\xff",
    f"[{payload()}]",
    payload()[:-1],
    payload()[:90],
    " \n" + payload(transactionId="padded"),
    payload(transactionId="first") + payload(transactionId="second"),
    payload(transactionId="braces", productName="a}b") + " } trailing",
    payload(transactionId=7, productBrand={"code": [1, "x"]}, currency=True),
    payload(productPrice="19.99"),
    payload(productPrice="-19,9"),
    payload(productPrice="19.999"),
    payload(productPrice="19.99\n"),
    payload(productPrice="+INF"),
    payload(productPrice=[1]),
    payload(productPrice=5),
    payload(productQuantity="-007"),
    payload(productQuantity=" 7"),
    payload(productQuantity="2.0"),
    payload(productQuantity=2.0),
    payload(productQuantity=2.5),
    payload(productQuantity=3_000_000_000),
    payload(productQuantity="3000000000"),
    payload(transactionDate="2024-07-01"),
    payload(transactionDate="2024-07-01T07:24:15.556304+0700"),
    payload(transactionDate="2024-07-01T09:22:54Z"),
    payload(transactionDate="2024-02-30T00:00:00"),
    payload(transactionDate="03:04:05"),
    payload(transactionDate="pending"),
    payload(transactionDate=1719831543),
    payload(transactionDate="1719831543"),
    payload(transactionDate=1719831543.5),
    payload(
        shipping={"currency": "EUR", "fee": 6.5},
        tags=[],
        gift=False,
        note=None,
        big=10**30,
    ),
    '{"transactionId": "a", "transactionId": "b", "productQuantity": 1, "productQuantity": "1"}',
    '{"transactionId": "c", "productPrice": "no", "productPrice": 2.5, "productQuantity": 4}',
    '{"TRANSACTIONID": "upper", "transactionid": "lower", "ProductPrice": "3,5", "Currency": "x", "currency": null}',
    '{"transaction\\u0049d": "escaped", "": 1, "_flagged": "x", " productPrice": 3, "it\'s \\"x\\"": "\'"}',
]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    stored_sales = [_generate_sale(rng, _ANCHORS) for _ in range(700)]
    stored_sales += rng.sample(stored_sales, 30) + [dict.fromkeys(stored_sales[0])] * 2
    pending_sales = [_generate_sale(rng, [NOON]) for _ in range(150)]
    messages = _generate_messages(rng, stored_sales)
    return write_tables(
        data_dir,
        stored_transactions=rng.sample(with_ids(stored_sales), len(stored_sales)),
        pending_transactions=pending_sales + pending_sales[:5],
        topic_messages=messages,
        delivery_receipts=_generate_receipts(rng, messages),
        checkpoint_offsets=_generate_progress_log(rng, messages),
    )


def _generate_sale(rng, base_timestamps):
    def sample_value(typical_values, edge_case_values):
        return rng.choice(
            rng.choices([typical_values, edge_case_values, [None]], [86, 10, 4])[0]
        )

    timestamp = (
        rng.choice(base_timestamps)
        + rng.choice(_STEPS)
        + _TICK * rng.choice([0, 0, 0, 1, -1])
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    return {
        "transactionId": sample_value(
            [f"t{rng.randrange(1500)}"], ["", "hot", "hot", "😀"]
        ),
        "transactionDate": sample_value(
            [timestamp], [timestamp - timedelta(days=7), epoch, epoch - _TICK]
        ),
        **{name: sample_value(*values) for name, values in _FIELD_VALUES.items()},
    }


def _build_payload(sale):
    price = sale["productPrice"]
    json_price = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}.get(
        str(price), price
    )
    return payload(**sale | {"productPrice": json_price})


def _generate_messages(rng, stored_sales):
    sales = [
        _generate_sale(rng, [NOON, at(hours=12)]) for _ in range(300)
    ] + rng.sample(stored_sales, 40)
    sales += rng.sample(sales, 30)
    keyed_payloads = [(sale["transactionId"], _build_payload(sale)) for sale in sales]
    keyed_payloads += [
        (rng.choice(["t1", "other", None]), value) for value in EDGE_CASE_PAYLOADS
    ]
    keyed_payloads += [
        (sale["transactionId"], None) for sale in rng.sample(stored_sales + sales, 25)
    ]
    rng.shuffle(keyed_payloads)

    # Offsets start just below 2^18 and 2^32, so that they cross block and integer boundaries.
    next_offsets = {
        ("sales", 0): 2**18 - 20,
        ("sales", 1): 2**32 - 20,
        ("sales", 2): 0,
        ("returns", 0): 5,
    }
    messages = []
    for key, value in keyed_payloads:
        topic, partition = topic_partition = rng.choice(list(next_offsets))
        timestamp = (
            at(hours=12 * rng.randrange(-3, 9))
            + rng.choice(_STEPS)
            - _TICK * rng.randrange(2)
        )
        messages.append(
            make_message(
                next_offsets[topic_partition], value, key, partition, topic, timestamp
            )
        )
        next_offsets[topic_partition] += rng.choices([1, 2, 3 * 2**18], [90, 8, 2])[0]
    return rng.sample(messages, len(messages))


def _generate_receipts(rng, messages):
    receipts = []
    for message in rng.choices(messages, k=600):
        delay = timedelta(seconds=rng.choice([0, 1, 2, 600])) + _TICK * rng.choice(
            [0, 0, 1, -1]
        )
        error = rng.choices([None, "", "timed out", "buffer full"], [85, 3, 6, 6])[0]
        offset = rng.choices(
            [message["offset"], message["offset"] + 1, None], [85, 8, 7]
        )[0]
        key = rng.choices(
            [message["key"] and message["key"].decode(), f"unsent{offset}", None],
            [90, 5, 5],
        )[0]
        receipts.append(
            make_receipt(
                offset,
                message["timestamp"] + delay,
                error,
                key,
                message["partition"],
                message["topic"],
            )
        )
    return receipts + receipts[:40]


def _generate_progress_log(rng, messages):
    """Generate a progress log with end offsets that sometimes regress and with uncommitted batches.

    Some partitions appear only in the log, and others only in the messages.
    """
    rows = [
        make_progress_record(3, 10, partition=9),
        make_progress_record(4, 10, None, partition=8),
        make_progress_record(99, 0),
    ]
    for topic, partition in [("sales", 0), ("sales", 1), ("returns", 0)]:
        offsets = sorted(
            row["offset"]
            for row in messages
            if (row["topic"], row["partition"]) == (topic, partition)
        )
        for batch_id in range(12):
            end_offset = offsets[
                max(batch_id * 6 + rng.randrange(-8, 4), 0)
            ] + rng.randrange(2)
            committed_at = (
                None
                if batch_id == 11 or rng.random() < 0.1
                else at(hours=batch_id, seconds=partition)
            )
            rows.append(
                make_progress_record(
                    batch_id, end_offset, committed_at, partition, topic
                )
            )
    return rows
