"""Test that every block receives the global counts for its keys, with or without intermediate aggregation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_dicts
from tillstream.llm.count_exchange import (
    TOTAL_COUNT_DTYPE,
    resolve_count_requests,
    build_count_requests,
)


@pytest.mark.parametrize("fan_in", [3, 100])
def test_resolves_hot_key_totals_exceeding_32_bits(spark, fan_in):
    rng = np.random.default_rng(4)
    hot_key, zero_count_key, *other_keys = rng.integers(
        2**64, size=40, dtype=np.uint64
    ).tolist()
    blocks = [
        {hot_key: 2**32 - 1, zero_count_key: 0}
        | dict.fromkeys(other_keys[n : n + 9], n)
        for n in range(20)
    ]
    expected_totals = sum(map(Counter, blocks), Counter())
    batches = []
    for block_id, block in enumerate(blocks):
        keys, counts = (
            np.array(column, dtype=np.uint64) for column in zip(*sorted(block.items()))
        )
        batches.append(build_count_requests(block_id, keys, counts, shards=3))

    requests_df = spark.createDataFrame(pa.Table.from_batches(batches))
    responses = collect_dicts(
        resolve_count_requests(requests_df, len(blocks), fan_in).sort("block", "shard")
    )
    actual_totals = np.frombuffer(
        b"".join(response["counts"] for response in responses), dtype=TOTAL_COUNT_DTYPE
    )
    assert actual_totals.tolist() == [
        expected_totals[key] for block in blocks for key in sorted(block)
    ]
    assert sum(response["types"] for response in responses) == len(expected_totals)
