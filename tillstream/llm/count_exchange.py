"""Aggregate corpus-wide counts of hashed keys and return them to every block that contains those keys.

Each block sends its distinct keys and local counts to the shards that own their hash ranges. A hot key
present in all blocks would send every block's request to one task, so requests use tree aggregation.
Each relay merges its blocks' requests, forwards the combined request, and distributes the response back to them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillstream.llm.arrays import (
    encode_binary_rows,
    decode_binary_rows,
    distinct_hashes,
)
from tillstream.sources.workspace import materialize

REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
TOTAL_COUNT_DTYPE = "<i8"

_RESPONSE_SCHEMA = "block long, shard long, counts binary, types long"
_BLOCK_COUNT_DTYPE = "<u4"


def build_count_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Split a block's ascending 64-bit `keys` and local `counts` into one `REQUEST_SCHEMA` row per target shard."""
    shard_ids, lengths = np.unique(
        ((keys >> 32) * shards >> 32).view(np.int64), return_counts=True
    )
    return pa.record_batch(
        {
            "shard": shard_ids,
            "block": np.full(len(shard_ids), block_id),
            "keys": encode_binary_rows(keys, lengths),
            "counts": encode_binary_rows(counts.astype(_BLOCK_COUNT_DTYPE), lengths),
        }
    )


def resolve_count_requests(
    requests_df: DataFrame,
    num_blocks: int,
    fan_in: int,
    count_dtype: str = _BLOCK_COUNT_DTYPE,
) -> DataFrame:
    """Return the total `counts` of the requested keys for each `block` and `shard`, in request order.

    The `types` column sums to the number of distinct keys with a positive total. Each group handles
    requests from at most roughly `fan_in` of the `num_blocks` blocks, regardless of key skew.
    """

    def sum_counts(
        requests: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys, lengths = decode_binary_rows(requests["keys"].combine_chunks(), "<u8")
        counts, _ = decode_binary_rows(requests["counts"].combine_chunks(), count_dtype)
        distinct_keys, _, inverse = distinct_hashes(keys)
        return (
            distinct_keys,
            np.bincount(inverse, counts).astype(TOTAL_COUNT_DTYPE),
            inverse,
            lengths,
        )

    def resolve_shard(requests: pa.Table) -> pa.Table:
        _, totals, inverse, lengths = sum_counts(requests)
        return _build_responses(
            requests,
            encode_binary_rows(totals.take(inverse), lengths),
            np.count_nonzero(totals),
        )

    def merge_requests(requests: pa.Table) -> pa.Table:
        keys, totals, _, _ = sum_counts(requests)
        routing_columns = {
            "shard": requests["shard"][:1],
            "block": requests["relay"][:1],
        }
        return pa.table(
            {**routing_columns, "keys": [keys.tobytes()], "counts": [totals.tobytes()]}
        )

    def distribute_response(requests: pa.Table, response: pa.Table) -> pa.Table:
        _, _, inverse, lengths = sum_counts(requests)
        totals, _ = decode_binary_rows(
            response["counts"].combine_chunks(), TOTAL_COUNT_DTYPE
        )
        return _build_responses(
            requests,
            encode_binary_rows(totals.take(inverse), lengths),
            response["types"][0].as_py(),
        )

    num_relays = -(-num_blocks // fan_in)
    if num_relays <= 1:
        return requests_df.groupBy("shard").applyInArrow(
            resolve_shard, _RESPONSE_SCHEMA
        )
    routed_df = materialize(
        requests_df.withColumn("relay", pmod(xxhash64("block"), lit(num_relays)))
    )
    by_relay = routed_df.groupBy("shard", "relay")
    responses_df = materialize(
        resolve_count_requests(
            by_relay.applyInArrow(merge_requests, REQUEST_SCHEMA),
            num_relays,
            fan_in,
            TOTAL_COUNT_DTYPE,
        )
    )
    return by_relay.cogroup(responses_df.groupBy("shard", "block")).applyInArrow(
        distribute_response, _RESPONSE_SCHEMA
    )


def _build_responses(requests: pa.Table, counts: pa.Array, num_types: int) -> pa.Table:
    type_counts = np.pad([num_types], (0, len(requests) - 1))
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": counts,
            "types": type_counts,
        }
    )
