"""Approximate aggregations and membership tests using compact, mergeable sketches."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillstream.functions.money import has_revenue, revenue_cents, to_amount
from tillstream.functions.times import first_day, utc_date

# 2^15 registers: at most 32 kB per sketch, for a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# With this many counters, frequencies are overestimated by less than 0.1% of the total count.
_NUM_COUNTERS = 4_000


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of customers per `sale_day` and category."""
    # Hash customer IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customerId"), _HLL_LG_CONFIG_K)
    valid_sales = sales.dropna(subset=["customerId", "transactionDate"])
    return valid_sales.groupBy(
        utc_date("transactionDate").alias("sale_day"), "productCategory"
    ).agg(sketch.alias("sketch"))


def estimate_customers(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct customers per period and category by merging the output of `daily_customer_sketches`."""
    period_starts = [first_day(col("sale_day"), grain).alias(grain) for grain in grains]
    return (
        sketches.unpivot(
            ["productCategory", "sketch"], period_starts, "grain", "period_start"
        )
        .groupBy("grain", "period_start", "productCategory")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def revenue_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of revenue per sale, by currency and category. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        to_amount(revenue_cents()), probabilities, _QUANTILE_ACCURACY
    )
    return (
        sales.filter(has_revenue())
        .groupBy("currency", "productCategory")
        .agg(
            count("*").alias("transactions"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("quantile_pct", "estimate"))
        .select(
            "currency", "productCategory", "quantile_pct", "transactions", "estimate"
        )
    )


def heavy_hitters(
    sales: DataFrame, dimensions: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return values that make up at least `min_share` of a dimension's non-null values, in batch or streaming.

    The only state is one frequent-items sketch per dimension. It never underestimates, so there are no
    false negatives, but values just below the threshold may be included.
    """
    if not 4 / _NUM_COUNTERS <= min_share <= 1:
        raise ValueError(f"min_share must lie between {4 / _NUM_COUNTERS} and 1")
    top_k = call_function(
        "approx_top_k", col("value"), lit(int(2 / min_share)), lit(_NUM_COUNTERS)
    )
    return (
        sales.unpivot([], list(dimensions), "dimension", "value")
        .filter(col("value").isNotNull())
        .groupBy("dimension")
        .agg(top_k.alias("leaders"), count("*").alias("total"))
        .select(
            "dimension", inline("leaders").alias("dimension_value", "estimate"), "total"
        )
        .filter(col("estimate") / col("total") >= min_share)
    )


@dataclass(frozen=True)
class BloomTable:
    """A blocked Bloom filter stored as a table of 256-bit blocks, so it need not fit in one machine's memory.

    All bits for a value are in one block, so a lookup is an equi-join on the block ID.
    At 16 values per block, the false positive rate is about 0.15%.
    """

    blocks: DataFrame

    VALUES_PER_BLOCK = 16
    # A block takes 40 bytes, so filters up to 20 MB are broadcast and larger ones use a shuffle join.
    MAX_BROADCAST_BLOCKS = 500_000
    WORDS = ("word_0", "word_1", "word_2", "word_3")

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "BloomTable":
        """Build a filter from a column's non-null values, sized by the row count."""
        block_count = df.count() // cls.VALUES_PER_BLOCK + 1
        return cls(
            df.filter(col(column).isNotNull())
            .groupBy(cls._block(column, block_count))
            .agg(
                *[
                    bit_or(cls._bits(column, index)).alias(word)
                    for index, word in enumerate(cls.WORDS)
                ]
            )
            .withColumn("block_count", lit(block_count).cast("long"))
        )

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Append the boolean `output_col`: true if the value may be in the filter, false if it definitely is not."""
        first_block = self.blocks.select("block_count").first()
        if first_block is None:
            return df.withColumn(output_col, lit(False))
        masks = {
            word: self._bits(column, index) for index, word in enumerate(self.WORDS)
        }
        might_contain = reduce(
            and_,
            [
                col(word).bitwiseAND(mask).eqNullSafe(mask)
                for word, mask in masks.items()
            ],
        )
        blocks = (
            broadcast(self.blocks)
            if first_block.block_count <= self.MAX_BROADCAST_BLOCKS
            else self.blocks
        )
        joined = df.select("*", self._block(column, first_block.block_count)).join(
            blocks, "block", "left"
        )
        return joined.select(*df.columns, might_contain.alias(output_col))

    @staticmethod
    def _block(column: str, block_count: int) -> Column:
        return pmod(xxhash64(column), lit(block_count)).alias("block")

    @staticmethod
    def _bits(column: str, word_index: int) -> Column:
        """Return the bitmask for one word. Each of its two bit positions comes from six bits of a second hash."""
        hash_bits = shiftrightunsigned(xxhash64(lit("bits"), column), 12 * word_index)
        first_bit, second_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftright(hash_bits, shift).bitwiseAND(63).cast("int"),
            )
            for shift in (0, 6)
        )
        return first_bit.bitwiseOR(second_bit)
