"""Shuffle-free pre-filtering of most rows that are irrelevant to a join or aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from barlake.workspace import materialize

# Number of bits in one Spark bitmap page.
PAGE_BITS = 1 << 15
BITS_PER_ID = 32
# The bitmap is broadcast, so it is capped at 64 MiB. Past the cap, more ids raise the false positive rate.
MAX_PAGES = 1 << 14
# 16 MiB cap for filters that a job may build repeatedly.
LIGHT_PAGES = 1 << 12


class BitmapFilter:
    """A single-hash Bloom filter on the `keys` columns, nulls included. `size` is the approximate number of keys.

    Rows are filtered map-side, without a shuffle. Their key types must match those used to build the filter.
    """

    def __init__(
        self,
        ids: DataFrame,
        size: int,
        max_pages: int = MAX_PAGES,
        keys: Sequence[str] = ("id",),
    ):
        self._hash = xxhash64(*keys)
        self._pages = min(size * BITS_PER_ID // PAGE_BITS + 1, max_pages)
        page, bit = self._place()
        self._bitmap = materialize(
            ids.groupBy(page.alias("_page")).agg(
                bitmap_construct_agg(bit).alias("_bits")
            )
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        return self._with_bit(df, 1)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `caught`)."""
        return self._with_bit(df, 0)

    def _with_bit(self, df: DataFrame, bit_value: int) -> DataFrame:
        page, bit = self._place()
        byte = conv(F.hex(substring("_bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
            "int"
        )
        joined = df.join(broadcast(self._bitmap), page == col("_page"), "left")
        return joined.filter(
            coalesce(bit_get(byte, bit % 8), lit(0)) == bit_value
        ).drop("_page", "_bits")

    def _place(self) -> tuple[Column, Column]:
        page = pmod(shiftright(self._hash, 32), lit(self._pages))
        return page, pmod(self._hash, lit(PAGE_BITS)).cast("int")
