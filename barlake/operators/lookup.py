"""Join lookup tables to DataFrames whose join keys may be skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampType,
)

from barlake.operators.sketches import estimate_frequent_values
from barlake.workspace import materialize, materialize_with_metrics

# A key is hot if its rows fill this fraction of a shuffle partition. It gets several salts per partition it fills.
HOT_KEY_FILL = 0.5
SALTS_PER_PARTITION = 8

# Conversions to and from an epoch value for each temporal type.
EPOCH_CONVERTERS = {
    DateType(): (unix_date, date_from_unix_date),
    TimestampType(): (unix_micros, timestamp_micros),
}


class LookupTable:
    """A materialized table with few rows per key and a measured size, for joining to larger tables.

    If it fits within `spark.sql.autoBroadcastJoinThreshold`, it is broadcast and the larger table is not shuffled.
    Otherwise the larger table's hot keys are salted to spread each across tasks. When that shuffle would be expensive,
    use `broadcast_bytes` to raise the threshold. It has no effect if the session disables broadcast joins.

    Joins are null-safe. Exclude null keys from the lookup if they must not match.
    """

    def __init__(
        self, entries: DataFrame, keys: Sequence[str], broadcast_bytes: int = 0
    ):
        self.keys = list(keys)
        self._broadcast_bytes = broadcast_bytes
        key_types = {key: entries.schema[key].dataType for key in keys}
        self._time_keys = {
            key: EPOCH_CONVERTERS[data_type]
            for key, data_type in key_types.items()
            if data_type in EPOCH_CONVERTERS
        }
        time_bounds = {
            f"span_of_{key}": array(F.min(to_epoch(key)), F.max(to_epoch(key)))
            for key, (to_epoch, _) in self._time_keys.items()
        }
        self.entries, self._measured = materialize_with_metrics(
            entries,
            rows=count("*"),
            bytes=F.sum(_estimate_row_bytes(entries.schema)),
            **time_bounds,
        )

    def __len__(self) -> int:
        return self._measured["rows"]

    def is_small(self) -> bool:
        """Return whether `join` broadcasts the lookup, avoiding a shuffle of the other table."""
        threshold = _get_broadcast_threshold(self.entries.sparkSession)
        return threshold >= 0 and (self._measured["bytes"] or 0) <= max(
            threshold, self._broadcast_bytes
        )

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        may_be_hot: bool = True,
        same_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns to `df`. `how` is `inner`, `left`, `left_semi` or `left_anti`.

        Hot key detection requires an extra scan of `df`. To avoid it, pass `may_be_hot=False` if there is no skew, or
        pass `same_keys`, a DataFrame that is cheaper to scan and has the same key frequencies as `df`.
        """
        if how in ("inner", "left_semi"):
            df = self._within_time_span(df)
        entries = self.entries.withColumnsRenamed(
            {key: f"_lookup_{key}" for key in self.keys}
        )
        condition = [col(key).eqNullSafe(col(f"_lookup_{key}")) for key in self.keys]
        if self.is_small():
            joined = df.join(broadcast(entries), condition, how)
        elif may_be_hot:
            hot_keys = broadcast(
                _find_hot_keys(df if same_keys is None else same_keys, self.keys)
            )
            joined = self._salted_join(df, entries, hot_keys, condition, how)
        else:
            joined = df.join(entries, condition, how)
        return joined.drop(*(f"_lookup_{key}" for key in self.keys))

    def find_in(self, df: DataFrame) -> DataFrame:
        """Return the entries with a `found` flag for whether their key occurs in `df`. Entry keys must be unique.

        This aggregates the union of both tables, so hot keys are combined map-side and need no salting.
        """
        keys_df = df.select(self.keys)
        keys_df = (
            self.join(keys_df, "left_semi")
            if self.is_small()
            else self._within_time_span(keys_df)
        )
        combined = self.entries.selectExpr(
            "*", "true AS _is_entry", "false AS found"
        ).unionByName(
            keys_df.selectExpr("*", "true AS found"), allowMissingColumns=True
        )
        aggregates = (
            F.max(name).alias(name)
            for name in combined.columns
            if name not in self.keys
        )
        return (
            combined.groupBy(self.keys)
            .agg(*aggregates)
            .filter("_is_entry")
            .drop("_is_entry")
        )

    def _within_time_span(self, df: DataFrame) -> DataFrame:
        """Filter out rows outside the lookup's time range. They cannot match, and the filter enables file skipping."""
        for key, (_, from_epoch) in self._time_keys.items():
            lower, upper = (
                from_epoch(lit(bound)) for bound in self._measured[f"span_of_{key}"]
            )
            df = df.filter(col(key).between(lower, upper) | isnull(key))
        return df

    def _salted_join(
        self,
        df: DataFrame,
        entries: DataFrame,
        hot_keys: DataFrame,
        condition: list[Column],
        how: str,
    ) -> DataFrame:
        num_salts = coalesce("_salts", lit(1))

        def with_salt(
            side: DataFrame, keys: list[str], column_name: str, salt: Column
        ) -> DataFrame:
            with_salt_counts = side.join(
                hot_keys, xxhash64(*keys) == col("_key_hash"), "left"
            )
            return with_salt_counts.select(*side.columns, salt.alias(column_name))

        # Hashing the partition ID spreads duplicate rows too. Salts ignore row order, so they are stable on task retry.
        atomic_columns = (
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        )
        row_salt = pmod(
            xxhash64(*atomic_columns, spark_partition_id()), num_salts
        ).cast("int")
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted = with_salt(df, self.keys, "_salt", row_salt)
        replicated_entries = with_salt(
            entries, [f"_lookup_{key}" for key in self.keys], "_lookup_salt", all_salts
        )
        joined = salted.join(
            replicated_entries, [*condition, col("_salt") == col("_lookup_salt")], how
        )
        return joined.drop("_salt", "_lookup_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash of each hot key with a salt count proportional to its row count.

    There are at most two hot keys per shuffle partition. The result is approximate, so it is materialized to ensure
    that both sides of the join use the same salt counts.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = estimate_frequent_values(
        df.select(xxhash64(*keys).alias("_key_hash")),
        [],
        "_key_hash",
        HOT_KEY_FILL / num_partitions,
    )
    num_salts = ceil(col("count") / col("total") * num_partitions * SALTS_PER_PARTITION)
    return materialize(
        hot_keys.select("_key_hash", num_salts.cast("int").alias("_salts"))
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the uncompressed size in bytes of a row of atomic values, arrays and structs."""
    return sum(
        (_estimate_value_bytes(col(field.name), field.dataType) for field in schema),
        lit(8).cast("long"),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            16,
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return 16 + coalesce(element_bytes, lit(0))
    return 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
