"""Batch jobs for raw lines and bronze: ordered export, quarantine and compaction. Each requires a new output path."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from barlake.functions.dates import month_start
from barlake.operators.lines import DATES_PER_BATCH, validate_lines, order_by_date
from barlake.sources.csv_files import write_lines


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row count differs from its input's."""


def export_history(
    lines_df: DataFrame, output_path: str, dates_per_batch: int = DATES_PER_BATCH
) -> DataFrame:
    """Write an archive's lines, unchanged and in date order, as CSV files partitioned into `batch=N` directories.

    Ingesting the batches in order ensures no bar is dropped as late. Returns the lines with their position and batch.
    """
    ordered_df = order_by_date(lines_df, dates_per_batch)
    write_lines(
        ordered_df.sortWithinPartitions("batch", "position"),
        output_path,
        split_by="batch",
    )
    return ordered_df


def quarantine_lines(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Store each non-blank line as a typed bar in `outcome=passed`, or with its `reason` in `outcome=quarantined`.

    One write fills both, so every line is parsed once and ends in exactly one. Returns the quarantined lines.
    """
    is_invalid = isnotnull("reason")
    validated_df = validate_lines(lines_df).select(
        *lines_df.drop("line").columns,
        when(is_invalid, col("line")).alias("line"),
        "reason",
        "bar.*",
        when(is_invalid, "quarantined").otherwise("passed").alias("outcome"),
    )
    validated_df.write.partitionBy("outcome").parquet(output_path)
    written_df = lines_df.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    return written_df.filter(col("outcome") == "quarantined").select(
        *lines_df.columns, "reason"
    )


def compact_by_month(bars_df: DataFrame, output_path: str) -> DataFrame:
    """Rewrite a table partitioned by month, verify the row count and return the new table.

    Rebalancing produces evenly sized files: a small partition becomes one file and a large one is split across tasks.
    """
    with_month_df = bars_df.withColumn("month", month_start("date"))
    rebalanced_df = with_month_df.hint("rebalance", "month").sortWithinPartitions(
        "month", "date", "name"
    )
    rebalanced_df.write.partitionBy("month").parquet(output_path)
    compacted_df = bars_df.sparkSession.read.schema(with_month_df.schema).parquet(
        output_path
    )
    input_count = bars_df.count()
    output_count = compacted_df.count()
    if input_count != output_count:
        raise RowCountMismatchError(
            f"{output_path} has {output_count} rows, but its input has {input_count}"
        )
    return compacted_df
