"""Helpers for building small test tables and comparing results as multisets of rows."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.plans.shared_sql import DAILY_MOVES
from barlake.schemas import GOLD_SCHEMA
from barlake.sources.catalog import TABLE_SCHEMAS, table_path

NAN = math.nan
INF = math.inf

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}


def day(day_offset: int) -> dt.date:
    """Return the date `day_offset` days after Monday, 2022-01-03."""
    return dt.date(2022, 1, 3) + dt.timedelta(days=day_offset)


def make_timestamp(day_offset: int, hour: int = 0) -> dt.datetime:
    """Return the timestamp at `hour` on `day(day_offset)`. Like all test timestamps, it is naive and represents UTC."""
    return dt.datetime.combine(day(day_offset), dt.time(hour))


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_gold_df(
    spark: SparkSession, moves_by_symbol: dict[str, Iterable[float]]
) -> DataFrame:
    """Build a gold DataFrame from each symbol's moves on consecutive days. NaN marks a day with no row."""
    rows = [
        (name, make_timestamp(day_offset), 1.0, 100.0, float(move))
        for name, moves in moves_by_symbol.items()
        for day_offset, move in enumerate(moves)
        if not math.isnan(move)
    ]
    return make_df(spark, rows, GOLD_SCHEMA)


def write_csv_file(directory: str, filename: str, text: str) -> None:
    """Write a CSV file, creating the directory if needed."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, filename).write_text(text)


def drop_last_batch_commit(checkpoint: str | Path) -> None:
    """Delete a checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily corrupt files with dummy bytes so that any job that reads one fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(b"x" * len(content))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return list(
        Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist()).values()
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def load_move_matrix(data_dir: str) -> pd.DataFrame:
    """Load the daily moves from a data directory, pivoted to one row per day and one column per symbol."""
    return (
        run_sql(f"FROM {DAILY_MOVES}", data_dir)
        .to_pandas()
        .pivot(index="day", columns="name", values="move")
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        naive_columns = (
            col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
            for col in result
        )
        return list(zip(*(column.to_pylist() for column in naive_columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both sides have the same rows, including duplicates, in any order. NaN equals NaN but not null."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{str(actual_row)[:400]} is not {str(expected_row)[:400]} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame) -> Counter:
    """Execute the plan and count the rows `scanned` from files and the rows `shuffled`. AQE must be disabled."""
    df.collect()
    metrics_by_node = {
        "Scan parquet": ("scanned", "numOutputRows"),
        "Exchange": ("shuffled", "shuffleRecordsWritten"),
    }
    row_counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if metric := metrics_by_node.get(node.nodeName().strip()):
            row_counts[metric[0]] += node.metrics().apply(metric[1]).value()
    return row_counts


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session config values."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    exact = tuple("" if isinstance(value, float) else repr(value) for value in row)
    rounded = tuple(
        (math.isnan(v), 0.0 if math.isnan(v) else float(f"{v:.7g}"))
        for v in row
        if isinstance(v, float)
    )
    return exact, rounded


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
