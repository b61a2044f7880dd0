"""Run an iterative estimator per symbol, regardless of the symbol's row count.

The estimator must depend on its data only through additive statistics. A typical symbol is solved in one task with a
single shuffle. Larger symbols stay distributed in blocks, and Spark aggregates their partial sums in each iteration.
"""

import pickle
from collections.abc import Iterator
from typing import Protocol, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from barlake.operators.lookup import LookupTable
from barlake.schemas import SYMBOL_KEY
from barlake.workspace import materialize

MAX_ROWS_IN_TASK = 100_000


class Estimate(Protocol):
    """Estimator state for one symbol, as a named tuple. `result` is None until the estimate is final."""

    result: tuple[float, ...] | None

    def measure(self, *columns: np.ndarray) -> np.ndarray:
        """Return partial sums over a subset of the symbol's rows. They must be additive across disjoint subsets."""

    def advance(self, sums: np.ndarray) -> Self:
        """Return the next state, given the sums over all of the symbol's rows."""


def solve_per_symbol(
    df: DataFrame, initial_state: Estimate, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Return the final `result` for each `name`. Other columns must be non-null doubles and are passed to `measure`."""
    columns = df.drop("name").columns
    large_symbols = LookupTable(
        df.groupBy("name")
        .count()
        .filter(col("count") > max_rows_in_task)
        .select("name"),
        SYMBOL_KEY,
    )
    if not large_symbols:
        return _solve_in_tasks(df, columns, initial_state)
    small_results = _solve_in_tasks(
        large_symbols.join(df, "left_anti"), columns, initial_state
    )
    return small_results.unionByName(
        _solve_distributed(
            large_symbols.join(df), large_symbols.entries, columns, initial_state
        )
    )


def _solve_in_tasks(
    df: DataFrame, columns: list[str], initial_state: Estimate
) -> DataFrame:
    """Solve each symbol in one task. Check row counts first, since each symbol is collected into one row of arrays."""

    def solve_symbol(values: np.ndarray) -> tuple[float, ...]:
        state = initial_state
        while state.result is None:
            state = state.advance(state.measure(*values))
        return state.result

    def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[["name"]].assign(
                result=list(map(solve_symbol, pdf[columns].to_numpy()))
            )

    by_symbol = df.groupBy("name").agg(collect_list(struct(*columns)).alias("rows"))
    as_arrays = by_symbol.select(
        "name", *(col("rows")[name].alias(name) for name in columns)
    )
    return as_arrays.mapInPandas(solve_batches, "name string, result array<double>")


def _solve_distributed(
    df: DataFrame, symbols: DataFrame, columns: list[str], initial_state: Estimate
) -> DataFrame:
    """Pack rows once into blocks of at most one Arrow batch, then join each iteration's states to the blocks."""

    def serialize_state(state: Estimate) -> bytes:
        return pickle.dumps(tuple(state))

    def deserialize_state(serialized: bytes) -> Estimate:
        return type(initial_state)(*pickle.loads(serialized))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_name = pa.Table.from_batches([batch]).group_by("name", use_threads=False)
            lists = by_name.aggregate([(name, "list") for name in columns])
            yield from lists.select(
                ["name", *(f"{name}_list" for name in columns)]
            ).to_batches()

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sums = [
                deserialize_state(state).measure(*values)
                for state, *values in pdf[["state", *columns]].to_numpy()
            ]
            yield pdf[["name", "state"]].assign(sums=sums)

    def update_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            states = [
                deserialize_state(state).advance(sums)
                for state, sums in zip(pdf["state"], pdf["sums"])
            ]
            yield pdf[["name"]].assign(
                state=list(map(serialize_state, states)),
                result=[state.result for state in states],
            )

    block_schema = ", ".join(
        ["name string", *(f"{name} array<double>" for name in columns)]
    )
    blocks = materialize(
        df.sortWithinPartitions("name").mapInArrow(pack_blocks, block_schema)
    )
    initial_df = symbols.withColumns(
        {
            "state": lit(serialize_state(initial_state)),
            "result": lit(None).cast("array<double>"),
        }
    )
    states, is_pending = LookupTable(initial_df, SYMBOL_KEY), isnull("result")
    while not states.entries.filter(is_pending).isEmpty():
        updated_df = (
            states.join(blocks)
            .filter(is_pending)
            .mapInPandas(
                compute_partial_sums, "name string, state binary, sums array<double>"
            )
            .select("name", "state", posexplode("sums").alias("position", "sum"))
            .groupBy("name", "state", "position")
            .agg(F.sum("sum").alias("sum"))
            .groupBy("name", "state")
            .agg(
                sort_array(collect_list(struct("position", "sum")))["sum"].alias("sums")
            )
            .mapInPandas(
                update_states, "name string, state binary, result array<double>"
            )
        )
        states = LookupTable(
            states.entries.filter(~is_pending).unionByName(updated_df), SYMBOL_KEY
        )
    return states.entries.select("name", "result")
