"""Technical indicators computed from each symbol's closing price.

Bars are first aggregated to one price per symbol and day, so series length is bounded by the calendar. The indicators
are recurrences, which window functions cannot express, and are computed for one block of symbols at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    isnotnull,
    least,
    sort_array,
    struct,
)

from barlake.functions.values import is_finite
from barlake.operators.series import iter_blocks


def compute_technical_indicators(
    bars: DataFrame, spans: tuple[int, ...] = (12, 26), rsi_period: int = 14
) -> DataFrame:
    """Compute `price` (mean of positive closes), `ema_<span>` for each span and `rsi_<period>` per symbol and date.

    A symbol's days are treated as consecutive, ignoring gaps. Each EMA is seeded with the first price. RSI uses
    Wilder's smoothing; it is null until `rsi_period` daily changes are available and until the price first moves.
    """
    indicator_names = [*(f"ema_{span}" for span in spans), f"rsi_{rsi_period}"]

    def compute_indicators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            date, price = block["days"].flatten().flatten()
            lengths = pc.list_value_length(block["days"]).to_numpy()
            valid_mask = np.arange(lengths.max()) < lengths[:, None]
            prices = np.full(valid_mask.shape, np.nan)
            prices[valid_mask] = price.to_numpy()
            indicators = [
                *(_compute_ema(prices, 2 / (span + 1)) for span in spans),
                _compute_rsi(prices, rsi_period),
            ]
            columns = {
                name: pa.array(values[valid_mask], from_pandas=True)
                for name, values in zip(indicator_names, indicators)
            }
            symbol = block["name"].take(valid_mask.nonzero()[0])
            yield pa.record_batch(
                {"name": symbol, "date": date, "price": price, **columns}
            )

    return (
        bars.filter(
            isnotnull("name")
            & isnotnull("date")
            & is_finite("close")
            & (col("close") > 0)
        )
        .groupBy("name", "date")
        .agg(
            avg("close").alias("mean"),
            F.min("close").alias("least"),
            F.max("close").alias("most"),
        )
        # Clamp the mean so that rounding error cannot turn a constant price into gains and losses.
        .select(
            "name",
            struct(
                "date", greatest("least", least("mean", "most")).alias("price")
            ).alias("day"),
        )
        .groupBy("name")
        .agg(sort_array(collect_list("day")).alias("days"))
        .mapInArrow(
            compute_indicators,
            "name string, date date, price double, "
            + ", ".join(f"{name} double" for name in indicator_names),
        )
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    ema = values.copy()
    for day in range(1, values.shape[1]):
        ema[:, day] = ema[:, day - 1] + alpha * (values[:, day] - ema[:, day - 1])
    return ema


def _compute_rsi(prices: np.ndarray, period: int) -> np.ndarray:
    rsi = np.full_like(prices, np.nan)
    changes = np.diff(prices)
    if changes.shape[1] >= period:
        avg_gain, avg_loss = (
            _compute_ema(
                np.column_stack((values[:, :period].mean(axis=1), values[:, period:])),
                1 / period,
            )
            for values in (np.maximum(changes, 0), np.maximum(-changes, 0))
        )
        np.divide(
            100 * avg_gain,
            avg_gain + avg_loss,
            out=rsi[:, period:],
            where=avg_gain + avg_loss > 0,
        )
    return rsi
