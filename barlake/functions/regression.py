"""Least-squares aggregates that are exact for constant series and null when the result is undefined.

`x` and `y` must be finite, or null in the same rows.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from barlake.functions.values import has_multiple_values


class LineFit(NamedTuple):
    """Aggregate expressions for the regression line `y = intercept + slope * x` and its R-squared."""

    slope: Column
    intercept: Column
    r2: Column


def fit_line(y: Column | str, x: Column | str) -> LineFit:
    """Fit an ordinary least-squares line of `y` on `x`. All fields are null with fewer than two distinct `x` values."""

    def guard_zero_variance(estimate: Column, if_constant_y: Column) -> Column:
        return when(
            has_multiple_values(x),
            when(has_multiple_values(y), estimate).otherwise(if_constant_y),
        )

    return LineFit(
        slope=guard_zero_variance(regr_slope(y, x), lit(0.0)),
        intercept=guard_zero_variance(regr_intercept(y, x), F.min(y)),
        r2=guard_zero_variance(F.pow(correlation(y, x), 2), lit(1.0)),
    )


def correlation(y: Column | str, x: Column | str) -> Column:
    """Return the Pearson correlation, or null if either input is constant (where `corr` raises in ANSI mode)."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(y, x), stddev_pop(y) * stddev_pop(x)),
    )
