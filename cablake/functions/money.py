"""Order-independent sums and means of money and distance columns.

A sum of doubles depends on the order rows are added, which differs between
runs and partitionings. These helpers sum in fixed point instead: each value
is rounded to a whole number of micro-units (1e-6), split into whole units
and a remainder, and both parts are summed as whole numbers. Such sums
are exact in any order, run at nearly the speed of a double sum (far faster
than a wide decimal sum), and cannot overflow for any realistic group: the
remainder sum grows by less than 1e6 per row.

The two sums are combined into a double only once per group, with the same
two IEEE operations everywhere, so every engine gets the same bits.

Values that fixed point cannot hold (finer than a micro-unit, a trillion or
more, infinite or not a number) are added to the whole units as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000.0
LARGEST = 1e12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum skipping NULL, exact at micro-unit grain, as double; NULL when no value is present."""
    c = _col(c).cast("double")
    units = F.rint(c * F.lit(MICRO))
    fixed = (F.abs(c) < LARGEST) & (F.abs(c * F.lit(MICRO) - units) < 1e-3)
    whole = F.floor(units / F.lit(MICRO)).cast("double")
    frac = (units - whole * F.lit(MICRO)).cast("long")
    # Whole units are whole numbers in double precision too, so their sum is exact up to 2^53.
    total = F.sum(F.when(fixed, whole).otherwise(c))
    return total + F.sum(F.when(fixed, frac).otherwise(F.lit(0))).cast("double") / F.lit(MICRO)


def exact_mean(c: Column | str) -> Column:
    """Mean skipping NULL: the exact sum over the count of non-NULL values."""
    c = _col(c)
    return exact_sum(c) / F.count(c)


def exact_sum_sql(c: str) -> str:
    """The same sum as SQL text (DuckDB dialect)."""
    units = f"round_even(({c}) * {MICRO}, 0)"
    whole = f"floor({units} / {MICRO})"
    frac = f"CAST({units} - {whole} * {MICRO} AS BIGINT)"
    return f"(CAST(sum(CAST({whole} AS BIGINT)) AS DOUBLE) + CAST(sum({frac}) AS DOUBLE) / {MICRO})"


def exact_mean_sql(c: str) -> str:
    """The same mean as SQL text (DuckDB dialect)."""
    return f"({exact_sum_sql(c)} / count({c}))"
