"""Exact ratios and money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a: str | Column, b: str | Column) -> Column:
    """Integer division (SQL ``div``), truncating toward zero."""
    return F.call_function("div", _c(a), _c(b))


def pct_half_up_expr(numerator: str | Column, denominator: str | Column, precision: int = 23) -> Column:
    """``numerator * 100 / denominator`` rounded half up to 2 places, exactly.

    Computed in integer hundredths, ``(20000 n + d) div (2 d)``, so no
    double rounding creeps in. NULL when the denominator is 0 or NULL.
    Both inputs are non-negative counts or minutes.
    """
    n = _c(numerator).cast("bigint")
    d = _c(denominator).cast("bigint")
    hundredths = int_div(n * 20000 + d, d * 2)
    value = hundredths.cast(f"decimal({precision},0)") / F.lit(100).cast("decimal(3,0)")
    return F.when(d != 0, value.cast(f"decimal({precision},2)"))


def money_round_expr(value: str | Column, precision: int) -> Column:
    """Round a decimal half up to cents and fix its precision."""
    return F.round(_c(value), 2).cast(f"decimal({precision},2)")


def add_amounts(df, spec: dict[str, tuple[Column, int]]):
    """Add money columns ``{name: (expression, precision)}``, each rounded half up to cents.

    A NULL operand gives a NULL amount (a missing late fee is not zero).
    """
    return df.withColumns({name: money_round_expr(expr, p) for name, (expr, p) in spec.items()})
