"""Numeric literal, sum and division helpers. String arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from haulbook.schema import MONEY_TOTAL_TYPE


def as_sql(number: float) -> str:
    """Format a number as a full-precision SQL double literal."""
    return f"{float(number)!r}D"


def clamp_sql(value: str, lower_bound: float, upper_bound: float) -> str:
    """Return SQL that clamps `value` to the given bounds."""
    return f"least(greatest({value}, {as_sql(lower_bound)}), {as_sql(upper_bound)})"


def sum_money(amount: str, where: str | None = None) -> Column:
    """Return the exact sum of `amount` over the rows matching `where`, or 0 if there are none."""
    sum_sql = f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})"
    return expr(f"cast(coalesce({sum_sql}, 0) AS {MONEY_TOTAL_TYPE})")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is 0."""
    return expr(f"try_divide(double({dividend}), double({divisor}))")


def divide_half_even(dividend: str, divisor: str, places: int) -> Column:
    """Divide exactly and round half to even at `places` decimals. Return null unless the divisor is positive.

    Dividing and then rounding would cause double rounding. Instead, the scaled quotient is floored to
    an even integer and the remainder determines the increment. Inputs may have up to two decimal places.
    """
    scaled_dividend = f"cast(({dividend}) * {10**places} AS decimal(36,2))"
    decimal_divisor = f"cast({divisor} AS decimal(22,2))"
    remainder = f"pmod({scaled_dividend}, 2 * {decimal_divisor})"
    even_quotient = (
        f"cast(({scaled_dividend} - {remainder}) / {decimal_divisor} AS decimal(33,0))"
    )
    increment = f"CASE WHEN 2 * {remainder} <= {decimal_divisor} THEN 0 WHEN 2 * {remainder} < 3 * {decimal_divisor} THEN 1 ELSE 2 END"
    return expr(
        f"CASE WHEN {decimal_divisor} > 0 THEN ({even_quotient} + {increment}) * {10**-places:.{places}f} END"
    )
