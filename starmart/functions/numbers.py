"""Column expressions for monetary amounts and ratios.

Amounts are summed as exact decimals, so totals do not depend on partitioning. Only the
final division uses floating point, and division by zero returns null instead of raising an error.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, try_mod, when

from starmart.functions.columns import ColumnLike, as_column

MONEY = "decimal(38,2)"


def money(amount: ColumnLike) -> Column:
    return as_column(amount).cast(MONEY)


def money_sum(amount: ColumnLike) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(value: ColumnLike) -> Column:
    return coalesce(value, lit(0))


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two amounts or counts without rounding. Uses whole cents so equal ratios yield identical doubles."""
    return try_divide(_to_cents(numerator), _to_cents(denominator))


def percent(numerator: ColumnLike, denominator: ColumnLike, digits: int = 2) -> Column:
    """Return one amount or count as a percentage of another, rounding half away from zero.

    Rounding is based on the exact decimal remainder, which is subtracted before dividing in floating point.
    """
    numerator = money(numerator)
    denominator = money(denominator)
    dividend = F.abs(numerator) * 10 ** (digits + 2)
    divisor = F.abs(denominator)
    remainder = try_mod(dividend, divisor)
    quotient = rint(
        try_divide((dividend - remainder).cast("double"), divisor.cast("double"))
    )
    rounded = quotient + (2 * remainder >= divisor).cast("int")
    return (
        when((numerator < 0) == (denominator < 0), rounded).otherwise(0 - rounded)
        / 10.0**digits
    )


def growth_pct(current: ColumnLike, previous: ColumnLike) -> Column:
    """Return the percentage change from `previous`, using its signed value as the denominator."""
    return percent(as_column(current) - as_column(previous), previous)


def prorate(amount: ColumnLike, weight: ColumnLike, total_weight: ColumnLike) -> Column:
    """Compute `amount * weight / total_weight`, rounded once to cents, for integer weights and a positive total.

    Decimal division would first round to six places, which can make a value just below a half round up.
    """
    cents = (as_column(amount) * 100).cast("decimal(38,0)") * as_column(weight)
    total_weight = as_column(total_weight)
    remainder = cents % total_weight
    carry = (
        when(2 * remainder >= total_weight, 1)
        .when(2 * remainder <= -total_weight, -1)
        .otherwise(0)
    )
    return money(
        (((cents - remainder) / total_weight).cast("decimal(32,0)") + carry) / 100
    )


def compare_ratio(
    numerator: ColumnLike, denominator: ColumnLike, threshold: float
) -> Column:
    """Return a value with the sign of `numerator / denominator - threshold`, using cross-multiplication.

    Labels depend on these comparisons, so they use exact decimals. Returns null if `denominator` is 0.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    exact_threshold = Fraction(str(threshold))
    difference = (
        numerator * exact_threshold.denominator
        - denominator * exact_threshold.numerator
    )
    return when(denominator > 0, difference).when(denominator < 0, -difference)


def _to_cents(amount: ColumnLike) -> Column:
    return rint(as_column(amount).cast("double") * 100)
