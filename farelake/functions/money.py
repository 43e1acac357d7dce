"""Exact money arithmetic. Results are rounded once, to two decimal places, half away from zero.

Spark's decimal `avg` and `/` round to a few extra places first. Double rounding can be off by a
cent, so quotients are computed with integer division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, coalesce, count, lit, when

from farelake.schemas import MONEY

_CENT = Decimal("0.01")
_CENTS_PER_DOLLAR = Decimal(100)
_TOTAL_TYPE = "decimal(28,2)"
_PERCENT_OVERFLOW_RATIO = Decimal(10**14)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers as longs, falling back to slower decimal division on 64-bit overflow."""
    long_quotient = call_function(
        "div", dividend.try_cast("long"), divisor.try_cast("long")
    )
    return coalesce(long_quotient, call_function("div", dividend, divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts and round the result; null unless `denominator` is positive."""
    scaled_numerator = F.abs(numerator) * _CENTS_PER_DOLLAR
    scaled_denominator = denominator * _CENTS_PER_DOLLAR
    hundredths = _integer_divide(
        scaled_numerator * 200 + scaled_denominator, scaled_denominator * 2
    )
    signed_cent = when(numerator < 0, -_CENT).otherwise(_CENT)
    return when(denominator > 0, (hundredths * signed_cent).try_cast(MONEY))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`; null if `total` is not positive or on overflow."""
    in_range = F.abs(part) < total * lit(_PERCENT_OVERFLOW_RATIO)
    return when(in_range, rounded_ratio(part * 100, total))


def rounded_mean(amount: Column | str) -> Column:
    """Return an aggregate expression for the rounded mean of the non-null amounts."""
    return rounded_ratio(F.sum(amount), count(amount))


def sum_amounts(amounts: Column) -> Column:
    """Sum an array of amounts."""
    return aggregate(
        amounts, lit(0).cast(_TOTAL_TYPE), lambda acc, x: (acc + x).cast(_TOTAL_TYPE)
    )
