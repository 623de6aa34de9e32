"""Column expressions for amounts, ratios and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT_PARTS = ("large_cents", "whole_cents", "fractional_cents")


def is_finite(amount: Column) -> Column:
    """Return whether ``amount`` is finite. Spark orders NaN above infinity, so NaN also returns false."""
    return (amount > -math.inf) & (amount < math.inf)


def nan_to_null(amount: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(amount), amount)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to cents for aggregation; return null if it is not finite.

    Amounts with two decimals become whole numbers. Doubles sum those exactly up to 2**53, so totals
    do not depend on partitioning and subtraction exactly reverses addition. Unlike a decimal cast, this neither
    truncates higher-precision amounts nor rejects very large ones; they are summed as ordinary doubles.
    """
    cents = amount * 100
    rounded_cents = F.rint(cents)
    return F.when(
        is_finite(amount),
        F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents),
    )


def split_cents(cents: Column) -> dict[str, Column]:
    """Split ``cents`` by magnitude into three named parts that sum to it exactly.

    Totals that support retractions are stored in these parts, so adding and later subtracting a very large
    value, such as a data entry error, does not lose the precision of the other amounts.
    """
    large_cents = F.rint(cents / 2**32) * 2**32
    whole_cents = F.rint(cents - large_cents)
    return dict(
        zip(CENT_PARTS, (large_cents, whole_cents, cents - large_cents - whole_cents))
    )


def from_cents(cents: Column) -> Column:
    """Convert a total in cents to an amount, treating null (an empty sum) as 0."""
    return F.zeroifnull(cents) / 100


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double, round ties to even and scale back: 78.625 gives 78.62 and 0.545 gives 0.55.

    Spark's ``round`` and ``bround`` use the decimal representation, and each differs on one of these examples.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning 0 for null inputs or division by zero."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def signed_log(value: Column) -> Column:
    """Map finite doubles into -710..710 with a monotonic signed log transform, for histograms of unknown range."""
    return F.signum(value) * F.log1p(F.abs(value))
