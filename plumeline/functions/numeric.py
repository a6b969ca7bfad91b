"""Rounding and statistics with well-defined edge cases."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming normality.
MAD_TO_SIGMA = 1.4826

# Just below the natural log of the largest double.
MAX_LOG_LEVEL = 709.0


def is_finite(number: Column | str) -> Column:
    """Check that the number is neither NaN nor infinite. Nulls propagate."""
    return F.abs(number) < math.inf


def round_float_noise(number: Column | str) -> Column:
    """Round to 8 decimals to remove floating-point noise caused by summation order."""
    return F.round(number, 8)


def round_half_up(number: Column | str, digits: int = 2) -> Column:
    """Round half away from zero, removing float noise first so partitioning cannot affect ties."""
    return F.round(round_float_noise(number), digits)


def log_concentration(concentration: Column | str) -> Column:
    """Return ``ln(1 + x)``, making pollution effects additive. Capped in case a sum overflowed."""
    return F.least(F.log1p(concentration), F.lit(MAX_LOG_LEVEL))


def varies(number: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a zero-variance test."""
    return F.min(number) < F.max(number)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate two non-null columns to their correlation in [-1, 1]; null if one is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
    return F.when(varies(x) & varies(y) & is_finite(coefficient), clamped)
