"""The Wilson score interval for a proportion (E. B. Wilson, JASA 22, 1927)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spintally.settings import DEFAULT_Z


def wilson_lower_bound(
    positive: Column, negative: Column, z: float = DEFAULT_Z
) -> Column:
    """Return the lower confidence bound on the positive proportion, used as the ranking score.

    The result is null if either weight is null or negative, or if both are zero.
    """
    return _wilson_bound(positive, negative, -z)


def wilson_upper_bound(
    positive: Column, negative: Column, z: float = DEFAULT_Z
) -> Column:
    """Return the upper confidence bound on the positive proportion. Null in the same cases as the lower bound."""
    return _wilson_bound(positive, negative, z)


def _wilson_bound(positive: Column, negative: Column, signed_z: float) -> Column:
    positive = positive.cast("double")
    negative = negative.cast("double")
    total = positive + negative
    z_squared = signed_z * signed_z
    spread = F.sqrt(F.try_divide(positive * negative, total) + z_squared / 4)
    bound = (positive + z_squared / 2 + signed_z * spread) / (total + z_squared)
    return F.when((positive >= 0) & (negative >= 0), bound)
