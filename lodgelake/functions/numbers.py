"""Safe arithmetic for reports: invalid values produce null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log2, signum, try_divide, when

_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. False for NaN, which Spark orders above infinity."""
    return (value > -_INFINITY) & (value < _INFINITY)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (value > 0) & (value < _INFINITY)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def rounded(value: Column, to: str = "bigint") -> Column:
    """Round to the nearest integer, with ties away from zero, and cast to type `to`. Returns null on overflow."""
    # Spark's overflow check accepts the double 2**63 and casts it to the maximum bigint.
    return when(value < float(2**63), F.round(value).try_cast(to))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to an int, or null if `count` is zero."""
    return rounded(try_divide(total.cast("double"), count), "int")


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return try_divide(part * 100.0, whole)


def exceeds_percent(part: Column, whole: Column, threshold: Column | float) -> Column:
    """Check whether `part` exceeds `threshold` percent of `whole`, avoiding rounding error from division."""
    return part * 100 > whole * threshold


def magnitude_band(value: Column, per_doubling: int) -> Column:
    """Return the value's log-scale bucket index, which is monotonically non-decreasing in the value.

    Buckets partition an ordered computation across tasks without sampling the data for range boundaries,
    and the data type's range bounds the bucket count. Magnitudes below 2**-150, where a float underflows,
    fall in the same bucket as zero.
    """
    unsigned_bucket = floor(
        greatest(log2(F.abs(value.cast("double"))) + 150, lit(0.0)) * per_doubling
    )
    return signum(value).cast("bigint") * unsigned_bucket
