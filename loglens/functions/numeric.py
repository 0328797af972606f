"""Numeric helpers: latency cleaning, rounding and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def latency(col: Column) -> Column:
    """Latency as used by every statistic: NaN is read as NULL."""
    return F.when(~F.isnan(col), col)


def round2(col: Column) -> Column:
    """Round half up to 2 decimals.

    Spark rounds the shortest decimal form of a double, so 1.005 gives 1.01.
    """
    return F.round(col, 2)


# Exact decimal type used for sums and means of latencies.
EXACT = "decimal(38,10)"


def exact(col: Column) -> Column:
    """A double as an exact decimal (its shortest decimal form); NULL if out of range."""
    return col.try_cast(EXACT)


def mean2(col: Column) -> Column:
    """Mean of the non-NULL values, rounded half up to 2 decimals.

    The sum is exact decimal arithmetic, so the mean of 12.59 and 12.60 is
    12.595 and rounds to 12.6; a double sum would give 12.594999... and 12.59.
    """
    return merged_mean2(F.sum(exact(col)), F.count(exact(col)), F.sum(col), F.count(col))


def merged_mean2(exact_sum: Column, exact_count: Column, double_sum: Column, count: Column) -> Column:
    """The same mean from merged sums.  A group with a value too large for exact
    arithmetic, such as an infinite one, gets the mean of its doubles.
    """
    fits = (exact_count == count) & exact_sum.isNotNull()
    mean = F.when(fits, (exact_sum / F.nullif(count, F.lit(0))).cast("double"))
    return round2(F.coalesce(mean, double_sum / F.nullif(count, F.lit(0))))


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals; NULL when whole is 0.

    Multiplying first keeps halves exact: 23 of 160 are 14.375 and round to 14.38.
    """
    return round2(F.when(whole != 0, part * F.lit(100) / whole))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; NULL when whole is 0."""
    return F.when(whole != 0, part / whole)
