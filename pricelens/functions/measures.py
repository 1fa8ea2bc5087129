"""Reproducible rounded measures.

Averaging doubles and then rounding is not reproducible: the order in which a
distributed sum adds partial results changes the last bits, and a value that
should round on a tie (x.x5) can land on either side.  Every mean here is
therefore computed exactly: values are scaled to integers (``scale`` decimals,
enough to hold every input digit), summed as longs, and the quotient is rounded
half away from zero with integer arithmetic.  The result is the exact mean of
the inputs rounded to ``decimals`` places, returned as a double.

Scales used by the reports: discount_pct has one decimal (scale 1), ratings at
most four (scale 4), whole-number columns scale 0.  At those scales the sums stay
far inside the long range even for trillions of rows; ANSI mode raises rather
than wraps on overflow.

All aggregate helpers are plain declarative aggregates, so Spark combines them
map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISCOUNT_SCALE = 1
RATING_SCALE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled(value: Column | str, scale: int) -> Column:
    """The value times 10**scale as an exact long (null stays null)."""
    v = _col(value)
    if scale:
        v = v * F.lit(10 ** scale)
    return F.round(v).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integral division of longs, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to a whole number, ties away from zero.

    Both arguments are integral; the arithmetic runs in decimal(38,0) so
    products of large sums cannot overflow.  The result is a long, null when
    the denominator is 0 or null.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    mag = int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -mag).otherwise(mag))


def _unscale(units: Column, decimals: int) -> Column:
    out = units.cast("double")
    return out / F.lit(float(10 ** decimals)) if decimals else out


def round_sum_ratio(total: Column, count: Column, scale: int, decimals: int) -> Column:
    """(total / 10**scale) / count rounded half away to ``decimals`` places."""
    if decimals > scale:
        raise ValueError("decimals must not exceed the scale of the values")
    den = count.cast("long") * F.lit(10 ** (scale - decimals))
    return _unscale(round_ratio(total, den), decimals)


def mean_rounded(value: Column | str, decimals: int, scale: int = 0) -> Column:
    """Exact mean of the non-null values, rounded half away from zero."""
    s = scaled(value, scale)
    return round_sum_ratio(F.sum(s), F.count(s), scale, decimals)


def rated_mean(rating: Column | str = "rating", decimals: int = 2) -> Column:
    """Mean rating over rated rows only: a rating of 0 means unrated."""
    r = _col(rating)
    return mean_rounded(F.when(r > 0, r), decimals, RATING_SCALE)


def discount_mean(discount: Column | str = "discount_pct", decimals: int = 1) -> Column:
    return mean_rounded(discount, decimals, DISCOUNT_SCALE)


def median_rounded(value: Column | str, decimals: int, scale: int = 0) -> Column:
    """Exact interpolated median (mean of the two middle values), rounded.

    The median of scaled integers is a whole or half number, so rounding it
    half away from zero on the double is exact.
    """
    m = F.median(scaled(value, scale))
    if decimals == scale:
        return _unscale(F.round(m).cast("long"), decimals)
    # rescale the median (a multiple of 0.5 units) to the target decimals exactly
    twice = F.round(m * 2).cast("long")
    return _unscale(round_ratio(twice, F.lit(2 * 10 ** (scale - decimals))), decimals)


def range_rounded(value: Column | str, decimals: int, scale: int) -> Column:
    """max - min rounded half away to ``decimals`` places, exactly."""
    s = scaled(value, scale)
    return round_sum_ratio(F.max(s) - F.min(s), F.lit(1), scale, decimals)


def percent_of(part: Column, whole: Column, decimals: int = 1) -> Column:
    """part * 100 / whole rounded half away to ``decimals``; null for 0 whole."""
    num = part.cast("long") * F.lit(100 * 10 ** decimals)
    return _unscale(round_ratio(num, whole), decimals)


def flag_percent(flag: Column, decimals: int = 1) -> Column:
    """Share of rows where the boolean/0-1 flag is set, in percent."""
    set_rows = F.sum(F.when(flag.cast("boolean"), 1).otherwise(0))
    return percent_of(set_rows, F.count(F.lit(1)), decimals)


def round_half_away(value: Column | str, decimals: int) -> Column:
    """SQL ROUND on a double: ties away from zero."""
    return F.round(_col(value), decimals)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """pandas-style rounding: scale, round ties to even, unscale."""
    factor = float(10 ** decimals)
    return F.rint(_col(value) * factor) / factor
