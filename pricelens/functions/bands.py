"""Discount bands and listing-continuity cohorts.

The catalog uses three banding rules and they disagree at the edges, so each
is kept as its own function:

* ``band_inclusive`` (per snapshot row): ``<40%`` below 40, ``40-60%`` for
  40..60 inclusive, ``60-75%`` above 60 up to 75, ``75%+`` above 75; a null
  value gets a null band.
* ``band_left_closed`` (a product's mean): ``<40%`` below 40, ``40-60%`` below
  60, ``60-75%`` below 75, and ``75%+`` for everything else, null included.
* ``band_right_closed`` (a product's mean, pandas ``cut`` style): (0,40],
  (40,60], (60,75], (75,100]; outside those or null gives no band.

The dashboard writes the two middle labels with an en dash (U+2013).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HYPHEN = "-"
EN_DASH = "–"


def band_labels(dash: str = HYPHEN) -> list[str]:
    return ["<40%", f"40{dash}60%", f"60{dash}75%", "75%+"]


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def band_inclusive(pct: Column | str, dash: str = HYPHEN) -> Column:
    p = _c(pct)
    low, mid, high, top = band_labels(dash)
    return (F.when(p < 40, low)
            .when(p.between(40, 60), mid)
            .when(p.between(60, 75), high)
            .when(p > 75, top))


def band_left_closed(pct: Column | str, dash: str = HYPHEN) -> Column:
    p = _c(pct)
    low, mid, high, top = band_labels(dash)
    return (F.when(p < 40, low)
            .when(p < 60, mid)
            .when(p < 75, high)
            .otherwise(top))


def band_right_closed(pct: Column | str, dash: str = HYPHEN) -> Column:
    p = _c(pct)
    low, mid, high, top = band_labels(dash)
    return (F.when((p > 0) & (p <= 40), low)
            .when((p > 40) & (p <= 60), mid)
            .when((p > 60) & (p <= 75), high)
            .when((p > 75) & (p <= 100), top))


def band_half_open(pct: Column | str, dash: str = HYPHEN) -> Column:
    """[..40), [40,60), [60,75), [75,..); a null value gets no band."""
    p = _c(pct)
    low, mid, high, top = band_labels(dash)
    return (F.when(p < 40, low)
            .when(p < 60, mid)
            .when(p < 75, high)
            .when(p >= 75, top))


# Continuity cohorts by distinct days listed: (label, first day, last day).
COHORTS = [
    ("Transient (1-4d)", 1, 4),
    ("Short (5-9d)", 5, 9),
    ("Medium (10-14d)", 10, 14),
    ("Stable (15-20d)", 15, 20),
]


def cohort_label(days: Column | str, cohorts=COHORTS) -> Column:
    """Label of a day count; counts outside every cohort give null."""
    d = _c(days)
    out = None
    for label, lo, hi in cohorts:
        out = (F.when(d.between(lo, hi), label) if out is None
               else out.when(d.between(lo, hi), label))
    return out
