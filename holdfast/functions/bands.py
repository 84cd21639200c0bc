"""Labelled bands for bucketing tenure, recency and usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band label -> inclusive lower bound.
TENURE_BANDS = {
    "New (0-3mo)": 0,
    "Early (3-6mo)": 90,
    "Established (6-12mo)": 180,
    "Long-Term (12+mo)": 365,
}
RECENCY_BANDS = {"0-13": 0, "14-20": 14, "21-45": 21, "46+": 46}
FIRST_MONTH_CHECKIN_BANDS = {"1-3": 1, "4-7": 4, "8-11": 8, "12+": 12}
MONTHLY_CHECKIN_BANDS = {"idle": 0, "light": 1, "regular": 5, "heavy": 12}


def band_label(value: Column, bands: Mapping[str, int]) -> Column:
    """Return the label of the band containing ``value``. Nulls and values below every band get the first label."""
    lowest, *middle, highest = bands
    label = F.when(value >= bands[highest], highest)
    for name in reversed(middle):
        label = label.when(value >= bands[name], name)
    return label.otherwise(lowest)
