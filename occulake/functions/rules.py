"""Business rules as data: keyword classifiers and threshold ladders.

Each rule table is a plain list so a deployment can swap it without touching
job code. ``first_match`` and ``ladder`` turn a table into one CASE
expression evaluated inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KeywordRules = Sequence[tuple[Sequence[str], object]]
Ladder = Sequence[tuple[float, object]]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(text, rules: KeywordRules, default=None) -> Column:
    """Value of the first rule with a keyword contained in ``text``.

    ``text`` should already be lower-cased; keywords are lower case. A null
    text matches no rule and gets the default.
    """
    text = _c(text)
    expr = None
    for keywords, value in rules:
        cond = None
        for kw in keywords:
            hit = text.contains(kw)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def ladder(value, steps: Ladder, default=None) -> Column:
    """Label of the first step whose threshold ``value`` reaches (>=).

    Steps are listed from the highest threshold down; null falls through to
    the default.
    """
    value = _c(value)
    expr = None
    for threshold, label in steps:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# --- entity rules (silver) -------------------------------------------------
# Location category by first keyword in the cleaned location name.
SILVER_CATEGORY = [
    (("jernbanen",), "transport_hub"),
    (("forum",), "city_center"),
    (("sentrum",), "city_center"),
    (("stasjon",), "transport_hub"),
    (("park",), "recreational"),
]
SILVER_CATEGORY_DEFAULT = "residential"
# Pricing tier: premium for these keywords.
SILVER_TIER = [(("jernbanen", "forum", "sentrum"), "premium")]
SILVER_TIER_DEFAULT = "standard"
# Estimated capacity in spaces by keyword.
SILVER_CAPACITY = [
    (("jernbanen",), 400),
    (("forum",), 350),
    (("sentrum",), 350),
    (("park",), 200),
]
SILVER_CAPACITY_DEFAULT = 250

# --- fact rules (silver) ---------------------------------------------------
# Peak hours of the silver facts: 7-9 and 16-19.
FACT_PEAK_HOURS = (7, 8, 9, 16, 17, 18, 19)
# Time period by hour of day.
FACT_PERIODS = [
    ((6, 7, 8, 9), "morning_rush"),
    ((16, 17, 18, 19), "evening_rush"),
    ((10, 11, 12, 13, 14, 15), "business_hours"),
]
FACT_PERIOD_DEFAULT = "off_hours"
# Utilisation category ladder (percent).
UTILIZATION_CATEGORY = [
    (100, "at_capacity"),
    (90, "near_capacity"),
    (75, "high_utilization"),
    (50, "moderate_utilization"),
    (25, "low_utilization"),
]
UTILIZATION_CATEGORY_DEFAULT = "very_low_utilization"

# --- report rules (gold) ---------------------------------------------------
# Daily utilisation status ladder on the daily mean (percent).
REPORT_STATUS = [
    (90, "Critical - At Capacity"),
    (75, "High - Near Capacity"),
    (50, "Moderate - Good Utilization"),
    (25, "Low - Underutilized"),
]
REPORT_STATUS_DEFAULT = "Very Low - Significant Opportunity"
# Readings a location should deliver per day (one per quarter hour).
READINGS_PER_DAY = 96

# --- dashboard rules (gold) ------------------------------------------------
CAPACITY_STATUS = [(95, "full"), (85, "almost_full"), (70, "busy"), (40, "moderate")]
CAPACITY_STATUS_DEFAULT = "available"
SYSTEM_STATUS = [(90, "system_overloaded"), (75, "system_busy"), (50, "system_moderate")]
SYSTEM_STATUS_DEFAULT = "system_available"

# --- staged delta rules ----------------------------------------------------
# Estimated capacity of staged delta rows by keyword.
DELTA_CAPACITY = [
    (("jernbanen",), 400),
    (("forum",), 350),
    (("sentrum",), 350),
    (("brogaten",), 300),
    (("våland",), 250),
    (("havneringen",), 200),
]
DELTA_CAPACITY_DEFAULT = 200
DELTA_LOCATION_TYPE = [
    (("jernbanen",), "Transport Hub"),
    (("forum", "sentrum"), "City Center"),
    (("havneringen",), "Waterfront"),
]
DELTA_LOCATION_TYPE_DEFAULT = "Residential"
# Peak hours of staging: 7-9 and 16-18.
STAGE_PEAK_HOURS = (7, 8, 9, 16, 17, 18)

# --- legacy rules ----------------------------------------------------------
LEGACY_CAPACITY = [
    (("jernbanen",), 400),
    (("forum",), 350),
    (("sentrum",), 350),
]
LEGACY_CAPACITY_DEFAULT = 250
LEGACY_LOCATION_TYPE = [(("jernbanen",), "transport_hub"), (("forum",), "city_center")]
LEGACY_LOCATION_TYPE_DEFAULT = "residential"
LEGACY_OCCUPANCY_STATUS = [(90, "Critical"), (75, "High"), (50, "Medium"), (25, "Low")]
LEGACY_OCCUPANCY_STATUS_DEFAULT = "Very Low"
LEGACY_PERIODS = [
    ((6, 7, 8, 9), "Morning Rush"),
    ((16, 17, 18, 19), "Evening Rush"),
    ((10, 11, 12, 13, 14, 15), "Business Hours"),
]
LEGACY_PERIOD_DEFAULT = "Off Hours"
LEGACY_CAPACITY_SIZE = [(150, "Large"), (75, "Medium")]
LEGACY_CAPACITY_SIZE_DEFAULT = "Small"
LEGACY_RECOMMENDATION = [
    (80, "High Demand - Consider Expansion"),
    (60, "Moderate Demand - Monitor Trends"),
    (40, "Low Demand - Marketing Opportunity"),
]
LEGACY_RECOMMENDATION_DEFAULT = "Very Low Demand - Strategic Review Needed"

# --- quality rules ---------------------------------------------------------
QUALITY_RATING = [(95, "Excellent"), (85, "Good"), (75, "Fair")]
QUALITY_RATING_DEFAULT = "Poor"
TABLE_GRADE = [(0.9, "excellent"), (0.8, "good"), (0.7, "fair")]
TABLE_GRADE_DEFAULT = "poor"


def hour_label(hour, groups, default) -> Column:
    """Label from (hours, label) groups by hour of day."""
    hour = _c(hour)
    expr = None
    for hours, label in groups:
        cond = hour.isin(list(hours))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
