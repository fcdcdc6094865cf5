"""Percentages, person-years and rates. Division by zero returns null."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
Z_95 = NormalDist().inv_cdf(0.975)


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`."""
    return F.expr(f"try_divide(100D * `{numerator}`, `{denominator}`)")


def percent_one_decimal(numerator: str, denominator: str) -> Column:
    """Return one count as a percentage of another, rounded half away from zero to one decimal place.

    Rounding uses integer arithmetic because floating point cannot represent every tie exactly.
    """
    rounding_offset = f"if(`{numerator}` < 0, -`{denominator}`, `{denominator}`)"
    return F.expr(
        f"((2000 * `{numerator}` + {rounding_offset}) DIV nullif(2 * `{denominator}`, 0)) / 10D"
    )


def days_to_years(days: str) -> Column:
    """Convert days to years."""
    return F.col(days) / DAYS_PER_YEAR


def rate_per_1000py(events: str, days: str) -> Column:
    """Return the event rate per 1,000 person-years."""
    return F.try_divide(F.col(events) * 1000.0, days_to_years(days))


def rate_ratio(
    events: str, days: str, reference_events: str, reference_days: str
) -> Column:
    """Return the ratio of an event rate to a reference rate, both in events per person-day."""
    return F.try_divide(
        F.try_divide(events, days), F.try_divide(reference_events, reference_days)
    )
