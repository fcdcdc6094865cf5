"""Age bands used in study reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each band.
AGE_BANDS = {"lt_18": None, "18_26": 18, "27_45": 27, "46_plus": 46}
ADULT_AGE_BANDS = tuple(
    band for band, min_age in AGE_BANDS.items() if min_age is not None
)


def age_band(age: Column) -> Column:
    """Return the band name for `age`, or null if the age is null."""
    band = F.when(age.isNull(), None)
    for name, min_age in reversed(AGE_BANDS.items()):
        band = (
            band.otherwise(name) if min_age is None else band.when(age >= min_age, name)
        )
    return band
