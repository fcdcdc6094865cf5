"""Predefined queries. Each takes a Spark session and an input directory, and returns a DataFrame.

Queries that write output also take `study_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Where a query can be expressed in plain SQL, `sql/NAME.sql` holds the equivalent,
and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortline.queries import (
    cohort,
    data_quality,
    deliveries,
    effectiveness,
    exposure,
    feasibility,
    incidence,
    registry,
    streams,
    study,
)

_MODULES = (
    study,
    feasibility,
    cohort,
    exposure,
    incidence,
    effectiveness,
    registry,
    data_quality,
    deliveries,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
