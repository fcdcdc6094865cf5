"""Observational cohort studies on health claims, built on PySpark."""

from cohortline.config import Product, StudyConfig
from cohortline.plans.runner import StudyRun
from cohortline.plans.study import Study
from cohortline.session import open_session
from cohortline.sources.named_tables import NamedStore
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables

__all__ = [
    "NamedStore",
    "Product",
    "SourceTables",
    "Study",
    "StudyConfig",
    "StudyRun",
    "StudyStore",
    "open_session",
]
