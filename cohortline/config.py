"""Study configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Product:
    """A vaccine product and its code in each source; the code fields are named after the source columns."""

    name: str
    cvx_code: int
    proc_code: str
    ndc: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"a product's name becomes a model term, so it must be a single word: {self.name!r}"
            )


# The HPV vaccines with their registry (CVX), procedure (CPT) and pharmacy (NDC) codes.
HPV_PRODUCTS = (
    Product("HPV4", 62, "90649", "00006-4045-41"),
    Product("HPV9", 165, "90651", "00006-4121-02"),
    Product("HPV2", 118, "90650", "58160-0830-11"),
)

# The US census regions.
REGIONS = ("Northeast", "Midwest", "South", "West")


@dataclass(frozen=True)
class StudyConfig:
    """Study window, eligibility rules and code sets.

    The defaults describe a study of HPV vaccination against high-grade cervical lesions.

    Attributes:
        study_start: First day on which a member may enter the cohort.
        study_end: Last day of cohort entry and of follow-up.
        baseline_days: Days of continuous enrollment required before the index date.
        gap_days: Maximum days from one coverage end to the next start that still count as continuous enrollment.
        min_age: Minimum age at the index date.
        onset_lag_days: Days from a first dose during follow-up to the onset of protection.
        outcome_codes: ICD-10-CM diagnosis codes that define the outcome.
        screening_codes: CPT procedure codes that define screening.
        products: The vaccine products under study.
    """

    study_start: date = date(2006, 1, 1)
    study_end: date = date(2023, 12, 31)
    baseline_days: int = 365
    gap_days: int = 45
    min_age: int = 18
    onset_lag_days: int = 14
    outcome_codes: tuple[str, ...] = ("N87.1", "D06.9", "C53.9")
    screening_codes: tuple[str, ...] = ("88175", "87624")
    products: tuple[Product, ...] = HPV_PRODUCTS

    def __post_init__(self) -> None:
        if self.study_end < self.study_start:
            raise ValueError("study_end is before study_start")
        for name in ("baseline_days", "gap_days", "min_age", "onset_lag_days"):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value!r}"
                )
        for name in ("outcome_codes", "screening_codes", "products"):
            value = getattr(self, name)
            if isinstance(value, str) or not value:
                raise ValueError(f"{name} must list at least one entry")
            object.__setattr__(self, name, tuple(value))

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict; the inverse of `from_dict`."""
        return {
            **asdict(self),
            "study_start": self.study_start.isoformat(),
            "study_end": self.study_end.isoformat(),
        }

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> StudyConfig:
        """Build a config from parsed JSON, using defaults for missing settings."""
        unknown_keys = sorted(set(settings) - {field.name for field in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        values = dict(settings)
        for name in values.keys() & {"study_start", "study_end"}:
            values[name] = date.fromisoformat(values[name])
        if "products" in values:
            values["products"] = [Product(**product) for product in values["products"]]
        return cls(**values)


DEFAULT_CONFIG = StudyConfig()
