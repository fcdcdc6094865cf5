"""Data quality constraints declared for the source tables. They are not enforced on the incoming feeds."""

from __future__ import annotations

from dataclasses import dataclass

from cohortline.config import REGIONS

PLAUSIBLE_BIRTH_YEARS = (1900, 2025)

# Row-level rule types, in the order in which violations are reported for quarantined rows.
RULE_KINDS = ("not_null", "foreign_key", "domain", "range", "date_order")


@dataclass(frozen=True)
class RowRule:
    """A SQL predicate that every row should satisfy. A false result is a violation; a null result is not."""

    kind: str
    column: str
    condition: str


def _not_null_rules(*columns: str) -> list[RowRule]:
    return [RowRule("not_null", column, f"{column} IS NOT NULL") for column in columns]


def _domain_rule(column: str, *allowed_values: str) -> RowRule:
    return RowRule(
        "domain", column, f"{column} IN ({', '.join(map(repr, allowed_values))})"
    )


def _range_rule(column: str, min_value: int, max_value: int | None = None) -> RowRule:
    bounds = (
        f">= {min_value}"
        if max_value is None
        else f"BETWEEN {min_value} AND {max_value}"
    )
    return RowRule("range", column, f"{column} {bounds}")


ROW_RULES = {
    "member_demographics": [
        *_not_null_rules("birth_year", "sex", "region"),
        _domain_rule("sex", "F", "M"),
        _domain_rule("region", *REGIONS),
        _range_rule("birth_year", *PLAUSIBLE_BIRTH_YEARS),
    ],
    "enrollment": [
        *_not_null_rules("member_id", "enroll_start", "enroll_end", "plan_type"),
        _domain_rule("plan_type", "Commercial", "Medicaid", "Medicare Advantage"),
        RowRule("date_order", "enroll_end", "enroll_end >= enroll_start"),
    ],
    "provider": _not_null_rules("specialty", "region"),
    "medical_claims": _not_null_rules("member_id", "claim_date"),
    "pharmacy_claims": [
        *_not_null_rules("member_id", "fill_date", "ndc", "days_supply"),
        _range_rule("days_supply", 0),
    ],
    "vaccine_registry": [
        *_not_null_rules("member_id", "dose_date", "cvx_code", "dose_number", "source"),
        _range_rule("dose_number", 1),
    ],
    "mortality": [
        *_not_null_rules("death_date", "source"),
        _domain_rule("source", "NDI", "SSA_DMF"),
    ],
    "product_availability": _not_null_rules("product_name", "available_from"),
}

# The master table referenced by each foreign key column.
MASTER_TABLES = {"member_id": "member_demographics", "provider_id": "provider"}

# The foreign key columns of each feed.
FOREIGN_KEYS = {
    "enrollment": ("member_id",),
    "medical_claims": ("member_id", "provider_id"),
    "pharmacy_claims": ("member_id",),
    "vaccine_registry": ("member_id",),
    "mortality": ("member_id",),
}
FEEDS = tuple(FOREIGN_KEYS)
