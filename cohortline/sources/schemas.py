"""Schemas for the source tables, follow-up deliveries and result files."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()

# Ingestion metadata added at load time; not part of the row's content.
ARRIVAL_COLUMN = "received_date"


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SOURCE_SCHEMAS = {
    "member_demographics": _build_schema(
        member_id=TEXT, birth_year=INT, sex=TEXT, region=TEXT
    ),
    "enrollment": _build_schema(
        enroll_id=TEXT,
        member_id=TEXT,
        enroll_start=DATE,
        enroll_end=DATE,
        plan_type=TEXT,
    ),
    "provider": _build_schema(provider_id=TEXT, specialty=TEXT, region=TEXT),
    "medical_claims": _build_schema(
        claim_id=TEXT,
        member_id=TEXT,
        claim_date=DATE,
        dx_code=TEXT,
        proc_code=TEXT,
        place_of_service=TEXT,
        provider_id=TEXT,
        received_date=DATE,
    ),
    "pharmacy_claims": _build_schema(
        pharmacy_claim_id=TEXT,
        member_id=TEXT,
        fill_date=DATE,
        ndc=TEXT,
        days_supply=INT,
        received_date=DATE,
    ),
    "vaccine_registry": _build_schema(
        registry_id=TEXT,
        member_id=TEXT,
        dose_date=DATE,
        cvx_code=LONG,
        dose_number=INT,
        source=TEXT,
        received_date=DATE,
    ),
    "mortality": _build_schema(member_id=TEXT, death_date=DATE, source=TEXT),
    "product_availability": _build_schema(
        cvx_code=LONG, product_name=TEXT, available_from=DATE, available_to=DATE
    ),
}

DELIVERY_SCHEMAS = {
    "registry_corrections": _build_schema(
        correction_id=LONG,
        registry_id=TEXT,
        change_type=TEXT,
        member_id=TEXT,
        dose_date=DATE,
        cvx_code=LONG,
        dose_number=INT,
        source=TEXT,
        issued_at=TimestampType(),
        note=TEXT,
    ),
    "claim_extract_lines": _build_schema(line_id=LONG, file_name=TEXT, raw_line=TEXT),
}

INPUT_SCHEMAS = SOURCE_SCHEMAS | DELIVERY_SCHEMAS

# Service date column for each table.
SERVICE_DATES = {
    "medical_claims": "claim_date",
    "pharmacy_claims": "fill_date",
    "vaccine_registry": "dose_date",
}

RESULT_SCHEMAS = {
    "attrition_table": _build_schema(
        step=INT,
        criterion=TEXT,
        n_remaining=LONG,
        n_excluded=LONG,
        pct_of_source=DOUBLE,
    ),
    "exposure_summary": _build_schema(
        exposure_status=TEXT, exposure_timing=TEXT, n=LONG
    ),
    "outcome_summary": _build_schema(
        exposure_status=TEXT, n_members=LONG, n_events=LONG, person_years=DOUBLE
    ),
    "ve_estimates": _build_schema(
        model=TEXT,
        n_events=LONG,
        hr=DOUBLE,
        hr_lci=DOUBLE,
        hr_uci=DOUBLE,
        ve_pct=DOUBLE,
        ve_lci=DOUBLE,
        ve_uci=DOUBLE,
        p_value=DOUBLE,
    ),
    "incidence_rates": _build_schema(
        exposure_group=TEXT, events=LONG, person_years=DOUBLE, rate_per_1000py=DOUBLE
    ),
    "km_curve": _build_schema(
        exposure_status=TEXT,
        time_days=INT,
        time_years=DOUBLE,
        n_at_risk=LONG,
        n_events=LONG,
        n_censored=LONG,
        cum_inc_pct=DOUBLE,
    ),
    "qc_flagged_members": _build_schema(
        registry_id=TEXT,
        member_id=TEXT,
        dose_date=DATE,
        cvx_code=LONG,
        reg_product=TEXT,
        source=TEXT,
        reason=TEXT,
    ),
    "qc_summary": _build_schema(section=TEXT, item=TEXT, n=LONG, pct=DOUBLE),
    "doses_over_time": _build_schema(dose_year=INT, product=TEXT, n=LONG),
    "feed_release_gate": _build_schema(
        source=TEXT,
        n_records_before=LONG,
        n_flagged_before=LONG,
        n_records_after=LONG,
        n_flagged_after=LONG,
        n_impossible_after=LONG,
        decision=TEXT,
    ),
    "released_estimates": _build_schema(
        data_version=TEXT,
        estimate=TEXT,
        n_cohort=LONG,
        n_flagged=LONG,
        n_events=LONG,
        hr=DOUBLE,
        hr_lci=DOUBLE,
        hr_uci=DOUBLE,
        ve_pct=DOUBLE,
        decision=TEXT,
    ),
    "study_invariants": _build_schema(
        check_name=TEXT, n_checked=LONG, n_violations=LONG
    ),
    "dashboard_tables": _build_schema(panel=TEXT, label=TEXT, item=TEXT, shown=TEXT),
}


def get_key_column(table: str) -> str:
    """Return the primary key of an input table, which is the first column of its schema."""
    return INPUT_SCHEMAS[table].names[0]


def get_content_columns(table: str) -> list[str]:
    """Return the columns used to identify duplicate rows in an input table."""
    return [name for name in INPUT_SCHEMAS[table].names if name != ARRIVAL_COLUMN]


CLAIM_COLUMNS = get_content_columns("medical_claims")
REGISTRY_COLUMNS = get_content_columns("vaccine_registry")
