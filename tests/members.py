"""Builders for synthetic member records, with dates relative to a shared index date."""

from collections import defaultdict
from pathlib import Path

from tests.awkward import MARKET_AVAILABILITY
from tests.support import day, write_tables

INDEX_DATE = "2011-01-01"
HPV4, HPV9, HPV2 = "90649", "90651", "90650"
HPV4_NDC = "00006-4045-41"


def resolve_date(date_or_offset):
    """Convert an ISO date string or a day offset from the index date to a date. None is passed through."""
    return (
        day(INDEX_DATE, date_or_offset)
        if isinstance(date_or_offset, int)
        else date_or_offset and day(date_or_offset)
    )


def eligible_member(follow_up_days=1000, **demographics):
    """Return demographics and enrollment records for a member who enters the cohort on the index date."""
    member = {"birth_year": 1980, "sex": "F", "region": "West", **demographics}
    return ("member_demographics", member), span(-365, follow_up_days)


def span(start, end, plan_type=None):
    return "enrollment", {
        "enroll_start": resolve_date(start),
        "enroll_end": resolve_date(end),
        "plan_type": plan_type,
    }


def claim(claim_date, proc=None, dx=None, provider=None):
    return "medical_claims", {
        "claim_date": resolve_date(claim_date),
        "proc_code": proc,
        "dx_code": dx,
        "provider_id": provider,
    }


def outcome(claim_date):
    return claim(claim_date, dx="D06.9")


def fill(fill_date, ndc, supply=30):
    return "pharmacy_claims", {
        "fill_date": resolve_date(fill_date),
        "ndc": ndc,
        "days_supply": supply,
    }


def dose(dose_date, cvx=62, number=None, source=None):
    return "vaccine_registry", {
        "dose_date": resolve_date(dose_date),
        "cvx_code": cvx,
        "dose_number": number,
        "source": source,
    }


def death(death_date):
    return "mortality", {"death_date": resolve_date(death_date)}


def with_values(record, **values):
    return record[0], record[1] | values


def with_received_date(record, received_date):
    return with_values(record, received_date=resolve_date(received_date))


def write_members(output_dir: Path, providers=(), **members) -> str:
    """Write all input tables from each member's list of records."""
    tables = defaultdict(
        list, product_availability=MARKET_AVAILABILITY, provider=list(providers)
    )
    for member_id, records in members.items():
        for table, record in records:
            tables[table].append({**record, "member_id": member_id})
    return write_tables(output_dir, **tables)
