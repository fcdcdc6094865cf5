"""Generate small random tables in which nearly every row is a boundary case for some rule.

All members, claims and deliberately corrupted lines here are synthetic test data.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

from tests.support import day

MARKET_AVAILABILITY = [
    {
        "cvx_code": 62,
        "product_name": "Four",
        "available_from": day("2006-09-04"),
        "available_to": day("2017-02-28"),
    },
    {"cvx_code": 165, "product_name": "Nine", "available_from": day("2015-03-02")},
    {
        "cvx_code": 118,
        "product_name": "Two",
        "available_from": day("2010-01-11"),
        "available_to": day("2016-10-31"),
    },
]

# Candidate index dates: the boundaries of the study window and of each product's market availability.
_ANCHOR_DATES = ["2005-12-31", "2006-01-01", "2023-12-31", "2024-01-01"] + 4 * [
    "2006-09-04",
    "2010-01-11",
    "2015-03-02",
    "2016-10-31",
    "2017-02-28",
]
_SPAN_DAYS = [
    -1,
    0,
    179,
    180,
    364,
    365,
    366,
    380,
    545,
    730,
    1461,
    2191,
    2192,
    2600,
    2600,
    2600,
]
_GAP_DAYS = [-400, -1, 0, 1, 2, 30, 31, 45, 46, 90, 91]
_OFFSETS = [
    -366,
    -365,
    -28,
    -14,
    -7,
    -1,
    0,
    0,
    1,
    1,
    7,
    8,
    14,
    15,
    16,
    29,
    166,
    180,
    181,
    365,
    366,
    1096,
    1826,
    1827,
]
_NON_NEGATIVE_OFFSETS = [offset for offset in _OFFSETS if offset >= 0]
_FEEDS = ["IIS_ALDER"] * 6 + [
    "IIS_BRIAR",
    "iis_alder",
    " padded ",
    "",
    None,
    'a,"b"\\',
    "FJÖRD\nsecond line",
]


def make_edge_case_tables(seed: int, n_members: int = 500) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = defaultdict(list)
    for member_idx in range(n_members):
        _add_member(rng, tables, member_idx)
    for name in (
        "enrollment",
        "medical_claims",
        "pharmacy_claims",
        "vaccine_registry",
        "mortality",
    ):
        _add_duplicates(rng, tables[name])
    tables["provider"] = [
        {
            "provider_id": f"P{n}",
            "specialty": specialty,
            "region": rng.choice(["West", None]),
        }
        for n, specialty in enumerate(
            ["Oncology", "Oncology", "oncology", "", None, None]
        )
    ]
    tables["product_availability"] = MARKET_AVAILABILITY
    tables["registry_corrections"] = _make_corrections(rng, tables["vaccine_registry"])
    tables["claim_extract_lines"] = _make_extract_lines(rng, tables["medical_claims"])
    return tables


def _add_member(
    rng: random.Random, tables: dict[str, list[dict]], member_idx: int
) -> None:
    """Add one member's rows. Member 0 is a catch-all account (a hot key); every 20th has no demographics row."""
    pick = rng.choice
    anchor = rng.choice(_ANCHOR_DATES)
    activity = 150 if member_idx == 0 else 1

    def add_row(table: str, key_column: str | None = None, **values) -> None:
        primary_key = (
            {key_column: f"{table[0]}{len(tables[table])}"} if key_column else {}
        )
        tables[table].append({**primary_key, "member_id": f"M{member_idx}", **values})

    def event_date(offsets: list[int] = _OFFSETS) -> date | None:
        return day(anchor, pick(offsets)) if rng.random() > 0.05 else None

    def received_date() -> date:
        return day(anchor, pick([-400, 0, 90, 91, 400, 400, 8000]))

    if member_idx % 20 != 7:
        add_row(
            "member_demographics",
            birth_year=pick(
                [None, 9999, 1899]
                + 3 * [day(anchor).year - age for age in (17, 18, 26, 27, 35, 45, 46)]
            ),
            sex=pick(["F"] * 16 + ["M", "f", "", None]),
            region=pick(
                ["Northeast", "Midwest", "South", "West"] * 4 + ["south", None]
            ),
        )
    start = day(anchor, -365)
    for _ in range(pick([0, 1, 1, 1, 2, 2, 3, 5])):
        end = start + timedelta(pick(_SPAN_DAYS))
        plan = pick(
            ["Commercial", "Commercial", "Medicaid", "Medicare Advantage", "", None]
        )
        add_row(
            "enrollment",
            "enroll_id",
            enroll_start=start,
            enroll_end=pick([end] * 20 + [None]),
            plan_type=plan,
        )
        start = pick([end + timedelta(pick(_GAP_DAYS))] * 5 + [start])
    for _ in range(activity * rng.randint(1, 8)):
        is_outcome = activity == 1 and rng.random() < 0.15
        add_row(
            "medical_claims",
            "claim_id",
            claim_date=event_date(_NON_NEGATIVE_OFFSETS if is_outcome else _OFFSETS),
            dx_code=pick(
                ["N87.1", "D06.9", "C53.9"]
                if is_outcome
                else ["R68.7", "n87.1", "I10", "I10", "", None]
            ),
            proc_code=pick(
                ["90649", "90651", "90650", "90651-SL", "", None]
                + 3 * ["88175", "87624", "00123"]
            ),
            place_of_service=pick(["02", "", None]),
            provider_id=pick([f"P{n}" for n in range(8)] + ["", None]),
            received_date=received_date(),
        )
    for _ in range(activity * rng.randint(1, 4)):
        ndc = pick(
            ["00006-4045-41", "00006-4121-02", "58160-0830-11"]
            + 4 * ["A", "A", "B", "", None]
        )
        drug = {"ndc": ndc, "days_supply": pick([None, -1, 0, 30, 30])}
        add_row(
            "pharmacy_claims",
            "pharmacy_claim_id",
            fill_date=event_date(),
            **drug,
            received_date=received_date(),
        )
    for _ in range(pick([0, 0, 0, 1, 2, 5]) if activity == 1 else activity):
        add_row(
            "vaccine_registry",
            "registry_id",
            dose_date=event_date(),
            **_random_dose(rng),
            received_date=received_date(),
        )
    for _ in range(pick([0] * 12 + [1, 2])):
        add_row(
            "mortality",
            death_date=event_date(),
            source=pick(["NDI", "SSA_DMF", "ndi", None]),
        )


def _random_dose(rng: random.Random) -> dict:
    return {
        "cvx_code": rng.choice([62, 62, 165, 165, 118, 118, 999, None]),
        "dose_number": rng.choice([1, 1, 2, 3, 0, None]),
        "source": rng.choice(_FEEDS),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> None:
    """Add exact duplicates, late resubmissions, key collisions, one heavily duplicated row and one hot key."""
    key, originals = next(iter(rows[0])), list(rows)
    for row in rng.sample(originals, len(originals) // 10):
        rows.append(
            rng.choice(
                [
                    row,
                    {**row, "received_date": day("2024-12-31")},
                    {**row, key: rng.choice(rows)[key]},
                ]
            )
        )
    rows += 30 * [originals[-1]]
    rows += 2 * [{**row, key: originals[-2][key]} for row in rng.sample(originals, 20)]
    rng.shuffle(rows)


def _make_corrections(rng: random.Random, registry: list[dict]) -> list[dict]:
    record_ids = [row["registry_id"] for row in rng.sample(registry, 60)] + [
        "new1",
        "new2",
        "new3",
    ]
    changes = [
        {
            **rng.choice(registry),
            **_random_dose(rng),
            "correction_id": correction_id,
            "registry_id": rng.choice(record_ids),
            "change_type": rng.choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
            ),
            "issued_at": datetime(2025, 1, rng.randint(1, 2), tzinfo=UTC),
            "note": rng.choice([None, "確認済み"]),
        }
        for correction_id in range(150)
    ]
    changes += rng.sample(changes, 15)
    rng.shuffle(changes)
    return changes


def _make_extract_lines(rng: random.Random, claims: list[dict]) -> list[dict]:
    claim_ids = [row["claim_id"] for row in rng.sample(claims, 150)] + [
        f"new{n}" for n in range(50)
    ]

    def make_csv_line() -> str | None:
        claim = {**rng.choice(claims), "claim_id": rng.choice(claim_ids)}
        values = [value for name, value in claim.items() if name != "received_date"]
        fields = [
            "" if value is None else rng.choice([f'"{value}"', str(value)])
            for value in values
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(7)] = rng.choice(
                ["", '""', '"a,""b"""', '"open', "x,y", "2021-02-30", "claim_id"]
            )
        return rng.choice([",".join(fields)] * 20 + ["", None])

    return [{"line_id": line_id, "raw_line": make_csv_line()} for line_id in range(300)]
