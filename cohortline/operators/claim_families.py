"""Union all claim families into one ordered table with sequential ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.numbering import number_rows

ID_PREFIX = "MC"
ID_DIGITS = 8


def union_and_number_claims(claims: DataFrame, fills: DataFrame) -> DataFrame:
    """Union medical and pharmacy lines and number them by member, date, family, id and code, nulls last.

    `line_no` starts at 1. `new_id` contains that number, zero-padded and never truncated.
    """
    columns = ("member_id", "service_date", "family", "source_id", "code")
    medical = claims.selectExpr(
        "member_id", "claim_date", "'medical'", "claim_id", "proc_code"
    )
    pharmacy = fills.selectExpr(
        "member_id", "fill_date", "'pharmacy'", "pharmacy_claim_id", "ndc"
    )
    lines = medical.union(pharmacy).toDF(*columns)
    numbered, _ = number_rows(
        lines, [F.asc_nulls_last(name) for name in columns], "line_no"
    )
    padded_line_no = (
        f"lpad(string(line_no), greatest({ID_DIGITS}, length(string(line_no))), '0')"
    )
    return numbered.selectExpr(
        "line_no", f"concat('{ID_PREFIX}', {padded_line_no}) AS new_id", *columns
    )
