"""Parse a CSV extract of medical claims line by line, so that a malformed line cannot corrupt other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.sources.schemas import CLAIM_COLUMNS

QUARANTINED_STATUSES = ("malformed", "missing_id", "bad_date")
EARLIEST_CLAIM_DATE = "1900-01-01"

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes. Spark's CSV reader
# would silently repair lines that violate this rule instead of reporting them. Possessive quantifiers keep
# matching linear in time and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_RECORD_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(CLAIM_COLUMNS)}}}\z"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_claim_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `raw_line`, adding a `status` and the typed claim columns.

    The status is the first match among blank, malformed, header, missing_id and bad_date, otherwise ok.
    Claim columns are null unless the status is ok. Whitespace is not trimmed, and empty fields become null.
    """
    terminated_line = F.concat("raw_line", F.lit(","))
    fields = F.when(
        terminated_line.rlike(_RECORD_PATTERN),
        F.regexp_extract_all(terminated_line, F.lit(rf"\G({_FIELD_PATTERN}),")),
    )
    raw_date = F.col("claim_date")
    claim_date = F.when(
        raw_date.rlike(_ISO_DATE_PATTERN) & (raw_date >= EARLIEST_CLAIM_DATE),
        raw_date.try_cast("date"),
    )
    status = F.expr("""CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
                WHEN fields IS NULL THEN 'malformed'
                WHEN claim_id = 'claim_id' THEN 'header'
                WHEN claim_id IS NULL OR member_id IS NULL THEN 'missing_id'
                WHEN claim_date IS NULL THEN 'bad_date'
                ELSE 'ok' END""")
    # Exploding a single-element array stops a downstream status filter from re-evaluating the regex many times.
    return (
        lines_df.withColumn("fields", F.explode(F.array(fields)))
        .withColumns(
            {name: _unquote(F.get("fields", i)) for i, name in enumerate(CLAIM_COLUMNS)}
        )
        .withColumn("claim_date", claim_date)
        .withColumn("status", status)
        .selectExpr(
            *lines_df.columns,
            "status",
            *(f"if(status = 'ok', {c}, NULL) AS {c}" for c in CLAIM_COLUMNS),
        )
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed claims, with their line ID and source file name."""
    return parsed_df.filter("status = 'ok'").select(
        "line_id", "file_name", *CLAIM_COLUMNS
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and status, excluding blank lines and headers."""
    return parsed_df.filter(F.col("status").isin(*QUARANTINED_STATUSES)).drop(
        *CLAIM_COLUMNS
    )
