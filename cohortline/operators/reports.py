"""Report formatting: the panels of the one-page summary and the Markdown quality report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.reshape import create_small_dataframe, union_by_name
from cohortline.operators.registry_quality import BREAKDOWNS

_REMEDIATION_SECTION = (
    "\n## What to do\n\n"
    "A flagged record names a product that was off the market that day, or one that none of the member's claims "
    "shows. Send qc_flagged_members.csv to the registry's vendor, and hold back results per product until the "
    "feeds concerned pass the release gate."
)


def _format_decimal_sql(column: str, decimal_places: int) -> str:
    return f"if({column} IS NULL, NULL, format_string('%.{decimal_places}f', {column}))"


def _build_panel(
    results: DataFrame, panel: str, label_expr: str, **item_exprs: str
) -> DataFrame:
    stack_args = ", ".join(
        f"'{item}', string({expr})" for item, expr in item_exprs.items()
    )
    return results.selectExpr(
        f"'{panel}' AS panel",
        f"string({label_expr}) AS label",
        f"stack({len(item_exprs)}, {stack_args}) AS (item, shown)",
    )


def _build_attrition_panel(attrition: DataFrame) -> DataFrame:
    return _build_panel(
        attrition,
        "attrition",
        "step",
        criterion="criterion",
        remaining="n_remaining",
        excluded="n_excluded",
        pct=_format_decimal_sql("pct_of_source", 1),
    )


def _build_outcome_panel(summary: DataFrame) -> DataFrame:
    return _build_panel(
        summary,
        "outcome",
        "exposure_status",
        members="n_members",
        events="n_events",
        person_years=_format_decimal_sql("person_years", 1),
    )


def _build_incidence_panel(rates: DataFrame) -> DataFrame:
    return _build_panel(
        rates,
        "incidence",
        "exposure_group",
        events="events",
        person_years=_format_decimal_sql("person_years", 0),
        rate=_format_decimal_sql("rate_per_1000py", 2),
    )


def _build_effectiveness_panel(estimates: DataFrame) -> DataFrame:
    return _build_panel(
        estimates,
        "effectiveness",
        "model",
        events="n_events",
        hr=_format_decimal_sql("hr", 2),
        hr_ci=f"{_format_decimal_sql('hr_lci', 2)} || ' to ' || {_format_decimal_sql('hr_uci', 2)}",
        ve=_format_decimal_sql("ve_pct", 1),
        ve_ci=f"{_format_decimal_sql('ve_lci', 0)} || ' to ' || {_format_decimal_sql('ve_uci', 0)} || '%'",
    )


def _build_quality_panel(flagged: DataFrame) -> DataFrame:
    counts = flagged.selectExpr(
        "count(*) AS n_records", "count(DISTINCT member_id) AS n_members"
    )
    feeds = (
        flagged.filter("source <> ''")
        .select("source")
        .distinct()
        .selectExpr("collect_list(source) AS feeds")
    )
    return _build_panel(
        counts,
        "qc",
        "'flagged'",
        records="format_number(n_records, 0)",
        members="format_number(n_members, 0)",
    ).union(
        _build_panel(
            feeds, "qc", "'flagged'", feeds="array_join(sort_array(feeds), ', ')"
        )
    )


# Maps each result file to the function that unpivots it into rows of `panel`, `label`, `item` and `shown`.
PANEL_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "attrition_table": _build_attrition_panel,
    "outcome_summary": _build_outcome_panel,
    "incidence_rates": _build_incidence_panel,
    "ve_estimates": _build_effectiveness_panel,
    "qc_flagged_members": _build_quality_panel,
}


def render_quality_report(summary: DataFrame) -> DataFrame:
    """Render the output of `summarise_flags` as ordered Markdown lines, with the largest counts first in each section.

    The breakdowns are not collected to the driver, since `source` is free text with unbounded cardinality.
    Values are escaped so that they cannot break out of their table cell.
    """
    overview_rows = summary.filter(~F.col("section").isin(*BREAKDOWNS)).collect()
    status = next(row for row in overview_rows if row.section == "status")
    totals = {row.item: row for row in overview_rows}
    header_lines = ["# Registry quality report", "", f"Status: **{status.item}**", ""]
    header_lines += [
        "|  | in the registry | flagged | share |",
        "| --- | --- | --- | --- |",
    ]
    for unit in ("records", "members"):
        total = totals[f"{unit}_total"]
        flagged = totals[f"{unit}_flagged"]
        header_lines.append(
            f"| {unit} | {total.n:,} | {flagged.n:,} | {flagged.pct or 0:.2f}% |"
        )
    dimensions = (section.removeprefix("by_") for section in BREAKDOWNS)
    headings = (
        f"\n## Flags per {dimension}\n\n| {dimension} | records |\n| --- | --- |"
        for dimension in dimensions
    )
    text_blocks = [
        "\n".join(header_lines),
        *headings,
        *([_REMEDIATION_SECTION] if status.n else []),
    ]

    escaped_item = F.regexp_replace(
        F.regexp_replace("item", r"[\r\n]+", " "), r"([\\|<\[])", r"\\$1"
    )
    breakdown_lines = summary.filter(F.col("section").isin(*BREAKDOWNS)).select(
        F.array_position(F.lit(list(BREAKDOWNS)), F.col("section")).alias("part"),
        "n",
        "item",
        F.format_string("| %s | %s |", escaped_item, F.format_number("n", 0)).alias(
            "value"
        ),
    )
    text_rows = (
        {"part": index, "value": text} for index, text in enumerate(text_blocks)
    )
    lines = union_by_name(
        [
            create_small_dataframe(
                summary.sparkSession, text_rows, "part long, value string"
            ),
            breakdown_lines,
        ]
    )
    return lines.orderBy("part", F.desc_nulls_first("n"), "item").select("value")
