"""Single-pass profiling of the raw tables, using sketches and other bounded-size aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.measures import percent
from cohortline.functions.reshape import (
    aggregate_rows,
    explode_records,
    prepend_labels,
    create_small_dataframe,
    union_by_name,
)

# Log2 of the sketch size. The relative standard error is about 2 ** (-lg_k / 2).
_SMALL_SKETCH_LG_K = 12
_LARGE_SKETCH_LG_K = 14


def _sketch_input_sql(column: str) -> str:
    """Return SQL that hashes a column of any type for a sketch, so that empty strings are counted, not skipped."""
    return f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"


def estimate_members_by_diagnosis(claims: DataFrame) -> DataFrame:
    """Count claims and estimate distinct members per diagnosis, for each year and overall (period 'all').

    The overall estimate is the union of the yearly HyperLogLog sketches, so claims are scanned once.
    """
    return (
        claims.filter("dx_code IS NOT NULL AND claim_date IS NOT NULL")
        .groupBy("dx_code", F.expr("year(claim_date) AS claim_year"))
        .agg(
            F.expr("count(*) AS n_claims"),
            F.expr(
                f"hll_sketch_agg({_sketch_input_sql('member_id')}, {_SMALL_SKETCH_LG_K}) AS members"
            ),
        )
        .withColumn("period", F.expr("explode(array(string(claim_year), 'all'))"))
        .groupBy("dx_code", "period")
        .agg(
            F.expr("sum(n_claims) AS n_claims"),
            F.expr("hll_sketch_estimate(hll_union_agg(members)) AS approx_members"),
        )
    )


def estimate_source_overlap(
    services: DataFrame, tables: Mapping[str, str], years: Sequence[int]
) -> DataFrame:
    """Estimate distinct members per year for every pair of sources: in each, in their union and in their intersection.

    `tables` maps each source's display name to its `table_name` in `services`. Theta sketches can be
    intersected directly, which avoids the error of subtracting larger estimates (inclusion-exclusion).
    """
    sketches = (
        services.withColumn("service_year", F.year("service_date"))
        .filter(F.col("service_year").isin(*years))
        .groupBy("service_year", "table_name")
        .agg(
            F.expr(
                f"theta_sketch_agg({_sketch_input_sql('member_id')}, {_LARGE_SKETCH_LG_K}) AS members"
            )
        )
    )
    year_spine = create_small_dataframe(
        services.sparkSession, ({"service_year": y} for y in years), "service_year int"
    )
    pivot_aggs = [
        F.expr(
            f"theta_union_agg(if(table_name = '{table}', members, NULL), {_LARGE_SKETCH_LG_K}) AS {name}"
        )
        for name, table in tables.items()
    ]
    pair_estimates = explode_records(
        {
            "source_a": a,
            "source_b": b,
            "approx_a": F.theta_sketch_estimate(a),
            "approx_b": F.theta_sketch_estimate(b),
            "approx_either": F.theta_sketch_estimate(
                F.theta_union(a, b, _LARGE_SKETCH_LG_K)
            ),
            "approx_both": F.theta_sketch_estimate(F.theta_intersection(a, b)),
        }
        for a, b in combinations(sorted(tables), 2)
    )
    return (
        union_by_name([sketches, year_spine])
        .groupBy("service_year")
        .agg(*pivot_aggs)
        .select("service_year", pair_estimates)
    )


def summarise_reporting_lag(
    services: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the min, max and percentiles of days from `service_date` to `received_date`, per table and service year.

    Lags are whole days, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    group_columns = ["table_name", "service_year"]
    histogram = (
        services.filter("service_date IS NOT NULL")
        .groupBy(
            "table_name",
            F.expr("year(service_date) AS service_year"),
            F.expr("datediff(received_date, service_date) AS lag"),
        )
        .agg(F.expr("count(*) AS n"))
    )
    group_window = Window.partitionBy(*group_columns)
    return (
        histogram.withColumns(
            {
                "n_up_to": F.sum("n").over(group_window.orderBy("lag")),
                "n_all": F.sum("n").over(group_window),
            }
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("min(lag) AS min_lag"),
            F.expr("max(lag) AS max_lag"),
            *(
                F.expr(f"min(if(100 * n_up_to >= {p} * n_all, lag, NULL)) AS p{p}_lag")
                for p in percentiles
            ),
        )
    )


def compute_summary_counts(subsets: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count rows in full tables and their subsets, keyed by (table, measure); `pct` is the share of the full table."""
    row_counts = union_by_name(
        prepend_labels(
            df.selectExpr("count(*) AS n"), table_name=table, measure=measure
        )
        for (table, measure), df in subsets.items()
    )
    table_total = F.max("n").over(Window.partitionBy("table_name"))
    return row_counts.withColumn("whole", table_total).select(
        *row_counts.columns, percent("n", "whole").alias("pct")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, exact null count, maximum string length and approximate distinct count."""
    profile_exprs = (
        {
            "column_name": f"'{name}'",
            "n_rows": "count(*)",
            "n_null": f"count_if(`{name}` IS NULL)",
            "max_length": (
                f"max(length(`{name}`))" if data_type == "string" else "int(NULL)"
            ),
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({_sketch_input_sql(name)}, {_LARGE_SKETCH_LG_K}))",
        }
        for name, data_type in df.dtypes
    )
    return aggregate_rows(df, profile_exprs)
