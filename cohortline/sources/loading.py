"""Load the delivered source tables into the study store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cohortline.errors import StudyError
from cohortline.functions.reshape import create_small_dataframe
from cohortline.operators.digests import compare_tables
from cohortline.operators.skew import hot_keys, is_hot_key
from cohortline.session import run_concurrently, estimate_num_partitions
from cohortline.sources import files
from cohortline.sources.csv_files import read_csv, write_csv
from cohortline.sources.key_bounds import get_key_upper_bound
from cohortline.sources.schemas import SOURCE_SCHEMAS, get_key_column
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables

PREVIEW_ROWS = 50


def load_sources(
    delivery: SourceTables, store: StudyStore, resume: bool = False
) -> SourceTables:
    """Copy the eight source tables unchanged, write a CSV preview of each one's smallest keys, and return the copy.

    Every file's schema is validated first. The tables are then written to a staging directory that becomes active
    only after all writes succeed, so a failed load leaves the previous one intact. With `resume`, an existing
    copy is reused if the source fingerprints are unchanged.
    """
    spark = store.spark
    if f"{files.qualify_path(spark, delivery.folder)}/".startswith(
        f"{files.qualify_path(spark, store.path('sources'))}/"
    ):
        raise StudyError("the input folder is the study's own copy of the sources")
    fingerprints = {table: delivery.fingerprint(table) for table in SOURCE_SCHEMAS}
    reuse_copy = (
        resume and store.has_sources() and store.sources.origins == fingerprints
    )
    if not reuse_copy:
        delivery.require_declared_schemas()
        with store.replacing_sources(fingerprints) as staging:
            copy_jobs = (
                partial(delivery[table].write.parquet, staging.path(table), "overwrite")
                for table in fingerprints
            )
            run_concurrently(spark, *copy_jobs)
    copy = store.sources
    tables_to_preview = [
        table
        for table in fingerprints
        if not (reuse_copy and files.is_committed(spark, _preview_path(store, table)))
    ]
    run_concurrently(
        spark,
        *(
            partial(_write_preview, delivery, copy, store, table)
            for table in tables_to_preview
        ),
    )
    return copy


def _write_preview(
    delivery: SourceTables, copy: SourceTables, store: StudyStore, table: str
) -> None:
    """Write a table's preview, using the source files' Parquet footer statistics to prune rows before sorting."""
    df, key = copy[table], get_key_column(table)
    if table not in delivery.replacements and (
        upper_bound := get_key_upper_bound(delivery[table], key, PREVIEW_ROWS)
    ):
        df = df.filter(df[key].isNull() | (df[key] <= upper_bound))
    write_csv(df.orderBy(key).limit(PREVIEW_ROWS), _preview_path(store, table))


def _preview_path(store: StudyStore, table: str) -> str:
    return store.path("previews", f"{table}.csv")


def read_preview(store: StudyStore, table: str) -> DataFrame:
    """Read the stored preview of a source table."""
    return read_csv(store.spark, _preview_path(store, table), SOURCE_SCHEMAS[table])


def describe_load(store: StudyStore) -> DataFrame:
    """Count the rows, distinct keys, null cells and preview rows of each stored source table."""
    copy = store.sources

    def profile_table(table: str) -> dict[str, int | str]:
        null_count_sql = " + ".join(
            f"int({name} IS NULL)" for name in SOURCE_SCHEMAS[table].names
        )
        totals = (
            copy[table]
            .selectExpr(
                "count(*) AS n_rows",
                f"coalesce(sum({null_count_sql}), 0) AS n_null_cells",
            )
            .first()
        )
        return {
            "table_name": table,
            "n_keys": _count_distinct_keys(
                copy[table], get_key_column(table), totals.n_rows
            ),
            "n_preview_rows": read_preview(store, table).count(),
            **totals.asDict(),
        }

    rows = run_concurrently(
        store.spark, *(partial(profile_table, table) for table in SOURCE_SCHEMAS)
    )
    counts_ddl = "n_rows long, n_keys long, n_null_cells long, n_preview_rows long"
    return create_small_dataframe(store.spark, rows, f"table_name string, {counts_ddl}")


def _count_distinct_keys(df: DataFrame, key: str, n_rows: int) -> int:
    """Return the exact number of distinct non-null values of `key`.

    Most keys are unique, so map-side aggregation would fill task memory without shrinking the shuffle. These keys
    are repartitioned first. Only hot keys are aggregated before their shuffle.
    """
    keys_df = df.select(key).dropna()
    hot_values = hot_keys(keys_df, key)
    non_hot_df = keys_df.filter(~is_hot_key(key, hot_values)).repartition(
        estimate_num_partitions(df.sparkSession, n_rows), key
    )
    return non_hot_df.distinct().count() + (
        keys_df.filter(is_hot_key(key, hot_values)).distinct().count()
        if hot_values
        else 0
    )


def audit_load(delivery: SourceTables, store: StudyStore) -> DataFrame:
    """Compare each stored table with `delivery`, reporting row counts, digests, and rows removed or added."""
    copy = store.sources
    comparisons = run_concurrently(
        store.spark,
        *(partial(compare_tables, copy[t], delivery[t]) for t in SOURCE_SCHEMAS),
    )
    rows = (
        {"table_name": table, **metrics}
        for table, metrics in zip(SOURCE_SCHEMAS, comparisons)
    )
    counts_ddl = "n_before long, n_after long, n_lost long, n_gained long"
    return create_small_dataframe(
        store.spark,
        rows,
        f"table_name string, {counts_ddl}, digest_before string, digest_after string",
    )
