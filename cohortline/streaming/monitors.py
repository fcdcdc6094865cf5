"""Streaming data quality checks and counts, with running aggregates held in Spark's state store.

No watermark is set because late rows must still be counted. The state is one small row per key,
and rows are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.config import Product
from cohortline.functions.codes import is_vaccine, product_of
from cohortline.functions.reshape import union_by_name
from cohortline.operators import exposure
from cohortline.operators.reconciliation import find_implausible_doses
from cohortline.sources import files
from cohortline.streaming.feeds import Feeds
from cohortline.streaming.job import StreamingJob
from cohortline.streaming.sinks import KeyedTable


def build_upsert_job(
    aggregate_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamingJob:
    """Build a job that upserts the changed rows of a streaming aggregate into a keyed table."""
    spark = aggregate_df.sparkSession
    table = KeyedTable(
        spark,
        files.join(folder, "table"),
        aggregate_df.schema.toNullable().toDDL(),
        keys,
    )
    return StreamingJob(
        spark,
        folder,
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.read,
    )


def plausibility_alerts(
    feeds: Feeds, availability: DataFrame, folder: str
) -> StreamingJob:
    """Build a job that appends an alert for each incoming registry row that fails the product availability check."""
    alerts_df = find_implausible_doses(feeds["vaccine_registry"], availability)
    path = files.join(folder, "table")
    writer = alerts_df.writeStream.format("parquet").option("path", path)
    return StreamingJob(
        feeds.spark,
        folder,
        writer,
        lambda: feeds.spark.read.schema(alerts_df.schema).parquet(path),
    )


def reconciliation_status(
    feeds: Feeds, products: Sequence[Product], folder: str
) -> StreamingJob:
    """Build a job that tracks whether each member and product in the registry has a matching claim.

    Aggregating the union of both streams needs far less state than a stream-stream join.
    """
    doses_df = union_by_name(
        [
            exposure.extract_registry_doses(feeds["vaccine_registry"], products),
            exposure.extract_claim_doses(feeds["medical_claims"], products),
        ]
    )
    status_df = (
        doses_df.filter("product IS NOT NULL")
        .groupBy("member_id", "product")
        .agg(
            F.expr("count_if(src = 'registry') AS n_records"),
            F.expr("count_if(src = 'claims') AS n_claims"),
        )
        .filter("n_records > 0")
        .selectExpr("*", "n_claims = 0 AS cross_discordant")
    )
    return build_upsert_job(status_df, ["member_id", "product"], folder)


def monthly_doses(
    feeds: Feeds, products: Sequence[Product], folder: str, late_after_days: int = 90
) -> StreamingJob:
    """Build a job that maintains total and late-reported dose counts per month, feed and product."""
    counts_df = (
        feeds["vaccine_registry"]
        .filter(is_vaccine("cvx_code", products) & F.col("dose_date").isNotNull())
        .groupBy(
            F.expr("trunc(dose_date, 'month') AS month_start"),
            "source",
            product_of("cvx_code", products).alias("product"),
        )
        .agg(
            F.expr("count(*) AS n_doses"),
            F.count_if(
                F.datediff("received_date", "dose_date") > late_after_days
            ).alias("n_late"),
        )
    )
    return build_upsert_job(counts_df, ["month_start", "source", "product"], folder)


def first_exposures(
    feeds: Feeds, products: Sequence[Product], folder: str
) -> StreamingJob:
    """Build a job that maintains each member's first dose and evidence counts across the three feeds."""
    evidence_df = exposure.build_dose_evidence(
        feeds["vaccine_registry"],
        feeds["medical_claims"],
        feeds["pharmacy_claims"],
        products,
    )
    return build_upsert_job(
        exposure.aggregate_first_doses(evidence_df), ["member_id"], folder
    )
