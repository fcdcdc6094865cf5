"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same `study_dir` reads only new files. Results are independent of
arrival order, batch size and restarts.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortline.config import DEFAULT_CONFIG, StudyConfig
from cohortline.errors import StudyError
from cohortline.operators.exposure import FOLLOWUP_COLUMNS
from cohortline.plans.study import Study
from cohortline.sources import files
from cohortline.sources.store import StudyStore
from cohortline.sources.tables import SourceTables
from cohortline.streaming import landing, monitors
from cohortline.streaming.alarms import DEFAULT_ALARM, CusumAlarm, feed_alarms
from cohortline.streaming.feeds import Feeds


def _prepare_job_dir(
    spark: SparkSession, data_dir: str, study_dir: str | None, job: str, **settings: Any
) -> str:
    """Return the job's directory, raising if it was initialized with a different input directory or settings."""
    job_dir = StudyStore(spark, study_dir).path("streams", job)
    metadata_path = files.join(job_dir, "basis.json")
    metadata = {
        "data_dir": files.qualify_path(spark, data_dir),
        **{name: str(value) for name, value in settings.items()},
    }
    stored_metadata = files.read_metadata(spark, metadata_path)
    if not stored_metadata:
        files.write_record(spark, metadata_path, metadata)
    elif changed_keys := [
        name for name in metadata if stored_metadata.get(name) != metadata[name]
    ]:
        raise StudyError(
            f"{job_dir} was begun with another {', '.join(changed_keys)}; use a new study folder"
        )
    return job_dir


def stream_registry_plausibility(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Return an alert for each incoming registry row that fails the product availability check or cannot be checked."""
    availability_df = SourceTables(spark, data_dir).lookup("product_availability")
    job_dir = _prepare_job_dir(spark, data_dir, study_dir, "plausibility_alerts")
    return monitors.plausibility_alerts(
        Feeds(spark, data_dir), availability_df, job_dir
    ).catch_up()


def stream_feed_alarms(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    alarm: CusumAlarm = DEFAULT_ALARM,
) -> DataFrame:
    """Return the CUSUM statistic and alarms for excess implausible doses, per feed and arrival day."""
    availability_df = SourceTables(spark, data_dir).lookup("product_availability")
    job_dir = _prepare_job_dir(spark, data_dir, study_dir, "feed_alarms", alarm=alarm)
    return feed_alarms(
        Feeds(spark, data_dir), availability_df, job_dir, alarm
    ).catch_up()


def stream_registry_reconciliation(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Report whether a matching claim has arrived for each member and registered product."""
    job_dir = _prepare_job_dir(
        spark, data_dir, study_dir, "reconciliation_status", products=config.products
    )
    return monitors.reconciliation_status(
        Feeds(spark, data_dir), config.products, job_dir
    ).catch_up()


def stream_doses_by_month(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count doses by month, feed and product, including all late-arriving records."""
    job_dir = _prepare_job_dir(
        spark, data_dir, study_dir, "monthly_doses", products=config.products
    )
    return monitors.monthly_doses(
        Feeds(spark, data_dir), config.products, job_dir
    ).catch_up()


def stream_first_exposure(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each member's first dose and evidence counts from three streaming feeds."""
    job_dir = _prepare_job_dir(
        spark, data_dir, study_dir, "first_exposures", products=config.products
    )
    return monitors.first_exposures(
        Feeds(spark, data_dir), config.products, job_dir
    ).catch_up()


def stream_outcome_surveillance(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each cohort member's first outcome from the claims stream.

    The first run snapshots the cohort. Later runs raise if the config or any static input table has changed.
    """
    study = Study.over(spark, data_dir, config)
    static_tables = (
        "member_demographics",
        "enrollment",
        "mortality",
        "pharmacy_claims",
        "vaccine_registry",
    )
    settings = vars(config) | {
        table: study.sources.fingerprint(table) for table in static_tables
    }
    job_store = StudyStore(
        spark,
        _prepare_job_dir(spark, data_dir, study_dir, "first_outcomes", **settings),
    )
    if not job_store.has("followup"):
        job_store.write("followup", study.followup().select(*FOLLOWUP_COLUMNS))
    feeds = Feeds(spark, data_dir)
    return landing.first_outcomes(
        feeds, job_store.read("followup"), config.outcome_codes, job_store.folder
    ).catch_up()


def stream_claims_dedup(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Deduplicate claim lines that the feed delivers more than once."""
    job_dir = _prepare_job_dir(spark, data_dir, study_dir, "distinct_claims")
    return landing.distinct_claims(Feeds(spark, data_dir), job_dir).catch_up()


def stream_enrollment_periods(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merge enrollment spans, which may arrive out of order, into continuous enrollment periods."""
    job_dir = _prepare_job_dir(
        spark, data_dir, study_dir, "enrollment_periods", gap_days=config.gap_days
    )
    return landing.enrollment_periods(
        Feeds(spark, data_dir), config.gap_days, job_dir
    ).catch_up()


def stream_registry_corrections(
    spark: SparkSession, data_dir: str, study_dir: str | None = None
) -> DataFrame:
    """Return the current correction for each registry record. Changes may arrive out of order."""
    job_dir = _prepare_job_dir(spark, data_dir, study_dir, "current_corrections")
    return (
        landing.current_corrections(Feeds(spark, data_dir), job_dir)
        .catch_up()
        .selectExpr(
            "registry_id",
            "correction_id",
            "change_type = 'delete' AS deleted",
            "member_id",
            "dose_date",
            "cvx_code",
            "dose_number",
            "source",
        )
    )
