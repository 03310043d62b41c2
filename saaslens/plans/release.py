"""Release of everything that reports read: all tables together, or none.

A release holds the staged tables, the marts and the metrics feed of one run,
and a report on dangling references.  It is written beside the one in use,
checked as written, and published by one entry in the list of releases.
Readers ask once for the current release and open all tables from it, so they
never mix two.  A failed write or check leaves the current release as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saaslens.operators.calendar import Period
from saaslens.plans import jobs, quality, reporting
from saaslens.plans.model import BUSINESS_PERIOD, Warehouse
from saaslens.sources.contracts import STAGING_INPUTS
from saaslens.sources.tables import Namespace, load_tables, scan_table, write_table
from saaslens.sources.versions import VersionStore

FEED = "kpi_dashboard_feed"
REPORTED = ("dim_user", "dim_plan", "fact_subscription", "fact_invoice", "fact_activity", FEED)


class ReleaseRefused(RuntimeError):
    """The new tables failed checks and were not released."""

    def __init__(self, failures: dict[str, int]):
        self.failures = dict(failures)
        super().__init__("checks failed: " + ", ".join(f"{name} ({n} violations)" for name, n in sorted(failures.items())))


@dataclass(frozen=True)
class Release:
    """The tables of one release."""

    spark: SparkSession
    folder: str

    @property
    def staged(self) -> str:
        return f"{self.folder}/staged"

    @property
    def marts(self) -> str:
        return f"{self.folder}/marts"

    def table(self, name: str) -> DataFrame:
        """A mart, the metrics feed, or the report `relationships`."""
        return scan_table(self.spark, self.marts, name)

    def warehouse(self, source: Namespace | str, period: Period = BUSINESS_PERIOD) -> Warehouse:
        """The released tables as a warehouse, from which every metric can be computed."""
        return Warehouse.from_written(self.spark, source, self.staged, self.marts, period)


def current_release(spark: SparkSession, store: str) -> Release | None:
    """The release that readers should use, or None before the first."""
    version = VersionStore(spark, store).current()
    return Release(spark, version.folder) if version else None


def failed_checks(release: Release, source: Namespace | str, period: Period = BUSINESS_PERIOD) -> dict[str, int]:
    """The checks that the written tables fail, with their numbers of violations."""
    tables = {name: jobs.stored_keys(release.table(name), keys) for name, keys in jobs.marts.MART_KEYS.items()}
    checks = reporting.kpi_consistency_checks(release.warehouse(source, period), tables)
    return {r["check_name"]: r["violations"] for r in checks.where("NOT passed").collect()}


def release_run(spark: SparkSession, source: Namespace | str, store: str, period: Period = BUSINESS_PERIOD) -> DataFrame:
    """Build, check and release all tables; one row per reported table with its number of rows.

    Raises `ReleaseRefused`, naming every failed check, or the error of the
    step that could not be done; the release in use then stays.
    """
    versions = VersionStore(spark, store)
    version = versions.draft()
    new = Release(spark, version.folder)
    jobs.staging_run(spark, source, new.staged)
    raw = load_tables(spark, source, STAGING_INPUTS)
    jobs.write_marts(spark, new.staged, raw["plans"], new.marts, period)
    write_table(reporting.kpi_dashboard_feed(new.warehouse(source, period)), new.marts, FEED)
    write_table(quality.check_relationships(raw), new.marts, "relationships")
    failures = failed_checks(new, source, period)
    if failures:
        raise ReleaseRefused(failures)
    versions.publish(version)
    released = current_release(spark, store)
    return jobs.row_counts({name: released.table(name) for name in REPORTED})
