"""Nightly refresh of the master, status and harvest tables.

Each finished step is recorded in the warehouse. Rerunning a refresh with the same run time
skips those steps and reruns an unfinished one without writing duplicate rows.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from time import sleep

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from cropledger.loads import harvest, masters, people, status
from cropledger.loads.run import Job, Run
from cropledger.sources.files import HadoopFileSystem
from cropledger.sources.staging import Staging, SyncWindow
from cropledger.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2

# Warehouse directory with one empty marker file per finished step of each refresh.
FINISHED_STEPS = "finished_steps"


class RefreshError(RuntimeError):
    """Raised when a refresh job fails on every attempt."""


@dataclass(frozen=True)
class Step:
    """A pipeline step: a job, its source staging table, and its clean and error tables."""

    job: str
    load: Job
    source: str
    tables: tuple[TableSpec, TableSpec]


# Order matters: each job validates its keys against tables written by earlier jobs.
STEPS = (
    Step(
        "vegetable_master_load",
        masters.load_vegetables,
        "vegetable_master",
        (masters.VEGETABLES, masters.VEGETABLE_ERRORS),
    ),
    Step(
        "harvest_master_load",
        masters.load_skus,
        "harvest_master",
        (masters.SKUS, masters.SKU_ERRORS),
    ),
    Step(
        "gh_master_load",
        masters.load_greenhouses,
        "gh_construction",
        (masters.GREENHOUSES, masters.GREENHOUSE_ERRORS),
    ),
    Step(
        "batch_master_load",
        masters.load_batches,
        "batch_master",
        (masters.BATCHES, masters.BATCH_ERRORS),
    ),
    Step(
        "tank_grouping_load",
        people.load_staff_spells,
        "pic_allocation",
        (people.STAFF_ASSIGNMENTS, people.STAFF_ASSIGNMENT_ERRORS),
    ),
    Step(
        "mitra_group_load",
        people.load_enrolments,
        "mitra_group",
        (people.ENROLMENTS, people.ENROLMENT_ERRORS),
    ),
    Step(
        "gh_status_load",
        status.load_status,
        "gh_status",
        (status.STATUS, status.STATUS_ERRORS),
    ),
    Step(
        "inbound_daily_upsert",
        harvest.upsert_harvest,
        "daily_inbound",
        (harvest.HARVEST, harvest.HARVEST_ERRORS),
    ),
)


def refresh(
    staging: Staging,
    warehouse: Warehouse,
    time: datetime,
    window: SyncWindow = SyncWindow(),
    retry_seconds: float = 0,
) -> DataFrame:
    """Run the steps not yet finished for this run time, and return a report of all steps.

    The harvest upsert reads only the days that received rows within ``window``. A failed step is
    retried after ``retry_seconds``. The report shows whether each step was ``skipped``, along with
    the row counts of its source, clean and error tables.
    """
    fs = HadoopFileSystem(warehouse.spark, warehouse.folder)
    step_reports = []
    for step_no, step in enumerate(STEPS, start=1):
        run = Run(step.job, staging, warehouse, time, window)
        marker_path = f"{warehouse.folder}/{FINISHED_STEPS}/{run.load_id}"
        skipped = bool(fs.matching(marker_path))
        if not skipped:
            _run_with_retry(step, run, retry_seconds)
            fs.write_text(marker_path, "")
        log.info(
            "Step %d, %s: %s", step_no, step.job, "skipped" if skipped else "finished"
        )
        step_reports.append(_build_step_report(step_no, step, run, skipped))
    report_df = warehouse.spark.range(1, numPartitions=1).select(
        array(step_reports).alias("steps")
    )
    return report_df.select(inline("steps"))


def _run_with_retry(step: Step, run: Run, retry_seconds: float) -> None:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            step.load(run)
            return
        except Exception as error:
            if attempt == MAX_ATTEMPTS:
                raise RefreshError(
                    f"The refresh stopped at {step.job}: {error}"
                ) from error
            log.warning(
                "%s failed and is tried again in %g s: %s",
                step.job,
                retry_seconds,
                error,
            )
            sleep(retry_seconds)


def _build_step_report(step_no: int, step: Step, run: Run, skipped: bool) -> Column:
    clean_spec, error_spec = step.tables
    metadata = {"step_no": step_no, "job": step.job, "skipped": skipped}
    dfs_to_count = {
        "source_rows": run.staging.read(step.source),
        "passed_rows": run.warehouse.read(clean_spec),
        "error_rows": run.warehouse.read(error_spec),
    }
    return struct(
        *[lit(value).alias(name) for name, value in metadata.items()],
        *[
            df.selectExpr("count(*)").scalar().alias(name)
            for name, df in dfs_to_count.items()
        ],
    )
