"""Crash recovery drill to verify that a refresh resumes correctly on a warehouse's storage.

The refresh is interrupted at its most vulnerable point: after the enrolments are appended but
before their step is marked as finished. Resuming must not append them twice.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame

from cropledger.loads.people import ENROLMENT_ERRORS
from cropledger.plans.nightly import refresh
from cropledger.sources.staging import Staging
from cropledger.sources.warehouse import Table, TableSpec, Warehouse


class _SimulatedCrash(BaseException):
    """Simulated process termination. Extends ``BaseException`` to bypass the retry handler."""


class _CrashBeforeEnrolmentErrors(Warehouse):
    def table(self, spec: TableSpec) -> Table:
        if spec == ENROLMENT_ERRORS:
            raise _SimulatedCrash
        return super().table(spec)


def simulate_crash_and_resume(
    staging: Staging, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Interrupt a refresh mid-job, resume it, and return the report of the resumed run."""
    crashing_warehouse = _CrashBeforeEnrolmentErrors(
        warehouse.spark, warehouse.folder, warehouse.file_format
    )
    with suppress(_SimulatedCrash):
        refresh(staging, crashing_warehouse, run_time)
    return refresh(staging, warehouse, run_time)
