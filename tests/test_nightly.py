"""Test failure handling, retries and restarts in the nightly refresh."""

from dataclasses import dataclass, field

import pytest

from cropledger.definitions import get_definition
from cropledger.loads.masters import SKU_ERRORS, load_ideal_yield
from cropledger.loads.people import ENROLMENT_ERRORS, ENROLMENTS
from cropledger.loads.run import Run
from cropledger.loads.status import STATUS
from cropledger.loads.trial import RUN_TIME
from cropledger.marts.allocation import ALLOCATION_MART, build_allocation_mart
from cropledger.plans.nightly import RefreshError, refresh
from cropledger.plans.queries import staging_row_counts
from cropledger.repairs.quarantine import WORK_LIST, publish_work_list
from cropledger.sources.warehouse import Table, TableSpec, Warehouse
from tests.comparison import assert_matches_sql, get_data_file_mtimes


@dataclass(frozen=True)
class FlakyWarehouse(Warehouse):
    """A warehouse that fails once for each entry in ``outages``."""

    outages: list[TableSpec] = field(default_factory=list)

    def table(self, spec: TableSpec) -> Table:
        if spec in self.outages:
            self.outages.remove(spec)
            raise OSError("made-up outage")
        return super().table(spec)


def test_refresh_retries_resumes_after_failure_and_feeds_downstream_jobs(
    spark, odd, warehouse
):
    outages = [SKU_ERRORS, ENROLMENT_ERRORS, ENROLMENT_ERRORS]
    with pytest.raises(RefreshError, match="mitra_group_load"):
        refresh(odd, FlakyWarehouse(spark, warehouse.folder, outages=outages), RUN_TIME)
    assert warehouse.table(ENROLMENTS).exists() and not warehouse.table(STATUS).exists()

    resumed_df = refresh(odd, warehouse, RUN_TIME)
    assert sorted(
        row.step_no for row in resumed_df.filter("NOT skipped").collect()
    ) == [6, 7, 8]
    assert_matches_sql(
        resumed_df.drop("skipped"), get_definition("nightly_refresh"), odd.folder
    )

    mtimes_before = get_data_file_mtimes(warehouse.folder)
    assert refresh(odd, warehouse, RUN_TIME).filter("NOT skipped").isEmpty()
    assert get_data_file_mtimes(warehouse.folder) == mtimes_before

    for job in (load_ideal_yield, build_allocation_mart, publish_work_list):
        job(Run(job.__name__, odd, warehouse, RUN_TIME))
    assert_matches_sql(
        warehouse.read(ALLOCATION_MART), get_definition("allocation_mart"), odd.folder
    )
    assert_matches_sql(
        warehouse.read(WORK_LIST), get_definition("quarantine_union"), odd.folder
    )


def test_pre_refresh_check_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        staging_row_counts(spark, str(tmp_path))
