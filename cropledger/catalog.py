"""Registry of the jobs, streams and queries that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from cropledger.audits import queries as audit_queries
from cropledger.loads import (
    assignment,
    costs,
    csv_imports,
    harvest,
    masters,
    packing,
    people,
    raw_weighings,
    status,
)
from cropledger.loads import queries as load_queries
from cropledger.marts import allocation
from cropledger.marts import queries as mart_queries
from cropledger.models import failure_risk, forecast, net_weight
from cropledger.models import queries as model_queries
from cropledger.plans import queries as plan_queries
from cropledger.repairs import quarantine
from cropledger.repairs import queries as repair_queries
from cropledger.reports import queries as report_queries
from cropledger.reports import stages
from cropledger.streaming import alerts, boards, weighings
from cropledger.streaming import queries as stream_queries


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


def _discover_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Each job takes a Run.
JOBS = _index_by_name(
    masters.load_vegetables,
    masters.load_skus,
    masters.load_greenhouses,
    masters.load_batches,
    masters.load_ideal_yield,
    people.load_staff_spells,
    people.load_enrolments,
    status.load_status,
    status.upsert_status,
    harvest.append_harvest,
    harvest.backfill_harvest,
    harvest.upsert_harvest,
    harvest.report_harvest_errors,
    harvest.rebuild_harvest,
    harvest.reload_harvest_months,
    harvest.build_harvest_from_sheets,
    assignment.backfill_assigned_harvest,
    assignment.upsert_assigned_harvest,
    raw_weighings.load_raw_weighings,
    packing.load_packing,
    packing.report_packing_errors,
    packing.upsert_packing,
    costs.load_materials,
    costs.load_units,
    costs.report_booking_errors,
    costs.upsert_bookings,
    allocation.build_allocation_mart,
    stages.publish_status_history,
    quarantine.publish_work_list,
    quarantine.replay_quarantine,
)

# Each import takes a Run and the path to the CSV files.
IMPORTS = _index_by_name(
    csv_imports.import_batches,
    csv_imports.import_status_log,
    csv_imports.import_weighings,
)

# Each model takes a Run and an exclusive training cutoff date.
MODELS = _index_by_name(
    failure_risk.publish_batch_risks,
    net_weight.publish_net_weights,
    forecast.publish_forecast,
)

# Each streaming job takes a Feed.
STREAMS = _index_by_name(
    weighings.validate_weighings,
    weighings.deduplicate_weighings,
    weighings.keep_harvest_current,
    boards.total_weeks,
    boards.track_stages,
    alerts.watch_packing,
)

# Each query takes a SparkSession and a staging directory.
QUERIES = _discover_functions(
    load_queries,
    plan_queries,
    mart_queries,
    audit_queries,
    repair_queries,
    report_queries,
    stream_queries,
    model_queries,
)
