"""Jobs that maintain the harvest table: one total per day, batch and greenhouse."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    greatest,
    least,
    lit,
    substring,
)

from cropledger.functions.dates import is_in_dates, parse_date
from cropledger.functions.rules import concat_failure_reasons
from cropledger.loads.run import Run
from cropledger.loads.weighings import (
    HARVEST_KEY,
    VARIANT_COLUMN,
    validate_harvest,
    compute_daily_totals,
    compute_strict_daily_totals,
)
from cropledger.operators.merge import semi_join
from cropledger.operators.quarantine import filter_passed, filter_rejected
from cropledger.sources.scratch import cached
from cropledger.sources.staging import SyncWindow
from cropledger.sources.warehouse import TableSpec, month_of

HARVEST_COLUMNS = """
    harvest_date date, batch_id string, gh_name string, harvest_variant_name string,
    bruto_kg double"""
HARVEST = TableSpec(
    "harvest",
    f"{HARVEST_COLUMNS}, loading_datetime timestamp_ntz",
    dated_by="harvest_date",
)
HARVEST_ERRORS = TableSpec(
    "harvest_errors",
    """harvest_date date, batch_number string, gh_name string, harvest_variant_name string,
    bruto_kg double, error_reason string, error_date string, loading_datetime timestamp_ntz""",
)

EARLIEST_PLAUSIBLE_DAY = date(2020, 1, 1)

# Range of the yearly inbound sheets. The first also covers earlier dates, the last later ones.
FIRST_SHEET, LAST_SHEET = 2023, 2025


def get_rejected_totals(validated: DataFrame) -> DataFrame:
    """Return rejected totals, with ``batch_id`` renamed to the source sheet's ``batch_number``."""
    return filter_rejected(validated).withColumnRenamed("batch_id", "batch_number")


def quarantine_rejected_totals(
    run: Run, validated: DataFrame, error_table: TableSpec = HARVEST_ERRORS
) -> None:
    """Append the rejected totals to an error table."""
    run.append(error_table, get_rejected_totals(validated))


def append_harvest(run: Run) -> None:
    """Append the daily totals of the run's weighings, and quarantine foreign key violations."""
    _append_totals(run, compute_daily_totals(_read_new_weighings(run)), HARVEST_ERRORS)


def backfill_harvest(run: Run) -> None:
    """Append historical totals in strict mode, dropping all copies of a duplicate weighing."""
    _append_totals(
        run, compute_strict_daily_totals(_read_new_weighings(run)), HARVEST_ERRORS
    )


def upsert_harvest(run: Run) -> None:
    """Upsert daily harvest totals, so that late-arriving weighings correct earlier days."""
    inbound = get_weighings_for_changed_days(
        run.staging.require("daily_inbound"), run.window
    )
    _upsert_totals(run, compute_daily_totals(inbound), HARVEST_ERRORS)


def report_harvest_errors(run: Run) -> None:
    """Quarantine the totals that the nightly upsert would reject, without running the upsert."""
    inbound = get_weighings_for_changed_days(
        run.staging.require("daily_inbound"), run.window
    )
    quarantine_rejected_totals(
        run, validate_harvest(compute_daily_totals(inbound), run.tables)
    )


def get_weighings_for_changed_days(inbound: DataFrame, window: SyncWindow) -> DataFrame:
    """Return all weighings so far for each greenhouse and valid date with new rows in the window.

    A single two-column scan collects the changed dates. They are pushed down as a predicate, so
    later scans skip most of the history.
    """
    if window.since is None:
        return window.select(inbound)
    changed_dates = _collect_harvest_dates(window.select(inbound))
    candidates = inbound.filter(is_in_dates("harvest_date", changed_dates, "string"))
    new_rows = window.select(candidates)
    earlier_rows = SyncWindow(until=window.since).select(candidates)
    return new_rows.unionByName(
        semi_join(earlier_rows, new_rows, ["harvest_date", "gh_name"])
    )


def rebuild_harvest(run: Run) -> None:
    """Overwrite the harvest table, and quarantine rejected totals with all failure reasons."""
    totals = compute_daily_totals(run.staging.require("daily_inbound"))
    with cached(validate_harvest(totals, run.tables)) as validated:
        run.replace(HARVEST, filter_passed(validated))
        all_reasons = concat_ws("", "error_reason", range_violation_reasons())
        quarantine_rejected_totals(
            run, validated.withColumn("error_reason", all_reasons)
        )


def range_violation_reasons() -> Column:
    """Build error reasons for out-of-range values. They are diagnostic and never reject a row."""
    return concat_failure_reasons(
        {
            "Negative bruto_kg": F.round("bruto_kg", 6) < 0,
            "Invalid date": col("harvest_date") < EARLIEST_PLAUSIBLE_DAY,
        }
    )


def reload_harvest_months(run: Run) -> None:
    """Overwrite only the monthly partitions that received rows within the run's window."""
    inbound = run.staging.require("daily_inbound")
    months = set(map(month_of, _collect_harvest_dates(run.window.select(inbound))))
    if not months:
        return
    weighings = (
        SyncWindow(until=run.window.until).select(inbound).filter(_in_months(months))
    )
    totals = filter_passed(
        validate_harvest(compute_daily_totals(weighings), run.tables)
    )
    run.warehouse.table(HARVEST).replace_months(run.stamp(totals), months)


def build_harvest_from_sheets(run: Run) -> None:
    """Load the yearly sheets in order: append the oldest in strict mode and upsert the rest."""
    inbound = run.staging.require("daily_inbound")
    for year in range(FIRST_SHEET, LAST_SHEET + 1):
        sheet = inbound.filter(_in_sheet_date_range(year))
        sheet_run = replace(run, job=f"{run.job}-{year}")
        error_table = replace(HARVEST_ERRORS, name=f"{HARVEST_ERRORS.name}_{year}")
        if year == FIRST_SHEET:
            _append_totals(sheet_run, compute_strict_daily_totals(sheet), error_table)
        else:
            _upsert_totals(sheet_run, compute_daily_totals(sheet), error_table)


def source_sheet_name() -> Column:
    """Derive the name of a stored total's yearly source sheet from its harvest date."""
    year = greatest(least(F.year("harvest_date"), lit(LAST_SHEET)), lit(FIRST_SHEET))
    return year.cast("string").alias("sheet")


def _append_totals(run: Run, totals: DataFrame, error_table: TableSpec) -> None:
    with cached(validate_harvest(totals, run.tables)) as validated:
        run.side_by_side(
            lambda: run.append(HARVEST, filter_passed(validated)),
            lambda: quarantine_rejected_totals(run, validated, error_table),
        )


def _upsert_totals(run: Run, totals: DataFrame, error_table: TableSpec) -> None:
    with cached(validate_harvest(totals, run.tables)) as validated:
        run.side_by_side(
            lambda: run.upsert(
                HARVEST,
                filter_passed(validated),
                HARVEST_KEY,
                update=["bruto_kg", VARIANT_COLUMN],
            ),
            lambda: quarantine_rejected_totals(run, validated, error_table),
        )


def _read_new_weighings(run: Run) -> DataFrame:
    return run.window.select(run.staging.require("daily_inbound"))


def _collect_harvest_dates(inbound: DataFrame) -> list[date]:
    """Collect the distinct parseable harvest dates. The result is bounded at one value per day."""
    raw_dates = inbound.select("harvest_date").distinct()
    return raw_dates.agg(collect_set(parse_date("harvest_date"))).first()[0]


# Valid date strings sort chronologically, so the next two filters use the raw column. This allows
# predicate pushdown to skip Parquet row groups.
def _in_sheet_date_range(year: int) -> Column:
    raw_date = col("harvest_date")
    meets_lower_bound = (raw_date >= str(year)) | lit(year == FIRST_SHEET)
    meets_upper_bound = (raw_date < str(year + 1)) | lit(year == LAST_SHEET)
    return meets_lower_bound & meets_upper_bound


def _in_months(months: set[int]) -> Column:
    raw_date = col("harvest_date")
    prefixes = sorted(f"{month // 100:04d}-{month % 100:02d}" for month in months)
    return raw_date.between(prefixes[0], f"{prefixes[-1]}-31") & substring(
        raw_date, 1, 7
    ).isin(prefixes)
