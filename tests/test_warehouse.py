"""Test how warehouse tables handle repeated, empty, partial and failed writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error, when

from cropledger.operators.merge import replace_keys
from cropledger.sources.files import HadoopFileSystem
from cropledger.sources.scratch import CHECKPOINT_SETTING, materialize, passing_tables
from cropledger.sources.warehouse import LOAD_ID_COLUMN, TableSpec, Warehouse
from tests.comparison import assert_same_rows, get_data_file_mtimes
from tests.frames import make_df

SCHEMA = "key string, day date"
UNPARTITIONED_SPEC = TableSpec("plain", SCHEMA)
MONTHLY_PARTITIONED_SPEC = TableSpec("monthly", SCHEMA, dated_by="day")
JANUARY = ("a", date(2024, 1, 5))
FEBRUARY = ("b", date(2024, 2, 5))
UNDATED = ("c", None)

parametrize_table_layouts = pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, MONTHLY_PARTITIONED_SPEC], ids=["plain", "monthly"]
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values).withColumn(
        LOAD_ID_COLUMN, lit("merge")
    )


@parametrize_table_layouts
def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse, spec):
    assert warehouse.read(spec).dtypes == [("key", "string"), ("day", "date")]
    assert warehouse.read(spec).isEmpty()


@parametrize_table_layouts
def test_append_is_idempotent_per_load_id_after_partial_write(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.append(rows(JANUARY), "first")
    table.append(rows(JANUARY), "second")
    table.append(rows(JANUARY, FEBRUARY, UNDATED), "second")
    assert_same_rows(warehouse.read(spec), [JANUARY, JANUARY, FEBRUARY, UNDATED])


@parametrize_table_layouts
def test_replace_removes_all_existing_rows(warehouse, rows, spec):
    warehouse.table(spec).append(rows(JANUARY, UNDATED), "first")
    warehouse.table(spec).replace(rows(FEBRUARY))
    assert_same_rows(warehouse.read(spec), [FEBRUARY])


@parametrize_table_layouts
def test_empty_write_is_noop_except_for_publish(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.replace(rows(JANUARY))
    mtimes_before = get_data_file_mtimes(table.path)
    table.replace(rows())
    table.append(rows(), "empty")
    assert get_data_file_mtimes(table.path) == mtimes_before
    assert warehouse.publish(spec, rows()).isEmpty()


@parametrize_table_layouts
def test_failed_write_leaves_table_unchanged(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.replace(rows(JANUARY, FEBRUARY))
    failing_expr = when(col("key") == "b", raise_error("made-up failure")).otherwise(
        "changed"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(table.read().withColumn("key", failing_expr))
    assert_same_rows(warehouse.read(spec), [JANUARY, FEBRUARY])


def test_merge_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    table.append(rows(JANUARY, FEBRUARY), "first")
    january_mtimes = get_data_file_mtimes(f"{table.path}/month=202401")
    table.merge(rows(FEBRUARY, ("d", FEBRUARY[1])), ["key", "day"], replace_keys)
    assert (
        january_mtimes
        and get_data_file_mtimes(f"{table.path}/month=202401") == january_mtimes
    )
    assert_same_rows(
        warehouse.read(MONTHLY_PARTITIONED_SPEC),
        [JANUARY, FEBRUARY, ("d", FEBRUARY[1])],
    )


@pytest.mark.parametrize("keys", [["key", "day"], ["key"]], ids=["by day", "by key"])
def test_merge_preserves_unaffected_files_within_partition(warehouse, rows, keys):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    next_day_row = ("d", date(2024, 1, 6))
    table.merge(rows(JANUARY), keys, replace_keys)
    original_files = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(rows(next_day_row), keys, replace_keys)
    assert original_files < set(table.read().inputFiles())
    assert sum("/part-" in file for file in table.obsolete_files()) == 1
    assert_same_rows(warehouse.read(MONTHLY_PARTITIONED_SPEC), [JANUARY, next_day_row])


def test_large_scale_write_stores_one_day_per_file_and_splits_skewed_days(
    spark, warehouse, configure
):
    partition_sizes = {
        "advisoryPartitionSizeInBytes": "1k",
        "coalescePartitions.minPartitionSize": "1",
    }
    configure(
        {f"spark.sql.adaptive.{name}": size for name, size in partition_sizes.items()}
    )
    configure({"spark.sql.shuffle.partitions": "1000"})
    day_expr = "date_add(DATE '2024-01-01', int(if(id % 3 = 0, 0, id % 10))) AS day"
    warehouse.table(MONTHLY_PARTITIONED_SPEC).replace(
        spark.range(9_000).selectExpr("string(id) AS key", day_expr)
    )
    grouped_by_file = warehouse.read(MONTHLY_PARTITIONED_SPEC).groupBy(
        "_metadata.file_path"
    )
    for _, n_rows, n_days in grouped_by_file.agg(
        count("*"), count_distinct("day")
    ).collect():
        assert n_rows < 1_200 and n_days == 1


@pytest.mark.parametrize("step", ["data", "draft", "record"])
@pytest.mark.parametrize(
    "change",
    [
        lambda table, df: table.merge(df, ["key"], replace_keys),
        lambda table, df: table.replace(df),
        lambda table, df: table.replace_months(df, [202401, 202402]),
    ],
    ids=["merge", "replace", "replace months"],
)
def test_write_is_atomic_when_any_step_fails(
    warehouse, rows, monkeypatch, change, step
):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    updated_row = ("a", FEBRUARY[1])
    table.append(rows(JANUARY), "first")
    target_class, method_name = {
        "data": (DataFrameWriter, "save"),
        "draft": (HadoopFileSystem, "write_text"),
        "record": (HadoopFileSystem, "rename"),
    }[step]

    def write_and_crash(*args, original_method=getattr(target_class, method_name)):
        original_method(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(target_class, method_name, write_and_crash)
        change(table, rows(updated_row))
    assert_same_rows(
        warehouse.read(MONTHLY_PARTITIONED_SPEC),
        [updated_row if step == "record" else JANUARY],
    )
    change(table, rows(updated_row))
    assert_same_rows(warehouse.read(MONTHLY_PARTITIONED_SPEC), [updated_row])


def test_merge_fails_when_concurrent_writer_commits_first(warehouse, rows):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)

    def merge_with_concurrent_append(target_df, source_df, keys):
        table.append(rows(FEBRUARY), "faster")
        return source_df

    with pytest.raises(OSError, match="Cannot rename"):
        table.merge(rows(JANUARY), ["key"], merge_with_concurrent_append)
    assert_same_rows(warehouse.read(MONTHLY_PARTITIONED_SPEC), [FEBRUARY])


def test_merge_moves_row_to_new_partition_when_date_changes(warehouse, rows):
    table = warehouse.table(MONTHLY_PARTITIONED_SPEC)
    table.append(rows(JANUARY, UNDATED), "first")
    table.merge(rows(("a", FEBRUARY[1])), ["key"], replace_keys)
    assert_same_rows(
        warehouse.read(MONTHLY_PARTITIONED_SPEC), [("a", FEBRUARY[1]), UNDATED]
    )


def test_table_without_declared_schema_infers_it_from_data(spark, warehouse, rows):
    spec = TableSpec("mart")
    warehouse.table(spec).replace(rows(JANUARY))
    warehouse.table(spec).replace(make_df(spark, "kg double", [(1.5,)]))
    assert [row.asDict() for row in warehouse.read(spec).collect()] == [{"kg": 1.5}]


def test_file_format_is_configurable(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), "orc")
    warehouse.table(MONTHLY_PARTITIONED_SPEC).append(rows(JANUARY, UNDATED), "first")
    assert {path.suffix for path in get_data_file_mtimes(tmp_path)} == {".orc"}
    assert_same_rows(warehouse.read(MONTHLY_PARTITIONED_SPEC), [JANUARY, UNDATED])


def test_materialize_writes_to_checkpoint_directory(spark, rows):
    files = materialize(rows(JANUARY)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Path(checkpoint_dir).name in Path(file).parts for file in files
    )


def test_temporary_tables_are_deleted_and_materialized_results_remain(spark, rows):
    with passing_tables(spark) as write_temp_table:
        temp_df = write_temp_table(rows(JANUARY))
        result_df = materialize(temp_df.drop(LOAD_ID_COLUMN))
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in temp_df.inputFiles()
    )
    assert_same_rows(result_df, [JANUARY])
