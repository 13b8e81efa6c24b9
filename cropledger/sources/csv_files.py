"""Lossless CSV import and export.

The dialect matches database bulk copy: records end with a line feed, quotes are escaped by
doubling, backslashes are literal, an empty field is null and ``""`` is an empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    isnotnull,
    lit,
    replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cropledger.operators.cleaning import nan_to_null

# Multiline CSV files are not splittable, so capping the file size bounds each read task.
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(
    df: DataFrame, path: str, header: bool, compression: str = "none"
) -> None:
    """Write ``df`` to a new directory of CSV files. The readers also support ``gzip`` output.

    Without a header, all strings are quoted so that a leading U+FEFF is not read as a byte order
    mark. Spark's ``quoteAll`` option also quotes nulls, so the records are formatted manually.
    """
    file_options = {"maxRecordsPerFile": ROWS_PER_FILE, "compression": compression}
    if header:
        df.write.options(**_WRITE_OPTIONS, **file_options, header=True).csv(path)
        return
    fields = [_format_field(name, dtype) for name, dtype in df.dtypes]
    records_df = df.select(array_join(array(fields), ",", null_replacement=""))
    records_df.write.options(**file_options).text(path)


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row as string columns. Fails on mismatched headers."""
    return spark.read.options(**_read_options(), header=True, enforceSchema=False).csv(
        path
    )


def stream_csv_by_header(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Stream CSV files like :func:`read_csv_by_header`. Every header must match ``schema``."""
    return reader.options(**_read_options(), header=True, enforceSchema=False).csv(
        path, schema
    )


def read_csv_by_position(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV files, applying ``schema`` by position. Fails on malformed records."""
    return nan_to_null(spark.read.options(**_read_options()).csv(path, schema))


def _format_field(column: str, dtype: str) -> Column:
    if dtype != "string":
        return when(isnotnull(column), to_csv(struct(column), _WRITE_OPTIONS))
    quote = lit('"')
    return concat(quote, replace(column, quote, lit('""')), quote)


def _read_options() -> dict[str, str | bool]:
    return {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enableDateTimeParsingFallback": False,
        # Spark reads an empty field as null regardless of nullValue. With the default it would
        # also read "" as null, so use a sentinel that never appears in the data.
        "nullValue": uuid.uuid4().hex,
    }
