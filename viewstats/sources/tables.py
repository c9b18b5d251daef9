"""Loading the typed log tables from a folder of Parquet tables.

Each table is ``<folder>/<name>.parquet``.  Callers select the columns they
need right after loading so that only those columns are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TUNE_LOG = "tune_log"
WATCH_LOG = "watch_log"
PURCHASE_LOG = "purchase_log"
CHANNEL_LIST = "channel_list"
LOG_LINES = "log_lines"
CURRENCY_RATES = "currency_rates"

TUNE_COLUMNS = ["event_id", "bucket", "event_time", "device_id", "channel_id", "arrived_at"]
WATCH_COLUMNS = ["event_id", "bucket", "start_ms", "device_id", "program_id", "duration_ms", "arrived_at"]
PURCHASE_COLUMNS = ["event_id", "device_id", "product_code", "amount", "currency", "purchased_at", "arrived_at"]
LOG_LINE_COLUMNS = ["file_name", "log_name", "line_no", "line", "arrived_at"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_files_pattern(tables_dir: str, name: str) -> str:
    """A file pattern matching the table's Parquet file(s), for the file
    stream source, which watches patterns and folders but not single files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def tune_log(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, TUNE_LOG, list(columns) or None)


def watch_log(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, WATCH_LOG, list(columns) or None)


def purchase_log(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, PURCHASE_LOG, list(columns) or None)


def channel_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANNEL_LIST, ["line_no", "line"])


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_LINES, LOG_LINE_COLUMNS)
