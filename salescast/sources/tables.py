"""Declared schemas of the workload's tables and readers that apply them.

Reading with a declared schema (instead of trusting the files) keeps column
types stable across loads, fails fast on a drifted upstream file and lets the
scan prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("invoice_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("sales_date", T.DateType()),
    T.StructField("quantity", T.DecimalType(12, 2)),
    T.StructField("net_gross_rate", T.DecimalType(14, 2)),
    T.StructField("deleted_flag", T.StringType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("line_note", T.StringType()),
])

BS_MONTHS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("local_year", T.IntegerType()),
    T.StructField("local_month", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("n_days", T.IntegerType()),
])

COMPANIES = T.StructType([
    T.StructField("company_code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("reporting_group", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

MONTHLY_SERIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PUBLISHED_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("forecast_period", T.StringType()),
    T.StructField("forecast_sales", T.DoubleType()),
])

FORECAST_INTERVALS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("level_pct", T.IntegerType()),
    T.StructField("lower_sales", T.DoubleType()),
    T.StructField("upper_sales", T.DoubleType()),
])

FORECAST_QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("from_period", T.StringType()),
    T.StructField("to_period", T.StringType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "bs_months": BS_MONTHS,
    "companies": COMPANIES,
    "monthly_series": MONTHLY_SERIES,
    "published_forecasts": PUBLISHED_FORECASTS,
    "forecast_intervals": FORECAST_INTERVALS,
    "forecast_questions": FORECAST_QUESTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def bs_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bs_months")


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_series")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_intervals")


def published_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_forecasts")


def forecast_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_questions")


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType,
                    names: list[str] | None = None) -> DataFrame:
    """A headed CSV extract read with a declared schema, optionally renamed by position."""
    df = spark.read.schema(schema).option("header", True).csv(path)
    return df.toDF(*names) if names else df


def read_invoices_jdbc(spark: SparkSession, url: str, table: str, options: dict | None = None,
                       partition_column: str | None = None, lower: int | None = None,
                       upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Invoice lines straight from the ledger database over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries; filters and the column list
    applied afterwards are pushed into the database's SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
