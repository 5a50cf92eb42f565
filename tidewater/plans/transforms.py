"""User-defined transforms: SQL templates, frame functions and raw statements.

* :func:`sql_transform` runs a user's SELECT with tables bound to ``{name}``
  placeholders and values to ``:name`` parameters; its result is a lazy
  table that can be bound into the next call, so calls nest into one plan.
* :func:`frame_transform` applies a user's DataFrame -> DataFrame function
  on the cluster; :func:`grouped_pandas_transform` runs pandas code that is
  local to a key on each key's rows.
* :func:`run_statements` runs SQL statements for their effect, such as
  creating or replacing a typed table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.enrich import enrich_orders
from tidewater.operators.relational import lowercase_columns
from tidewater.session import workspace
from tidewater.sinks.tables import write_table
from tidewater.sources.tables import read_table


def sql_transform(spark: SparkSession, query: str, tables: Mapping[str, DataFrame] | None = None,
                  values: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``query`` with ``{name}`` bound to ``tables`` and ``:name`` to ``values``."""
    return spark.sql(query, args=dict(values or {}), **dict(tables or {}))


def frame_transform(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a user's DataFrame -> DataFrame function to the whole table."""
    return df.transform(fn)


def grouped_pandas_transform(df: DataFrame, keys: Sequence[str], fn, schema: str) -> DataFrame:
    """Run a pandas function on the rows of each key (one group per call)."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def run_statements(spark: SparkSession, statements: Sequence[str],
                   values: Mapping[str, object] | None = None) -> None:
    """Run SQL statements in order for their effect."""
    for statement in statements:
        spark.sql(statement, args=dict(values or {}))


#: What each customer bought in each month of a period.
MONTHLY_SPENDING_SQL = """
SELECT customer_id, trunc(purchase_date, 'MONTH') AS month, count(*) AS orders, sum(amount) AS spent
FROM {report}
WHERE customer_id IS NOT NULL AND purchase_date >= :first_day AND purchase_date < :end_day
GROUP BY ALL
"""
#: Customers who bought in enough of those months.
REGULAR_BUYERS_SQL = """
SELECT customer_id, count(*) AS months, sum(orders) AS orders, sum(spent) AS spent, min(month) AS first_month
FROM {monthly}
GROUP BY customer_id
HAVING count(*) >= :least_months
"""


def regular_customers(spark: SparkSession, report: DataFrame, first_day: date, end_day: date, least_months: int) -> DataFrame:
    """Customers who bought in at least ``least_months`` months of a period, as two nested SQL templates."""
    monthly = sql_transform(spark, MONTHLY_SPENDING_SQL, {"report": report}, {"first_day": first_day, "end_day": end_day})
    return sql_transform(spark, REGULAR_BUYERS_SQL, {"monthly": monthly}, {"least_months": least_months})


def regular_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who bought in at least three months of 2022, for the loyalty mailing."""
    return regular_customers(spark, read_table(spark, folder, "report_snapshot"), date(2022, 1, 1), date(2023, 1, 1), 3)


def report_frame_function(df: DataFrame) -> DataFrame:
    """The report table's frame function: lower-case the column names, then
    add date, year, yearly mean and big-spender total."""
    return enrich_orders(lowercase_columns(df), 300)


def frame_function_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the report frame function to the report table and store the result."""
    out = workspace(spark, "frame-transform")
    result = frame_transform(read_table(spark, folder, "report_snapshot"), report_frame_function)
    return write_table(result, f"{out}/enriched_report")


def raw_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create (or replace) a typed report table with SQL and fill it from the
    stored report table; returns the new table."""
    out = workspace(spark, "raw-sql")
    name = f"reporting_table_{uuid.uuid4().hex}"
    source = f"{name}_source"
    read_table(spark, folder, "report_snapshot").createOrReplaceTempView(source)
    run_statements(spark, [
        f"CREATE TABLE {name} (order_id STRING, customer_id STRING, customer_name STRING, "
        f"purchase_date DATE, amount DECIMAL(18,2), type STRING) USING parquet LOCATION '{out}/{name}'",
        f"INSERT INTO {name} SELECT order_id, customer_id, customer_name, purchase_date, amount, type FROM {source}",
    ])
    spark.catalog.dropTempView(source)
    return spark.table(name)
