"""Staging round trips of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import workspace
from tidewater.sources.staging import read_staged, stage
from tidewater.sources.tables import read_table


def staged_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table staged as CSV for one run and step, read back by reference."""
    ref = stage(read_table(spark, folder, "customer_master"), workspace(spark, "staging"),
                "orders-run", "load_customers", "csv")
    return read_staged(spark, ref)


def staged_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """The report table staged as JSON for one run and step, read back by reference."""
    ref = stage(read_table(spark, folder, "report_snapshot"), workspace(spark, "staging"),
                "orders-run", "merge_report", "json")
    return read_staged(spark, ref)
