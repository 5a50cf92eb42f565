"""Reports that explain and repair what the orders job did.

They follow the same landed files, file checks and merge as
:mod:`tidewater.plans.orders`: which orders a merge inserted or gave to another
customer, which landed rows never reached the report table and why, which
repeated customers block files, and monthly sales over the merged table.  One
job brings customer names in the report table up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.parsing import blank_to_null, whole_number
from tidewater.operators.joins import join_dimension
from tidewater.operators.relational import filter_min_amount
from tidewater.plans.orders import (FILE_ORDER, MIN_AMOUNT, TARGET_COLUMNS, changes_with_checks, feed_tables,
                                    parse_feed, replay_merges, validate_files)
from tidewater.session import materialize_table, workspace
from tidewater.sinks.tables import write_table


def merge_change_log(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Every order that merging ``changes`` into ``target`` inserts, and every
    order whose customer it changes, with the file that did it.

    After an order's first merge all its target rows hold that file's
    customer, so later files compare with the file before; only the first one
    looks at ``target``.  An order occurs once per accepted file at most, which
    bounds the window.
    """
    by_order = Window.partitionBy("order_id").orderBy(*FILE_ORDER)
    sent = (changes.where(F.col("order_id").isNotNull()).select("order_id", "customer_id", *FILE_ORDER)
            .withColumns({"_nth": F.row_number().over(by_order), "_before": F.lag("customer_id").over(by_order)}))
    held = target.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("customer_id").alias("_low"), F.max("customer_id").alias("_high"),
        F.count_if(F.col("customer_id").isNull()).alias("_unknown"))
    customer = F.col("customer_id")
    first = sent.where("_nth = 1").join(held, "order_id", "left").withColumn(
        "change", F.when(F.col("_unknown").isNull(), "inserted")
        .when((F.col("_unknown") > 0) | (F.col("_low") != customer) | (F.col("_high") != customer), "customer_changed"))
    later = sent.where("_nth > 1").withColumn("change", F.when(F.col("_before") != customer, "customer_changed"))
    columns = [F.to_date("file_landed_at").alias("landing_day"), "feed_file", "order_id", "customer_id", "change"]
    return first.select(*columns).unionByName(later.select(*columns)).where(F.col("change").isNotNull())


def unreported_rows(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT) -> DataFrame:
    """Every landed row, as sent, that takes no part in a merge, with the
    first ``reason``: its ``file`` is refused, its ``amount`` is missing or too
    small, or its ``customer`` is missing or unknown."""
    refused = materialize_table(validate_files(raw, customers, min_amount).where(~F.col("accepted"))
                                .select("feed_file", F.lit(True).alias("_refused")), "refused-files")
    known = customers.where("customer_id != ''").select("customer_id").distinct().withColumn("_known", F.lit(True))
    traced = join_dimension(join_dimension(raw, refused, ["feed_file"], "left"), known, ["customer_id"], "left")
    enough = F.coalesce(whole_number(blank_to_null(F.col("amount"))) > min_amount, F.lit(False))
    reason = F.when(F.col("_refused"), "file").when(~enough, "amount").when(F.col("_known").isNull(), "customer")
    return traced.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "feed_file", "landed_at", "order_id", "customer_id", "purchase_date", "amount", "reason")


def repeated_customers(raw: DataFrame, customers: DataFrame, min_amount=MIN_AMOUNT) -> DataFrame:
    """Customer ids held more than once, with their ``copies`` and the landed
    files (and rows of those files) that the job refuses because of them."""
    repeated = materialize_table(customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"),
                                 "repeated-customers")
    orders = filter_min_amount(parse_feed(raw), min_amount).where(F.col("order_id").isNotNull()).select("customer_id", "feed_file")
    blocked = join_dimension(orders, repeated.select("customer_id"), ["customer_id"]).distinct()
    sizes = raw.groupBy("feed_file").agg(F.count(F.lit(1)).alias("rows"))
    impact = blocked.join(sizes, "feed_file").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("blocked_files"), F.sum("rows").alias("blocked_rows"))
    return repeated.join(impact, "customer_id", "left").na.fill(0, ["blocked_files", "blocked_rows"])


def refresh_names(target: DataFrame, customers: DataFrame) -> DataFrame:
    """``target`` with the customer names that ``customers`` holds now.

    A row keeps its name when its customer is unknown or has several different
    names; copies that agree count as one, so no row is multiplied.
    """
    name = F.col("customer_name")
    names = (customers.groupBy("customer_id")
             .agg(F.min(name).alias("_name"), F.max(name).alias("_other"), F.count(name).alias("_named"),
                  F.count(F.lit(1)).alias("_rows"))
             .where("_named = 0 or (_named = _rows and _name = _other)")
             .select("customer_id", "_name", F.lit(True).alias("_found")))
    refreshed = join_dimension(target.select(*TARGET_COLUMNS), names, ["customer_id"], "left")
    return refreshed.withColumn("customer_name", F.when(F.col("_found"), F.col("_name")).otherwise(name)).select(*TARGET_COLUMNS)


def monthly_sales(target: DataFrame) -> DataFrame:
    """Orders, distinct customers and amount per customer type and calendar
    month; rows without a type or a date form groups of their own."""
    return target.groupBy("type", F.trunc("purchase_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


# Jobs over a folder of stored tables, see :func:`tidewater.plans.orders.feed_tables`.

def merge_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orders inserted or given to another customer, by landing day and file."""
    raw, customers, target = feed_tables(spark, folder)
    return merge_change_log(changes_with_checks(raw, customers)[0], target)


def unreported_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order rows that never reached the report table, with the reason."""
    raw, customers, _ = feed_tables(spark, folder)
    return unreported_rows(raw, customers)


def repeated_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated customers and the landed files that they block."""
    raw, customers, _ = feed_tables(spark, folder)
    return repeated_customers(raw, customers)


def refresh_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report table, stored anew with current customer names."""
    _, customers, target = feed_tables(spark, folder)
    return write_table(refresh_names(target, customers), f"{workspace(spark, 'name-refresh')}/reporting_table")


def monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per customer type after merging every accepted file."""
    return monthly_sales(replay_merges(*feed_tables(spark, folder)))
