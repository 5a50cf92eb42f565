"""Per-customer aggregates of the report table.

All of them are hash aggregations with a map-side partial step, so a
customer that owns a large share of the rows is pre-combined inside every
input task before the shuffle, and the shuffle carries one row per customer
(and year) per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.money import MEAN_TYPE, TOTAL_TYPE, mean_half_away


def total_per_customer(df: DataFrame, key: str = "customer_id", amount: str = "amount") -> DataFrame:
    """``(key, total_purchase_amount)``: sum of non-null amounts per non-null key.

    A customer whose amounts are all NULL gets 0.
    """
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
                 .alias("total_purchase_amount")))


def avg_per_customer_year(df: DataFrame, key: str = "customer_id",
                          date_col: str = "purchase_date", amount: str = "amount") -> DataFrame:
    """``(key, year, avg_purchase_per_year)``: mean order amount per customer and calendar year.

    A mean of orders, not of yearly totals.  Pairs with a NULL part are left
    out; a pair without any amount gets NULL.  Rounded to six places, half
    away from zero, from the exact sum and count.
    """
    return (df.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
            .groupBy(key, F.year(date_col).alias("year"))
            .agg(F.sum(amount).alias("_sum"), F.count(amount).alias("_n"))
            .select(key, "year",
                    mean_half_away(F.col("_sum"), F.col("_n"), 6, MEAN_TYPE)
                    .alias("avg_purchase_per_year")))


def high_value_customers(df: DataFrame, min_total=300, key: str = "customer_id",
                         amount: str = "amount") -> DataFrame:
    """Customers whose total is strictly above ``min_total`` (a HAVING filter)."""
    return (total_per_customer(df, key, amount)
            .where(F.col("total_purchase_amount") > F.lit(min_total)))
