"""Hand-derived cases of the orders job: thresholds 150 and 300, three customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidewater.plans.orders import (TARGET_SCHEMA, FileRejected, orders_customer_join, run_daily_file,
                                    run_orders_job, validate_files)

FEED_SCHEMA = ("feed_file string, landed_at timestamp_ntz, order_id string, customer_id string, "
               "purchase_date string, amount string")
LANDED = dt.datetime(2023, 9, 1, 8, 0, 0)
CUSTOMERS = [("CUST1", "Ada", "retail"), ("CUST2", "Bo", "retail"), ("CUST3", "Cy", "trade")]
SAMPLE = [("ORDER1", "CUST1", "1/1/2021", "100"), ("ORDER2", "CUST2", "2/2/2022", "200"),
          ("ORDER3", "CUST3", "3/3/2023", "300")]
EDGES = [("ORDER4", "CUST1", "4/13/2021", "150"), ("ORDER5", "CUST404", "5/5/2021", "400"),
         ("ORDER6", "CUST1", "6/6/2021", "300")]
TARGET = [("ORDER2", "CUST9", "Old", dt.date(2020, 5, 5), Decimal("999"), "old"),
          ("ORDER7", "CUST3", "Cy", dt.date(2023, 6, 1), Decimal("201"), "trade"),
          ("ORDER8", None, None, dt.date(2023, 7, 1), Decimal("500"), None)]


def feed(spark, rows, name="landing/orders/a.csv", landed=LANDED):
    return spark.createDataFrame([(name, landed, *r) for r in rows], FEED_SCHEMA)


def customers(spark):
    return spark.createDataFrame(CUSTOMERS, "customer_id string, customer_name string, type string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sample_with_empty_target(spark, scratch_dir):
    empty = spark.createDataFrame([], TARGET_SCHEMA)
    out = run_orders_job(spark, feed(spark, SAMPLE), customers(spark), empty, scratch_dir)
    assert rows_of(out["reporting_table_essential"]) == sorted([
        ("Bo", dt.date(2022, 2, 2), Decimal("200"), None),
        ("Cy", dt.date(2023, 3, 3), Decimal("300"), None)], key=repr)


EXPECTED_EDGE_REPORT = sorted([
    ("Ada", dt.date(2021, 6, 6), Decimal("300"), None),
    ("Bo", dt.date(2020, 5, 5), Decimal("999"), Decimal("999")),
    ("Cy", dt.date(2023, 3, 3), Decimal("251"), Decimal("501")),
    ("Cy", dt.date(2023, 6, 1), Decimal("251"), Decimal("501")),
    (None, dt.date(2023, 7, 1), None, None)], key=repr)


def test_edge_cases_against_existing_target(spark, scratch_dir):
    target = spark.createDataFrame(TARGET, TARGET_SCHEMA)
    out = run_orders_job(spark, feed(spark, SAMPLE + EDGES), customers(spark), target, scratch_dir)
    assert rows_of(out["reporting_table_essential"]) == EXPECTED_EDGE_REPORT
    merged = {r["order_id"]: r for r in out["reporting_table"].collect()}
    assert (merged["ORDER2"]["customer_id"], merged["ORDER2"]["customer_name"]) == ("CUST2", "Bo")
    assert merged["ORDER2"]["amount"] == Decimal("999") and merged["ORDER2"]["type"] == "old"


def test_daily_run_is_repeatable(spark, scratch_dir):
    target = spark.createDataFrame(TARGET, TARGET_SCHEMA)
    raw = feed(spark, SAMPLE + EDGES)
    first = run_daily_file(spark, raw, customers(spark), target, "landing/orders/a.csv",
                           f"{scratch_dir}/one")
    assert rows_of(first) == EXPECTED_EDGE_REPORT
    merged = spark.read.parquet(f"{scratch_dir}/one/reporting_table")
    again = run_daily_file(spark, raw, customers(spark), merged, "landing/orders/a.csv",
                           f"{scratch_dir}/two")
    assert rows_of(again) == EXPECTED_EDGE_REPORT


@pytest.mark.parametrize("bad", [
    [("ORDER9", "CUST1", "13/13/2021", "400")],                       # impossible date
    [("ORDER9", "CUST1", "1/2/2021", "1,250")],                       # amount with a comma
    [("ORDER9", "CUST1", "1/2/2021", "400"), ("ORDER9", "CUST2", "1/3/2021", "500")],  # repeated order
])
def test_faulty_file_is_rejected_and_nothing_written(spark, scratch_dir, bad):
    target = spark.createDataFrame(TARGET, TARGET_SCHEMA)
    with pytest.raises(FileRejected):
        run_daily_file(spark, feed(spark, SAMPLE + bad), customers(spark), target,
                       "landing/orders/a.csv", f"{scratch_dir}/run")
    from tidewater.sinks.tables import table_exists
    assert not table_exists(spark, f"{scratch_dir}/run/reporting_table")


def test_validation_counts_each_fault(spark):
    rows = SAMPLE + [("O1", "CUST1", "2/30/2022", "400"), ("O2", "CUST1", "5/5/21 ", "N/A"),
                     ("O3", "CUST2", None, ""), ("ORDER2", "CUST2", "2/2/2022", "200")]
    check = validate_files(feed(spark, rows), customers(spark)).first()
    assert (check["rows"], check["bad_date_rows"], check["bad_amount_rows"],
            check["repeated_order_ids"], check["accepted"]) == (7, 2, 1, 1, False)


def test_join_keeps_exact_ids_and_repeats(spark):
    rows = [("A1", " CUST1", "1/1/2021", "400"), ("A2", "cust1", "1/1/2021", "400"),
            ("A3", "CUST1", None, "151"), ("A4", "CUST1", "1/1/2021", "151"),
            ("A4", "CUST1", "1/1/2021", "151"), ("A5", None, "1/1/2021", "999")]
    dup_customers = spark.createDataFrame(CUSTOMERS + [("CUST1", "Ada L.", "trade")],
                                          "customer_id string, customer_name string, type string")
    out = orders_customer_join(feed(spark, rows), dup_customers)
    ids = sorted(r["order_id"] for r in out.collect())
    assert ids == ["A3", "A3", "A4", "A4", "A4", "A4"]
