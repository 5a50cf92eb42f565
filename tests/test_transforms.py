"""SQL templates (nested calls, bound values), frame functions and raw statements."""

from __future__ import annotations

import pandas as pd

from tidewater.plans.transforms import (frame_transform, grouped_pandas_transform, run_statements,
                                        sql_transform)


def test_templates_nest_and_bind_values(spark):
    orders = spark.createDataFrame([("o1", "c1", 100), ("o2", "c1", 151), ("o3", "c2", 400), ("o4", "c9", 999)],
                                   "order_id string, customer_id string, amount int")
    customers = spark.createDataFrame([("c1", "Ada"), ("c2", "Bo")], "customer_id string, customer_name string")
    filtered = sql_transform(spark, "SELECT * FROM {t} WHERE amount > :min_amount", {"t": orders},
                             {"min_amount": 150})
    joined = sql_transform(spark, "SELECT customer_name, order_id FROM {f} f JOIN {c} c "
                                  "ON f.customer_id = c.customer_id", {"f": filtered, "c": customers})
    assert sorted(map(tuple, joined.collect())) == [("Ada", "o2"), ("Bo", "o3")]


def test_frame_and_grouped_pandas_functions(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5)], "k string, v long")
    doubled = frame_transform(df, lambda d: d.withColumn("v", d.v * 2))
    assert sorted(r["v"] for r in doubled.collect()) == [2, 6, 10]

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(share=pdf["v"] / pdf["v"].sum())

    out = grouped_pandas_transform(df, ["k"], share, "k string, v long, share double")
    assert sorted((r["k"], r["v"], r["share"]) for r in out.collect()) == [("a", 1, 0.25), ("a", 3, 0.75),
                                                                          ("b", 5, 1.0)]


def test_raw_statements_create_a_typed_table(spark, scratch_dir):
    run_statements(spark, [
        "DROP TABLE IF EXISTS typed_report",
        "CREATE TABLE typed_report (customer_name STRING, purchase_date DATE, avg_purchase_per_year DECIMAL(38,0)) "
        f"USING parquet LOCATION '{scratch_dir}/typed_report'",
        "INSERT INTO typed_report VALUES ('Ada', DATE'2021-06-06', 300.5)",
    ])
    row = spark.table("typed_report").first()
    assert str(row["avg_purchase_per_year"]) == "301"
    assert dict(spark.table("typed_report").dtypes)["avg_purchase_per_year"] == "decimal(38,0)"
