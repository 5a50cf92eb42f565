"""Enrichment equals its aggregate-and-join definition; plans push filters down
and stay free of Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


from tidewater.operators.aggregates import avg_per_customer_year, high_value_customers, total_per_customer
from tidewater.operators.joins import join_dimension
from tidewater.operators.relational import filter_min_amount, lowercase_columns, preview_rows, rename_columns
from tidewater.plans.orders import TARGET_SCHEMA

ROWS = [
    ("o1", "c1", "A", dt.date(2021, 1, 1), Decimal("100.00"), "t"),
    ("o2", "c1", "A", dt.date(2021, 5, 1), Decimal("0.01"), "t"),
    ("o3", "c1", "A", dt.date(2022, 1, 1), Decimal("400.00"), "t"),
    ("o4", "c2", "B", dt.date(2021, 1, 1), None, "t"),
    ("o5", "c2", "B", None, Decimal("500.00"), "t"),
    ("o6", None, "N", dt.date(2021, 1, 1), Decimal("900.00"), None),
    (None, "c3", "C", dt.date(2023, 1, 1), Decimal("-10.55"), "r"),
    (None, "c3", "C", dt.date(2023, 1, 1), Decimal("-10.55"), "r"),
    ("o9", "C1", "a", dt.date(2021, 1, 1), Decimal("301.00"), "t"),
]


def brute_force(rows, min_total=300):
    per_year, per_cust = defaultdict(list), defaultdict(list)
    for r in rows:
        if r[1] is not None and r[4] is not None:
            per_cust[r[1]].append(r[4])
            if r[3] is not None:
                per_year[(r[1], r[3].year)].append(r[4])
    out = []
    for r in rows:
        year = r[3].year if r[3] else None
        vals = per_year.get((r[1], year))
        avg = (sum(vals) / len(vals)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if vals and year else None
        if avg is not None and avg < 0:
            avg = -((-sum(vals) / len(vals)).quantize(Decimal("0.000001"), ROUND_HALF_UP))
        total = sum(per_cust.get(r[1], []), Decimal(0)) if r[1] is not None else None
        out.append((*r, avg, total if total is not None and total > min_total else None))
    return sorted(out, key=repr)


def test_aggregates(spark):
    df = spark.createDataFrame(ROWS, TARGET_SCHEMA)
    totals = {r[0]: r[1] for r in total_per_customer(df).collect()}
    assert totals == {"c1": Decimal("500.01"), "c2": Decimal("500.00"), "c3": Decimal("-21.10"),
                      "C1": Decimal("301.00")}
    assert {r[0] for r in high_value_customers(df, 300).collect()} == {"c1", "c2", "C1"}
    avgs = {(r[0], r[1]): r[2] for r in avg_per_customer_year(df).collect()}
    assert avgs[("c1", 2021)] == Decimal("50.005000") and avgs[("c2", 2021)] is None
    assert avgs[("c3", 2023)] == Decimal("-10.550000")


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "b"), (None, "a"), (0, "c")], "ID long, Name string")
    low = lowercase_columns(df)
    assert low.columns == ["id", "name"]
    assert rename_columns(low, {"name": "label"}).columns == ["id", "label"]
    assert [r["id"] for r in preview_rows(low, 2, "id").collect()] == [0, 1]


def test_filter_reaches_the_parquet_scan(spark, data_dir):
    df = spark.read.parquet(str(data_dir / "sf0.001" / "report_snapshot.parquet"))
    plan = filter_min_amount(df.select("order_id", "amount"), 150)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,150" in plan
    assert "ReadSchema: struct<order_id:string,amount:decimal(18,2)>" in plan


def test_null_keys_bypass_the_join(spark):
    fact = spark.createDataFrame([(None, 1), ("a", 2), (None, 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "x")], "k string, w string")
    got = sorted(map(tuple, join_dimension(fact, dim, ["k"], "left").collect()), key=repr)
    assert got == sorted([(None, 1, None), ("a", 2, "x"), (None, 3, None)], key=repr)
    assert join_dimension(fact, dim, ["k"], "inner").count() == 1


def test_load_csv_with_and_without_schema(spark, scratch_dir):
    from tidewater.sources.csv_load import load_csv
    path = f"{scratch_dir}/orders.csv"
    with open(path, "w") as fh:
        fh.write("order_id,customer_id,purchase_date,amount\nORDER1,CUST1,1/1/2021,100\n")
    inferred = load_csv(spark, path)
    assert dict(inferred.dtypes)["amount"] == "int"
    typed = load_csv(spark, path, "order_id string, customer_id string, purchase_date string, amount long")
    assert typed.first()["amount"] == 100


def test_salted_dimension_join_equals_broadcast(spark):
    fact = spark.createDataFrame([("hot", i) for i in range(40)] + [("cold", 1), (None, 2), ("none", 3)],
                                 "k string, v int")
    dim = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("cold", "C")], "k string, w string")
    for how in ("inner", "left"):
        a = sorted(map(tuple, join_dimension(fact, dim, ["k"], how, broadcast=True).collect()), key=repr)
        b = join_dimension(fact, dim, ["k"], how, broadcast=False, hot_rows=5, buckets=4)
        assert sorted(map(tuple, b.collect()), key=repr) == a


def test_response_parsing_stays_in_the_jvm(spark, data_dir):
    """The ingestion's parser runs no Python; flattening adds one Arrow step for
    numbers, whose text as sent Spark's JSON functions do not keep."""
    from tidewater.functions.records import parse_user_responses
    from tidewater.plans.users import flatten_users
    df = spark.read.parquet(str(data_dir / "sf0.001" / "api_responses.parquet"))
    plan = parse_user_responses(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    flat = flatten_users(df)._jdf.queryExecution().executedPlan().toString()
    assert flat.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in flat and "Exchange" not in flat



def test_spread_and_broadcast_bounds(spark):
    from tidewater.operators.joins import fits_broadcast
    from tidewater.sources.tables import spread
    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6
    assert fits_broadcast(one, 100) and not fits_broadcast(one, 99)


def test_merge_turns_rise_in_landing_order_of_accepted_files(spark):
    from tidewater.plans.orders import merge_turns
    times = [dt.datetime(2021, 1, 3), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 1)]
    checks = spark.createDataFrame([(f"f{i}.csv", when, i != 3) for i, when in enumerate(times)],
                                   "feed_file string, landed_at timestamp_ntz, accepted boolean").repartition(4)
    found = sorted(merge_turns(checks).collect(), key=lambda row: row.turn)
    assert [row.feed_file for row in found] == ["f1.csv", "f2.csv", "f0.csv"] and len({row.turn for row in found}) == 3
