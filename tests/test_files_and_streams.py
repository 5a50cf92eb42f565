"""Landed order files, the orders stream and the user stream, with restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from tidewater.plans.orders import TARGET_SCHEMA, load_order_feed
from tidewater.streaming.users import run_user_stream

CUSTOMERS = [("C1", "Ada", "retail"), ("C2", "Bo", "trade")]


def land(root, name, text, when):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (t, t))


def test_user_stream_adds_each_response_once(spark, scratch_dir):
    root, state, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    # Made-up response bodies for the test.
    good = json.dumps({"results": [{"name": {"first": "Ana", "last": "B"}, "location": {"country": "X"},
                                    "login": {"username": "u", "password": "p"}, "email": "e"}]})

    def write(name, rows, when):
        text = "".join(json.dumps({"request_id": i, "requested_at": when.isoformat(), "status": s,
                                   "body": b}) + "\n" for i, s, b in rows)
        land(root, name, text, when)

    write("r1.json", [(1, 200, good), (2, 503, "")], dt.datetime(2024, 1, 1))
    assert run_user_stream(spark, root, state, ckpt)["users"].count() == 1
    write("r2.json", [(3, 200, good), (4, 200, "{")], dt.datetime(2024, 1, 2))
    run_user_stream(spark, root, state, ckpt)
    out = run_user_stream(spark, root, state, ckpt)
    assert out["users"].count() == 2
    rejected = spark.read.parquet(out["rejected_dir"])
    assert sorted(r["reason"] for r in rejected.collect()) == ["malformed", "status"]


def test_command_line_runs_the_orders_report(spark, scratch_dir):
    from tidewater.__main__ import main
    root = f"{scratch_dir}/landing"
    land(root, "f1.csv", "order_id,customer_id,purchase_date,amount\nO1,C1,1/1/2021,400\n",
         dt.datetime(2021, 1, 2))
    spark.createDataFrame(CUSTOMERS, "customer_id string, customer_name string, type string") \
        .write.parquet(f"{scratch_dir}/customers")
    spark.createDataFrame([], TARGET_SCHEMA).write.parquet(f"{scratch_dir}/target")
    import unittest.mock as mock
    with mock.patch("tidewater.__main__.build_session", return_value=spark), \
            mock.patch.object(spark, "stop"):
        assert main(["orders-report", "--feed", root, "--customers", f"{scratch_dir}/customers",
                     "--target", f"{scratch_dir}/target", "--out", f"{scratch_dir}/out"]) == 0
    rows = spark.read.parquet(f"{scratch_dir}/out/reporting_table_essential").collect()
    assert [tuple(r) for r in rows] == [("Ada", dt.date(2021, 1, 1), Decimal("400"), Decimal("400"))]


def counted(spark, df):
    """``df`` unchanged, and a counter of the rows read from it."""
    seen = spark.sparkContext.accumulator(0)

    def pass_on(parts):
        for part in parts:
            seen.add(len(part))
            yield part
    return df.mapInPandas(pass_on, df.schema), seen


def test_a_load_reads_the_landed_files_once(spark, scratch_dir):
    raw = spark.createDataFrame([(f"f{i % 3}.csv", dt.datetime(2021, 1, 2), f"O{i}", "C1", "1/2/2021", "200" if i else "x") for i in range(30)],
                                "feed_file string, landed_at timestamp_ntz, order_id string, customer_id string, purchase_date string, amount string")
    raw, seen = counted(spark, raw)
    out = load_order_feed(spark, raw, f"{scratch_dir}/out")
    assert out["orders_loaded"].count() == 20 and seen.value == 30
