"""Text that must survive files and parsing unchanged; all values are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidewater.functions.parsing import whole_number
from tidewater.functions.records import parse_user_responses
from tidewater.operators.joins import join_dimension
from tidewater.sinks.csv import read_csv, write_csv
from tidewater.sources.datasets import read_dataset_lines

USER = '{"name": {"first": %s, "last": "L"}, "location": {"country": "C"}, "login": {"username": "u", "password": "p"}, "email": "e"}'


def test_csv_keeps_backslashes_and_carriage_returns(spark, scratch_dir):
    values = ["\\N", "\\", "\\\\N", "a\\", "\r", "x\r\ny", "\n", "", None, ' "q", ', "é"]
    rows = [(i, v) for i, v in enumerate(values)]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, "id int, value string").coalesce(1)
        path = write_csv(df, f"{scratch_dir}/{order[0][0]}")
        assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows


def test_one_csv_file_is_read_by_several_tasks(spark, scratch_dir):
    rows = [(f"line {i}\nnext \\n \\b", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "value string, id int").coalesce(1)
    path = write_csv(df, f"{scratch_dir}/large", header=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = read_csv(spark, path, df.schema, header=True)
        assert back.rdd.getNumPartitions() > 3 and sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_of_one_column(spark, scratch_dir):
    values = ["", " ", "\t", None, "\\N", "\n", "a"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    back = read_csv(spark, write_csv(df, f"{scratch_dir}/one"), df.schema)
    assert sorted((r.value for r in back.collect()), key=repr) == sorted(values, key=repr)


def test_one_csv_file_is_read_by_several_tasks(spark, scratch_dir):
    rows = [(f"line {i}\nnext \\n \\b", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "value string, id int").coalesce(1)
    path = write_csv(df, f"{scratch_dir}/large", header=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = read_csv(spark, path, df.schema, header=True)
        assert back.rdd.getNumPartitions() > 3 and sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_of_one_column(spark, scratch_dir):
    values = ["", " ", "\t", None, "\\N", "\n", "a"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    back = read_csv(spark, write_csv(df, f"{scratch_dir}/one"), df.schema)
    assert sorted((r.value for r in back.collect()), key=repr) == sorted(values, key=repr)


@pytest.mark.parametrize("folder", ["plain", "with space", "a+b%20c"])
def test_file_names_are_kept(spark, scratch_dir, folder):
    names = ["a+b.txt", "a b.txt", "50%.txt", "é.txt", "sub/x+y z.txt"]
    for name in names:
        path = Path(scratch_dir) / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("line\n")
    got = read_dataset_lines(spark, f"{scratch_dir}/{folder}")
    assert sorted(r.file_name for r in got.collect()) == sorted(names)


def test_json_bodies(spark):
    good = '{"results": [%s]}' % (USER % '"F"')
    cases = [(200, good, None, "F"), (200, good + ' {"b": 2}', "malformed", None), (200, good + " junk}", "malformed", None),
             (200, good + ', "x"', "malformed", None), (None, good, "status", None), (200, "[1]", "malformed", None),
             (200, good.replace('"email"', '"email": "old", "email"'), None, "F")]
    cases += [(200, '{"results": [%s]}' % (USER % n), "missing_field", n) for n in ("1.50", "1e3", "9" * 50)]
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _, _) in enumerate(cases)], "id int, status int, body string")
    got = parse_user_responses(df, exact_numbers=True).orderBy("id").collect()
    assert [(r.reason, r.firstname) for r in got] == [(reason, first) for _, _, reason, first in cases]


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("200",), ("200\n",), ("-5",)], "t string")
    assert [r[0] for r in df.select(whole_number(F.col("t"))).collect()] == [200, None, -5]


def test_broadcast_left_join_scans_the_fact_table_once(spark, scratch_dir):
    spark.range(100).withColumn("v", F.lit(1)).write.parquet(f"{scratch_dir}/fact")
    joined = join_dimension(spark.read.parquet(f"{scratch_dir}/fact"), spark.range(3), ["id"], "left")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1 and joined.count() == 100
