"""Merging into a partitioned table rewrites only what it must."""

from __future__ import annotations

import glob
from tidewater.sinks.partitioned import upsert_partitioned, write_partitioned

SCHEMA = "id string, name string, amount int"


def test_nothing_to_merge(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    write_partitioned(spark.createDataFrame([("a", "x", 1)], SCHEMA), path, "id")
    got = upsert_partitioned(spark, path, spark.createDataFrame([], SCHEMA), "id", ["name"])
    assert [tuple(r) for r in got.collect()] == [("a", "x", 1)]
