"""A run deletes what it made for itself and nothing else."""

from __future__ import annotations

import os

import pytest

from tidewater.plans import orders
from tidewater.session import checkpoint_root, materialize_table, run_storage, workspace
from tidewater.sinks.tables import materialize, write_table


def folders(spark):
    root = checkpoint_root(spark).removeprefix("file:") + "/tidewater"
    return {os.path.join(d, x) for d, names, _ in os.walk(root) for x in names}


def test_only_the_result_is_left(spark, data_dir):
    before = folders(spark)
    report = orders.orders_report_job(spark, str(data_dir / "sf0.001"))
    left = folders(spark) - before
    assert {os.path.basename(x).split("-")[0] for x in left} == {"orders", "reporting_table_essential"}
    assert report.count() > 0


def test_nothing_is_left_after_an_error(spark, scratch_dir):
    before = folders(spark)
    mine = write_table(spark.range(3), f"{scratch_dir}/mine")
    with pytest.raises(ValueError), run_storage(spark) as run:
        materialize(mine, "made_by_the_run")
        materialize_table(mine, "step")
        write_table(mine, run.keep(workspace(spark, "result")))
        raise ValueError
    assert folders(spark) == before and mine.count() == 3
    assert not spark.catalog.tableExists("made_by_the_run")


def test_runs_nest(spark):
    before = folders(spark)
    with run_storage(spark):
        with run_storage(spark) as inner:
            kept = write_table(spark.range(2), inner.keep(workspace(spark, "inner")))
            materialize_table(kept, "step")
        assert kept.count() == 2
    assert folders(spark) == before
