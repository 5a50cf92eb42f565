"""Text datasets: producer files, cumulative and whole-file reads, the consumer stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.sinks.text import publish_update
from tidewater.sources.datasets import read_dataset_files, read_dataset_lines
from tidewater.streaming.datasets import consume_dataset_updates

# Made-up lines with awkward characters: empty, spaces, tab, quotes, backslash,
# comma, a carriage return inside a record, Unicode.
AWKWARD = ["", "  padded  ", "tab\there", 'say "hi"', "back\\slash", "a,b", "cr\rinside", "ünï €"]


def _update(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no int, value string")


def test_updates_are_new_files_and_lines_survive(spark, scratch_dir):
    root = f"{scratch_dir}/data"
    publish_update(_update(spark, AWKWARD), f"{root}/datasets/a", order_col="line_no")
    publish_update(_update(spark, ["second", ""]), f"{root}/datasets/a", order_col="line_no")
    publish_update(_update(spark, ["other"]), f"{root}/datasets/b", order_col="line_no")
    lines = read_dataset_lines(spark, root)
    got = sorted((r["dataset"], r["value"]) for r in lines.collect())
    want = sorted([("datasets/a", v) for v in AWKWARD + ["second", ""]] + [("datasets/b", "other")])
    assert got == want
    files = read_dataset_files(spark, root)
    assert files.count() == 3
    texts = {r["text"] for r in files.collect()}
    assert "\n".join(AWKWARD) in texts and "second\n" in texts and "other" in texts


def test_consumer_adds_each_file_once_across_restarts(spark, scratch_dir):
    root, table, ckpt = f"{scratch_dir}/data", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    publish_update(_update(spark, ["u1", "u1", ""]), f"{root}/datasets/a", order_col="line_no")
    first = consume_dataset_updates(spark, root, table, ckpt).count()
    assert first == 3
    assert consume_dataset_updates(spark, root, table, ckpt).count() == 3
    publish_update(_update(spark, ["u2"]), f"{root}/datasets/b", order_col="line_no")
    out = consume_dataset_updates(spark, root, table, ckpt)
    assert sorted((r["dataset"], r["value"]) for r in out.collect()) == sorted(
        [("datasets/a", "u1"), ("datasets/a", "u1"), ("datasets/a", ""), ("datasets/b", "u2")])
    assert out.where(F.col("value").isNull()).count() == 0
