"""Tables partitioned by a hash of their key, so that a merge rewrites a part of them.

The partition column is named after the number of partitions, which therefore
cannot be mistaken later.  Rows without a key have a partition of their own:
they never match, so merging adds to it and rewrites nothing there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import upsert
from tidewater.session import materialize_table

_PREFIX = "_part_of_"


def _place(df: DataFrame, key: str, column: str) -> DataFrame:
    parts = int(column.removeprefix(_PREFIX))
    return df.withColumn(column, F.coalesce(F.pmod(F.xxhash64(key), F.lit(parts)), F.lit(parts)).cast("int"))


def write_partitioned(df: DataFrame, path: str, key: str, parts: int = 64) -> DataFrame:
    """Store ``df`` at ``path``, a new folder, in ``parts`` partitions by a hash of ``key``."""
    column = f"{_PREFIX}{parts}"
    # Rebalancing splits a partition that holds far more rows than others.
    _place(df, key, column).hint("rebalance", column).write.partitionBy(column).parquet(path)
    return read_partitioned(df.sparkSession, path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` without its partition column."""
    table = spark.read.parquet(path)
    return table.drop(*[c for c in table.columns if c.startswith(_PREFIX)])


def upsert_partitioned(spark: SparkSession, path: str, source: DataFrame, key: str,
                       update_columns: Sequence[str], mode: str = "update") -> DataFrame:
    """Merge ``source`` into the table at ``path`` (see :func:`tidewater.operators.merge.upsert`),
    rewriting only the partitions that its keys fall into.

    The new partitions are stored before they replace the old ones, so a merge
    that fails half-way can be run again.  One writer at a time.
    """
    table = spark.read.parquet(path)
    column = next(c for c in table.columns if c.startswith(_PREFIX))
    source = materialize_table(_place(source.select(*[c for c in table.columns if c != column]), key, column), "merge-source")
    keyed = source.where(F.col(key).isNotNull())
    touched = [r[0] for r in keyed.select(column).distinct().collect()]
    merged = upsert(table.where(F.col(column).isin(touched)).drop(column), keyed.drop(column), key, update_columns, mode)
    ready = materialize_table(_place(merged, key, column), "merged-partitions")
    (ready.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    source.where(F.col(key).isNull()).write.mode("append").partitionBy(column).parquet(path)
    return read_partitioned(spark, path)
