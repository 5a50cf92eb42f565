"""Reading stored tables by name, by path or over JDBC.

A stored table is read as a DataFrame; the scan is split into many tasks
(one per file block for Parquet, one per key range for JDBC), and filters
and projections applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (or a temporary view)."""
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a database table, split into ``num_partitions`` key ranges when a
    numeric ``partition_column`` and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    return reader.load()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) before CPU-heavy parsing.

    A small table stored as a few large row groups is read by a few tasks
    only; a round-robin repartition then lets every core parse.  A large
    table already has far more splits than cores and is returned unchanged,
    so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
