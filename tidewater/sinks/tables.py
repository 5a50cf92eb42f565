"""Typed tables stored as Parquet folders on shared storage.

A table is written whole into its own folder.  A job never overwrites a
folder it is reading from: a rewritten table goes to a new folder, so a task
retried after an executor loss always reads the same input.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tidewater.session import temporary_view

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, packed tightly since a job keeps
    several such tables, and return the stored table."""
    df.write.mode(mode).parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def replace_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Replace the table at ``path`` with an empty table of ``schema``.

    The next append then fills it from scratch: a full refresh.
    """
    return write_table(spark.createDataFrame([], schema), path)


def ensure_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Create an empty table of ``schema`` at ``path`` unless one exists; keep its rows."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def conform(df: DataFrame, schema: StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` of ``df`` in ``schema`` order, cast to its types;
    target columns not listed become NULL."""
    columns = list(columns) if columns is not None else [f.name for f in schema.fields]
    unknown = [c for c in columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the target table")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in columns
                       else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def append_columns(spark: SparkSession, df: DataFrame, path: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Append the listed columns of ``df`` to the table at ``path``, by name,
    converting each value to the table's column type.  Duplicates are kept."""
    schema = spark.read.parquet(path).schema
    conform(df, schema, columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)``, one row per column, from a single aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


class NotNullViolation(ValueError):
    """Raised when rows bound for a NOT NULL column hold NULL."""


def check_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise before any write when a NOT NULL column would receive a NULL."""
    bad = {r["column_name"]: r["null_rows"] for r in null_counts(df, columns).collect()
           if r["null_rows"]}
    if bad:
        raise NotNullViolation(f"NULL values bound for NOT NULL columns: {bad}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary table, dropped when the open run closes
    (see :func:`tidewater.session.run_storage`)."""
    temporary_view(df, name)
    return df


def bulk_load_csv(spark: SparkSession, csv_path: str, table_path: str, schema: StructType | str,
                  not_null: Sequence[str] = ()) -> DataFrame:
    """Append a headerless CSV folder to the table at ``table_path`` by column
    position.

    The files are parsed with ``schema`` in FAILFAST mode (a malformed line
    fails the load), ``not_null`` columns are checked in one aggregate, and
    only then are the rows appended; a failed load leaves the table as it was.
    """
    from tidewater.sinks.csv import read_csv
    rows = read_csv(spark, csv_path, schema, header=False)
    if not_null:
        check_not_null(rows, not_null)
    rows.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)
