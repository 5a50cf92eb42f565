"""Filters, projections, renames and the ordered preview."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_min_amount(df: DataFrame, min_amount=150, column: str = "amount") -> DataFrame:
    """Keep whole rows whose amount is strictly above ``min_amount``.

    Rows at the boundary and rows with a NULL amount are dropped.  The
    predicate is a plain comparison, so Catalyst pushes it into a Parquet
    scan when the column comes straight from one.
    """
    return df.where(F.col(column) > F.lit(min_amount))


def project_columns(df: DataFrame, columns: Sequence[str], alias: str | None = None) -> DataFrame:
    """Select ``columns`` in order; names may be qualified by ``alias``."""
    source = df.alias(alias) if alias else df
    return source.select(*[F.col(c) for c in columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-cased column names collide: {df.columns}")
    return df.toDF(*lowered)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns from a mapping of old name to new name."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are absent: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def preview_rows(df: DataFrame, n: int = 2, order_by: str = "order_id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` ascending, NULLs last.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most ``n`` rows per partition, so no full sort happens.
    """
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
