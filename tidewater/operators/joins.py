"""Joins of a large fact table to a dimension or an aggregate.

The join keys of the orders job are customer ids (and file names, and
order ids), and one key can own a large share of all rows.  A shuffle join
would send all of that key's rows to one task, so the smaller side is
broadcast when its rows and bytes are checked to be few; otherwise the
shuffle join salts the hot keys, found by exact counts, over many tasks.
Adaptive execution's skew splitting (``spark.sql.adaptive.skewJoin``) stays
on as a second line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest dimension, in rows and in bytes, that is shipped whole to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: A key with more fact rows than this is split across salt buckets.
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_SALT_BUCKETS = 64


def _value_bytes(field: T.StructField):
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        size = F.octet_length(F.col(f"`{field.name}`"))
    elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(F.to_json(F.struct(F.col(f"`{field.name}`"))))
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + F.lit(16)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of values.

    One aggregate: every task sends two numbers, whatever the side's size.
    """
    row_bytes = F.lit(0).cast("bigint")
    for field in df.schema.fields:
        row_bytes = row_bytes + _value_bytes(field)
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   broadcast: bool | None = None, hot_rows: int = DEFAULT_HOT_ROWS,
                   buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on columns ``on`` (NULL keys never match).

    ``how`` is ``inner`` or ``left``.  ``broadcast`` forces the strategy;
    by default the dimension is broadcast when ``fits_broadcast`` says so.
    Otherwise the fact keys are counted exactly (a partial aggregate) and
    keys with more than ``hot_rows`` rows are salted, see :func:`salted_join`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    on = list(on)
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        return fact.join(F.broadcast(dim), on, how)
    hot = (fact.where(_keyed(on)).groupBy(*on).count()
           .where(F.col("count") > F.lit(hot_rows)).select(*on))
    return salted_join(fact, dim, on, how, hot, buckets)


def _keyed(on):
    keyed = F.lit(True)
    for c in on:
        keyed = keyed & F.col(c).isNotNull()
    return keyed


def salted_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str, hot_keys: DataFrame,
                buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Shuffle join of ``fact`` to ``dim`` with the keys in ``hot_keys`` split.

    The hot keys (at most ``total rows / hot_rows`` of them) tag the fact
    rows of those keys with a salt spread over ``buckets`` values, while each
    ``dim`` row of a hot key is repeated once per salt; every other key keeps
    salt 0.  The join on ``(key, salt)`` then spreads any single key over
    ``buckets`` tasks, even one that owns a third of the table.  Fact rows
    with a NULL key are salted as well, so that a mass of them spreads too.
    The salt is a hash of the row's own values: a task that runs again gives
    every row the same salt.
    """
    on = list(on)
    tagged = hot_keys.select(*on).withColumn("_hot", F.lit(True))
    if fits_broadcast(tagged):
        tagged = F.broadcast(tagged)
    row_hash = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), F.lit(buckets))
    fact_salted = (fact.join(tagged, on, "left")
                   .withColumn("_salt", F.when(F.col("_hot") | ~_keyed(on), row_hash).otherwise(F.lit(0)))
                   .drop("_hot"))
    dim_salted = (dim.join(tagged, on, "left")
                  .withColumn("_salt", F.explode(
                      F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                      .otherwise(F.array(F.lit(0))).cast("array<bigint>")))
                  .drop("_hot"))
    return fact_salted.join(dim_salted, on + ["_salt"], how).drop("_salt")


def salted_left_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], weight_col: str,
                     hot_rows: int = DEFAULT_HOT_ROWS,
                     buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Left-join ``fact`` to ``dim`` (one row per key), where ``dim[weight_col]``
    already holds each key's number of fact rows, so hot keys need no extra
    count; see :func:`salted_join`."""
    hot = dim.where(F.col(weight_col) > F.lit(hot_rows)).select(*on)
    return salted_join(fact, dim, on, "left", hot, buckets)
