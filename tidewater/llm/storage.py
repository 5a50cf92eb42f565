"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import materialize_table

#: Spark removes a job's shuffle files as soon as the job ends when this is on.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the stored table.

    The shuffle files behind it are released at once, so a job of several
    steps needs the disk of its largest step, not of all of them together.
    """
    conf = df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES, "false")
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        return materialize_table(df, label)
    finally:
        conf.set(RELEASE_SHUFFLES, before)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
