"""Text datasets: folders of immutable files, one record per line.

A producer publishes an update by writing new files into the dataset
folder; it never appends to a file in place, because a file-based stream
would not notice bytes added to a file it has already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Records are separated by a line feed only, so a carriage return inside a
#: record survives.
LINE_SEP = "\n"


def publish_update(df: DataFrame, dataset_dir: str, value_col: str = "value",
                   order_col: str | None = None, files: int = 1) -> None:
    """Write the records of one update as new files in ``dataset_dir``.

    With ``order_col`` the records are written in that order (one file when
    ``files`` is 1).  Existing files are left untouched.
    """
    out = df.select(F.col(value_col).alias("value"), *([order_col] if order_col else []))
    if order_col:
        out = out.repartition(files).sortWithinPartitions(order_col).select("value")
    elif files:
        out = out.repartition(files)
    out.write.mode("append").option("lineSep", LINE_SEP).text(dataset_dir)
