"""Loading CSV files with a header into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             options: dict | None = None) -> DataFrame:
    """Read every CSV file at ``path`` (a file, folder or glob) with a header.

    An explicit ``schema`` is preferred: it needs no extra pass over the data
    and cannot change with the content.  Without one, column types are
    inferred, which reads the files an extra time.
    """
    reader = spark.read.option("header", "true").option("escape", '"')
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
