"""Reading text datasets: every line, or every file whole.

A dataset is a folder of immutable text files under a common root.  Rows
are tagged with the dataset folder and file name relative to the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.text import LINE_SEP
from tidewater.sources.paths import parent_folder, relative_path


def _tagged(df: DataFrame, root: str) -> DataFrame:
    rel = relative_path(F.col("_metadata.file_path"), root)
    return df.withColumn("file_name", rel).withColumn("dataset", parent_folder(rel))


def read_dataset_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(dataset, file_name, value)``: one row per line of every file below
    ``root``; empty lines are empty strings."""
    df = (spark.read.option("lineSep", LINE_SEP).option("recursiveFileLookup", "true")
          .text(root))
    return _tagged(df, root).select("dataset", "file_name", "value")


def read_dataset_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_name, dataset, text)``: each file below ``root`` whole, without
    the line feed that ends its last line."""
    df = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    text = F.regexp_replace(F.col("value"), "\n\\z", "")
    return _tagged(df, root).select("file_name", "dataset", text.alias("text"))
