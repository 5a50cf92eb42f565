"""The dataset consumer: a checkpointed file stream over every text dataset.

Each new file under the root is read once, its lines tagged with their
dataset and file, and appended to a Parquet table through Spark's file
sink, whose commit log together with the stream's checkpoint makes every
line land exactly once however often the consumer is stopped and started.
Files are taken in order of their commit (modification) time; a file
committed late is still picked up, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sinks.text import LINE_SEP
from tidewater.sources.paths import parent_folder, relative_path

#: Keep every file eligible however far its commit time lags the newest file.
MAX_FILE_AGE = "36500d"


def dataset_stream(spark: SparkSession, root: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Streaming ``(dataset, file_name, value)`` over every file below ``root``."""
    reader = (spark.readStream.format("text").option("lineSep", LINE_SEP)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.load(root)
    rel = relative_path(F.col("_metadata.file_path"), root)
    return df.select(parent_folder(rel).alias("dataset"), rel.alias("file_name"), "value")


def consume_dataset_updates(spark: SparkSession, root: str, table_path: str, checkpoint_path: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append the lines of every file not yet consumed to the table at
    ``table_path`` and stop when nothing new is left; returns the table."""
    query = (dataset_stream(spark, root, files_per_batch).writeStream
             .format("parquet").option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(table_path))
    query.awaitTermination()
    return spark.read.parquet(table_path)
