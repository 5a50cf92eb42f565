"""User ingestion as a stream of stored API responses.

Response files (JSON lines with ``request_id, requested_at, status, body``)
are consumed oldest first.  Each micro-batch writes its accepted users and
its refused responses into folders named after the batch id, overwriting
them if Spark replays the batch, so every accepted response adds exactly
one row however often the stream is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import USER_COLUMNS, accepted_users, parse_user_responses
from tidewater.sinks.tables import check_not_null
from tidewater.streaming.versions import version_path

RESPONSE_SCHEMA = "request_id bigint, requested_at timestamp_ntz, status int, body string"


def response_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(RESPONSE_SCHEMA).option("maxFileAge", "36500d")
              .option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing_root)


def run_user_stream(spark: SparkSession, landing_root: str, state_dir: str, checkpoint_path: str,
                    files_per_batch: int | None = None) -> dict:
    """Consume every stored response not yet ingested, then stop.

    ``state_dir/users`` gains one folder of accepted rows per batch and
    ``state_dir/rejected`` one folder of ``(request_id, status, reason)``.
    Returns both tables.
    """
    users_dir, rejected_dir = f"{state_dir}/users", f"{state_dir}/rejected"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_user_responses(batch).persist()
        try:
            accepted = accepted_users(parsed)
            check_not_null(accepted, USER_COLUMNS)
            accepted.write.mode("overwrite").parquet(version_path(users_dir, batch_id))
            (parsed.where(F.col("reason").isNotNull()).select("request_id", "status", "reason")
             .write.mode("overwrite").parquet(version_path(rejected_dir, batch_id)))
        finally:
            parsed.unpersist()

    query = (response_stream(spark, landing_root, files_per_batch).writeStream
             .foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = ", ".join(f"{c} string" for c in USER_COLUMNS)
    users = (spark.read.schema(schema).parquet(users_dir) if _has_files(spark, users_dir)
             else spark.createDataFrame([], schema))
    return {"users": users.select(*USER_COLUMNS), "rejected_dir": rejected_dir}


def _has_files(spark: SparkSession, folder: str) -> bool:
    from tidewater.streaming.versions import committed_versions
    return bool(committed_versions(spark, folder))
