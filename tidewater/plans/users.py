"""The user ingestion job.

Fetched API responses are stored, parsed, and the first user of each
accepted response becomes one row of six strings (first and last name,
country, user name, password, e-mail) appended to the ``users`` table.
The rows are staged as headerless CSV on shared storage and bulk-loaded by
column position after a NOT NULL check; a failing load leaves the table as
it was.  Nothing is deduplicated: the table only grows.

The work has no shuffle: parsing, checking and staging are narrow
transformations of each partition of responses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import (USER_COLUMNS, USERS_SCHEMA, accepted_users, json_document,
                                         parse_user_responses)
from tidewater.functions.scrub import scrub_responses
from tidewater.session import workspace
from tidewater.sinks.csv import read_csv, write_csv
from tidewater.sinks.tables import bulk_load_csv, ensure_table, null_counts, write_table
from tidewater.sources.tables import read_table, spread

log = logging.getLogger(__name__)


def flatten_users(responses: DataFrame) -> DataFrame:
    """``request_id`` and the six user columns of every response whose status
    is OK and whose body is a JSON object with a non-empty ``results`` array."""
    parsed = parse_user_responses(responses, exact_numbers=True)
    return parsed.where("has_user").select("request_id", *USER_COLUMNS)


def response_rejects(responses: DataFrame) -> DataFrame:
    """``(request_id, status, reason)`` for every response the job would not load."""
    parsed = parse_user_responses(responses)
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "status", "reason")


def users_null_counts(responses: DataFrame) -> DataFrame:
    """For each users column, the parsed responses that would put a NULL in it."""
    return null_counts(flatten_users(responses), USER_COLUMNS)


def users_json(responses: DataFrame) -> DataFrame:
    """``(request_id, doc)``: each flattened user as a JSON object, nulls kept."""
    return flatten_users(responses).select("request_id", json_document(USER_COLUMNS).alias("doc"))


def stage_users_csv(users: DataFrame, path: str) -> str:
    """Write user rows as headerless CSV part files under ``path``."""
    return write_csv(users.select(*USER_COLUMNS), path, header=False)


def load_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staged users back by column position; a malformed line fails the read."""
    return read_csv(spark, path, USERS_SCHEMA, header=False)


def run_user_ingestion(spark: SparkSession, responses: DataFrame, users_path: str,
                       folder: str | None = None) -> DataFrame:
    """Append the first user of every accepted response to the table at ``users_path``.

    Creates the table if absent and keeps its rows; stores the fetched
    responses before parsing them; lists refused responses with their
    reason; stages the accepted rows as headerless CSV; checks NOT NULL on
    all six columns; then appends the staged rows.  Returns the table.
    """
    folder = folder or workspace(spark, "users")
    ensure_table(spark, users_path, USERS_SCHEMA)
    fetched = write_table(responses, f"{folder}/fetched")
    parsed = parse_user_responses(fetched)
    rejected = write_table(parsed.where(F.col("reason").isNotNull())
                           .select("request_id", "status", "reason"), f"{folder}/rejected")
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("user ingestion: %d responses refused; see %s/rejected", n_rejected, folder)
    staged = stage_users_csv(accepted_users(parsed), f"{folder}/staged_users")
    return bulk_load_csv(spark, staged, users_path, USERS_SCHEMA, USER_COLUMNS)


# Jobs over a folder of stored tables holding ``api_responses``.

def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "api_responses"))


def flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six user columns per response that carries a user."""
    return flatten_users(_responses(spark, folder))


def rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every response the ingestion would refuse, with its first reason."""
    return response_rejects(_responses(spark, folder))


def not_null_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL violations per users column."""
    return users_null_counts(_responses(spark, folder))


def json_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each flattened user as one JSON object text."""
    return users_json(_responses(spark, folder))


def ingestion_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion job end to end into a new users table."""
    out = workspace(spark, "users")
    return run_user_ingestion(spark, _responses(spark, folder), f"{out}/users", out)


def csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted users staged as headerless CSV in a fresh folder and read back by position."""
    parsed = parse_user_responses(_responses(spark, folder))
    path = stage_users_csv(accepted_users(parsed), f"{workspace(spark, 'users-csv')}/staged")
    return load_users_csv(spark, path)


def users_by_country(responses: DataFrame) -> DataFrame:
    """Accepted users per country, as sent, and day of the fetch: a sudden gap
    or jump shows a faulty ingestion."""
    accepted = parse_user_responses(responses).where("reason is null")
    return accepted.groupBy("country", F.to_date("requested_at").alias("ingestion_day")).agg(
        F.count(F.lit(1)).alias("users"))


def users_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """The users-by-country report over the stored responses."""
    return users_by_country(_responses(spark, folder))


def distinct_users(responses: DataFrame) -> DataFrame:
    """Each distinct accepted user once, with its number of loads and when it
    was first and last fetched.  Users that differ in any value stay apart."""
    accepted = parse_user_responses(responses).where("reason is null")
    return accepted.groupBy(*USER_COLUMNS).agg(
        F.count(F.lit(1)).alias("loads"), F.min("requested_at").alias("first_loaded_at"),
        F.max("requested_at").alias("last_loaded_at"))


def distinct_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct users among the stored responses."""
    return distinct_users(_responses(spark, folder))


def scrubbed_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored responses without login secrets, written as a table that can
    be kept for replays and shared."""
    scrubbed = scrub_responses(_responses(spark, folder).select("request_id", "requested_at", "status", "body"))
    return write_table(scrubbed, f"{workspace(spark, 'scrubbed-responses')}/api_responses")
