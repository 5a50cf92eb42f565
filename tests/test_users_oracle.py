"""Each user ingestion job equals its DuckDB statement on small and dirty tables."""

from __future__ import annotations

import json

import pytest

from tidewater.plans import users
from tidewater.plans.reference_sql import reference_sql

from oracle import assert_same_rows, duckdb_rows

JOBS = {
    "user_payload_flatten": users.flatten_job,
    "user_response_rejects": users.rejects_job,
    "users_not_null_check": users.not_null_check_job,
    "accepted_users": users.ingestion_job,
    "distinct_users": users.distinct_users_job,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = data_dir / scale
    assert_same_rows(JOBS[name](spark, str(folder)), folder, reference_sql(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_roundtrip_keeps_every_value(spark, data_dir, scale):
    folder = data_dir / scale
    assert_same_rows(users.csv_roundtrip_job(spark, str(folder)), folder, reference_sql("accepted_users"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_documents_parse_to_the_flattened_values(spark, data_dir, scale):
    folder = data_dir / scale
    got = {r["request_id"]: json.loads(r["doc"])
           for r in users.json_documents_job(spark, str(folder)).collect()}
    want = {rid: json.loads(doc) for rid, doc in
            duckdb_rows(folder, reference_sql("users_json_documents"), ["request_id", "doc"])}
    assert got == want
    assert all(list(d) == ["firstname", "lastname", "country", "username", "password", "email"]
               for d in got.values())
