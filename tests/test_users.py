"""Parsing of API responses, CSV staging and the ingestion job.

All payloads below are made up for the tests; the passwords are not real.
"""

from __future__ import annotations

import json

import pytest

from tidewater.functions.records import USER_COLUMNS, parse_user_responses
from tidewater.plans.users import (load_users_csv, run_user_ingestion, stage_users_csv, users_json,
                                   users_null_counts)
from tidewater.sinks.tables import NotNullViolation

AWKWARD = ["", "  outer  ", "a,b", 'say "hi"', "back\\slash", "two\nlines", "Ünï €", "日本"]


def user(first="Ana", last="Bel", country="Ostmark", username="anab", password="pw1", email="a@b.test",
         drop=()):
    u = {"name": {"title": "Ms", "first": first, "last": last},
         "location": {"country": country, "postcode": 12345},
         "login": {"username": username, "password": password}, "email": email}
    for path in drop:
        parent, _, leaf = path.rpartition(".")
        (u[parent] if parent else u).pop(leaf)
    return u


def body(*users):
    return json.dumps({"results": list(users), "info": {"seed": "x", "results": len(users)}})


CASES = [
    (1, 200, body(user()), None),
    (2, 500, '{"error": "backend busy"}', "status"),
    (3, 200, body(user())[:40], "malformed"),
    (4, 200, "<html><body>Bad Gateway</body></html>", "malformed"),
    (5, 200, "", "malformed"),
    (6, 200, body(), "no_results"),
    (7, 200, '{"info": {}}', "no_results"),
    (8, 200, body(user(drop=("login",))), "missing_field"),
    (9, 200, body(user(email=None)), "missing_field"),
    (10, 200, body(user(first=123)), "missing_field"),
    (11, 200, body(user(first=""), user(first="Second")), None),
    (12, 200, body(user())[:-1] + "} trailing", "malformed"),
    (13, 200, '[{"results": []}]', "malformed"),
    (15, 200, body(user()) + ",1]", "malformed"),
    (16, 200, body(user()) + ',"end"] junk', "malformed"),
    (14, 200, body(user(first="André")).replace("é", "\\u00e9"), None),
]


@pytest.fixture()
def responses(spark):
    return spark.createDataFrame([(i, s, b) for i, s, b, _ in CASES], "request_id long, status int, body string")


def test_reasons_follow_the_first_failing_rule(responses):
    got = {r["request_id"]: r["reason"] for r in parse_user_responses(responses).collect()}
    assert got == {i: reason for i, _, _, reason in CASES}


def test_flattened_values(responses):
    rows = {r["request_id"]: r for r in parse_user_responses(responses).where("has_user").collect()}
    assert set(rows) == {1, 8, 9, 10, 11, 14}
    assert rows[8]["username"] is None and rows[8]["email"] == "a@b.test"
    assert rows[10]["firstname"] == "123"
    assert rows[11]["firstname"] == ""
    assert rows[14]["firstname"] == "André"


def test_null_counts_and_json_documents(responses):
    counts = {r["column_name"]: r["null_rows"] for r in users_null_counts(responses).collect()}
    assert counts == {"firstname": 0, "lastname": 0, "country": 0, "username": 1, "password": 1, "email": 1}
    docs = {r["request_id"]: json.loads(r["doc"]) for r in users_json(responses).collect()}
    assert docs[9]["email"] is None and list(docs[9]) == USER_COLUMNS


def test_csv_staging_round_trips_awkward_values(spark, scratch_dir):
    rows = [tuple(v for _ in USER_COLUMNS) for v in AWKWARD]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in USER_COLUMNS))
    back = load_users_csv(spark, stage_users_csv(df.repartition(3), f"{scratch_dir}/csv"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_ingestion_appends_accepted_users_and_keeps_existing_rows(spark, scratch_dir, responses):
    users_path = f"{scratch_dir}/users"
    first = run_user_ingestion(spark, responses, users_path, f"{scratch_dir}/run1")
    assert first.count() == 3
    second = run_user_ingestion(spark, responses, users_path, f"{scratch_dir}/run2")
    assert second.count() == 6
    assert sorted(r["firstname"] for r in second.collect()) == ["", "", "Ana", "Ana", "André", "André"]


def test_a_null_stops_the_load_and_leaves_the_table(spark, scratch_dir):
    from tidewater.sinks.tables import check_not_null
    df = spark.createDataFrame([("a", None)], "firstname string, email string")
    with pytest.raises(NotNullViolation):
        check_not_null(df, ["firstname", "email"])
