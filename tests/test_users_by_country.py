"""The users-by-country report on responses made up for the test."""

from __future__ import annotations

from datetime import date

from tidewater.plans.users import users_by_country


def test_counts_accepted_users_only(spark):
    body = ('{"results": [{"name": {"first": "F", "last": "L"}, "location": {"country": "%s"}, '
            '"login": {"username": "u", "password": "p"}, "email": "e"}]}')
    rows = [(200, "2024-01-01 23:59:59", body % "X"), (200, "2024-01-01 00:00:00", body % "X"),
            (200, "2024-01-02 00:00:00", body % "X"), (200, "2024-01-01 10:00:00", body % ""),
            (500, "2024-01-01 10:00:00", body % "X"), (200, "2024-01-01 10:00:00", "{}")]
    df = spark.createDataFrame(rows, "status int, at string, body string").selectExpr(
        "status", "cast(at as timestamp_ntz) as requested_at", "body")
    assert {tuple(r) for r in users_by_country(df).collect()} == {
        ("X", date(2024, 1, 1), 2), ("X", date(2024, 1, 2), 1), ("", date(2024, 1, 1), 1)}
