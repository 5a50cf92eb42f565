"""Secrets leave stored responses and everything else stays; all names and secrets are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

from tidewater.functions.scrub import SECRET_KEYS, scrub_responses
from tidewater.plans.users import scrubbed_responses_job

LOGIN = '{"username": "u", "password": "p", "salt": null, "md5": "1", "sha1": "", "sha256": {"a": 1}, "uuid": "x"}'


def test_every_login_is_scrubbed_and_the_rest_kept(spark):
    body = ' {"results": [{"login": %s, "n": 1.50, "big": 123456789012345678901234567890, "e": 1e999}, 7, {"login": %s}, {"login": "password"}],' \
           ' "password": "stays", "text": "\\u00e9\\ud800 \\"1\\"", "none": null, "empty": ""}\n' % (LOGIN, LOGIN)
    broken = [None, "", "<html>", body[:-3], body + "{}", "[1]", '{"a": NaN}', '{"a": ' + "[" * 100000]
    rows = [(0, body), (1, '{"results": null}'), (2, "{}")] + list(enumerate(broken, 3))
    once = scrub_responses(spark.createDataFrame(rows, "request_id int, body string"))
    got = {r.request_id: (r.body, r.removed) for r in once.collect()}

    exact = lambda text: json.loads(text, parse_float=Decimal)
    want = exact(body)
    for user in (want["results"][0], want["results"][2]):
        user["login"] = {"username": "u", "uuid": "x"}
    assert exact(got[0][0]) == want and got[0][1] == 2 * len(SECRET_KEYS)
    assert [got[i][1] for i in (1, 2)] == [0, 0]
    assert all(got[i] == (None, None) for i in range(3, len(rows)))
    assert {r.removed for r in scrub_responses(once).collect()} == {0, None}


def test_stored_responses_keep_their_rows(spark, data_dir):
    folder = str(data_dir / "odd")
    stored = spark.read.parquet(f"{folder}/api_responses.parquet").select("request_id", "requested_at", "status")
    scrubbed = scrubbed_responses_job(spark, folder)
    assert scrubbed.columns == ["request_id", "requested_at", "status", "body", "removed"]
    assert scrubbed.select(*stored.columns).exceptAll(stored).count() == 0 and scrubbed.count() == stored.count()
    assert scrubbed.where("removed > 0").count() > 0
