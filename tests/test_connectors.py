"""HTTP fetch, bulk indexing and staging by reference, over local stand-ins."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from decimal import Decimal

from tidewater.sinks.search import bulk_body, index_documents
from tidewater.sources.http import fetch_responses
from tidewater.sources.staging import read_staged, stage


class FlakyApi:
    """Fails the first call for each request with a connection error, then answers."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request):
        marker = os.path.join(self.folder, str(request["request_id"]))
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise OSError("connection reset")
        return 200, json.dumps({"echo": request["url"]})


class FlakyIndex:
    """Keeps documents by id in files; the first attempt of every batch fails."""

    def __init__(self, folder):
        self.folder = folder

    def bulk(self, index_name, docs):
        key = "-".join(i for i, _ in docs)
        marker = os.path.join(self.folder, "attempt-" + key)
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise OSError("index busy")
        for doc_id, doc in docs:
            with open(os.path.join(self.folder, f"{index_name}.{doc_id}.json"), "w") as fh:
                fh.write(doc)


def test_fetch_retries_and_keeps_status_and_body(spark, scratch_dir):
    reqs = spark.createDataFrame([(i, f"https://api.example.test/{i}") for i in range(5)],
                                 "request_id long, url string")
    api = FlakyApi(scratch_dir)
    got = {r["request_id"]: (r["status"], json.loads(r["body"])["echo"])
           for r in fetch_responses(reqs, api, backoff_seconds=0).collect()}
    assert got == {i: (200, f"https://api.example.test/{i}") for i in range(5)}


def test_index_documents_retries_batches_under_the_same_ids(spark, scratch_dir):
    docs = spark.createDataFrame([(str(i), json.dumps({"n": i})) for i in range(7)], "doc_id string, doc string")
    folder = scratch_dir
    acks = index_documents(docs.coalesce(1), "users", lambda: FlakyIndex(folder), batch_size=3,
                           backoff_seconds=0).collect()
    assert sorted(a["docs"] for a in acks) == [1, 3, 3] and all(a["attempts"] == 2 for a in acks)
    stored = sorted(f for f in os.listdir(folder) if f.startswith("users."))
    assert stored == sorted(f"users.{i}.json" for i in range(7))


def test_bulk_body_pairs_action_and_document():
    lines = bulk_body("users", [("7", '{"a": 1}')]).splitlines()
    assert json.loads(lines[0]) == {"index": {"_index": "users", "_id": "7"}} and lines[1] == '{"a": 1}'


def test_staged_csv_and_json_round_trip(spark, scratch_dir):
    rows = [("a", "", None, Decimal("1.50"), dt.date(2021, 3, 4)),
            (" b,\"q\" ", "x\ny", "Ünï", None, None), ("a", "", None, Decimal("1.50"), dt.date(2021, 3, 4))]
    df = spark.createDataFrame(rows, "id string, s string, t string, amount decimal(18,2), d date")
    for fmt in ("csv", "json"):
        ref = stage(df, scratch_dir, "run-1", "step-a", fmt)
        assert ref.uri.startswith(f"{scratch_dir}/run-1/step-a/data_") and ref.uri.endswith("." + fmt)
        back = read_staged(spark, ref)
        assert back.schema == df.schema and sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
        assert stage(df, scratch_dir, "run-1", "step-a", fmt).uri != ref.uri


def test_requests_of_a_task_overlap(spark):
    def slow(request):
        time.sleep(0.2)
        return 200, str(request["id"])
    requests = spark.range(24).coalesce(1)
    fetch_responses(requests.limit(1), slow).collect()
    began = time.time()
    got = fetch_responses(requests, slow, concurrency=12).collect()
    assert [(r["id"], r["body"]) for r in got] == [(i, str(i)) for i in range(24)]
    assert time.time() - began < 24 * 0.2 / 2
