"""Fetching HTTP responses for a table of requests on the executors.

Each task sends the requests of its partition through a transport and
keeps the status and body of every response.  The transport is any
picklable callable taking the request row as a dict and returning
``(status, body)``; it is created on the executors, so a connection pool is
opened once per task.  An exception from the transport is retried a few
times before the task fails (and Spark retries the task).  An API that
answers differently per call should have its responses stored (see
:func:`tidewater.plans.users.run_user_ingestion`) before any branching on
them, so a retried task does not change what later steps see.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

Transport = Callable[[dict], tuple]


class UrlTransport:
    """GET the URL held in a request column and return ``(status, body)``."""

    def __init__(self, url_column: str = "url", timeout: float = 30.0):
        self.url_column = url_column
        self.timeout = timeout

    def __call__(self, request: dict) -> tuple:
        try:
            with urllib.request.urlopen(request[self.url_column], timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def fetch_responses(requests: DataFrame, transport: Transport, max_attempts: int = 3,
                    backoff_seconds: float = 0.5, concurrency: int = 8) -> DataFrame:
    """Every request row with the ``status`` and ``body`` of its response.

    A task keeps up to ``concurrency`` requests under way, since it mostly
    waits; the transport must allow calls from several threads."""
    schema = requests.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{schema}, status int, body string"

    def send(request: dict) -> tuple:
        for attempt in range(1, max_attempts + 1):
            try:
                status, body = transport(request)
                return int(status), body
            except OSError:
                if attempt == max_attempts:
                    raise
                time.sleep(backoff_seconds * attempt)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(concurrency) as pool:
            for pdf in batches:
                answers = list(pool.map(send, pdf.to_dict("records")))
                yield pdf.assign(status=pd.Series([a[0] for a in answers], index=pdf.index, dtype="int32"), body=[a[1] for a in answers])

    return requests.mapInPandas(fetch, out_schema)
