"""Bulk indexing of documents into a search index.

Documents are sent from the executors in batches through an injected
transport, each with an explicit id, so that a batch sent again (after a
transport error, or when Spark retries a task) overwrites the same
documents instead of adding copies.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def bulk_body(index_name: str, docs: list) -> str:
    """Newline-delimited bulk request: an action line with the id, then the document."""
    lines = []
    for doc_id, doc in docs:
        lines.append(json.dumps({"index": {"_index": index_name, "_id": doc_id}}))
        lines.append(doc)
    return "\n".join(lines) + "\n"


class HttpBulkTransport:
    """POST bulk requests to ``<base_url>/_bulk``."""

    def __init__(self, base_url: str, timeout: float = 60.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def bulk(self, index_name: str, docs: list) -> None:
        req = urllib.request.Request(f"{self.base_url}/_bulk",
                                     data=bulk_body(index_name, docs).encode("utf-8"),
                                     headers={"Content-Type": "application/x-ndjson"}, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            answer = json.loads(resp.read())
        if answer.get("errors"):
            raise OSError("bulk request reported item errors")


def index_documents(df: DataFrame, index_name: str, transport_factory: Callable[[], object],
                    id_col: str = "doc_id", doc_col: str = "doc", batch_size: int = 500,
                    max_attempts: int = 3, backoff_seconds: float = 0.5) -> DataFrame:
    """Send every ``(id, doc)`` row to ``index_name``; lazily returns one
    acknowledgement row per batch (write or count it to run the send).

    ``transport_factory`` builds, on each executor, an object with a
    ``bulk(index_name, [(id, doc), ...])`` method that raises on failure.  A
    failed batch is sent again, whole and with the same ids.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            pairs = list(zip(pdf[id_col].astype(str), pdf[doc_col]))
            for start in range(0, len(pairs), batch_size):
                chunk = pairs[start:start + batch_size]
                for attempt in range(1, max_attempts + 1):
                    try:
                        transport.bulk(index_name, chunk)
                        break
                    except OSError:
                        if attempt == max_attempts:
                            raise
                        time.sleep(backoff_seconds * attempt)
                yield pd.DataFrame({"index_name": [index_name], "first_id": [chunk[0][0]],
                                    "docs": [len(chunk)], "attempts": [attempt]})

    return (df.select(id_col, doc_col)
            .mapInPandas(send, "index_name string, first_id string, docs long, attempts int"))
