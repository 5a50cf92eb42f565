"""Helpers of the corpus tests."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, "doc_id bigint, text string")


@pytest.fixture
def peak_memory():
    """MB that a function of Arrow batches takes at most for 3.6 MB of text, in its column ``_text``."""
    rng = random.Random(5)
    known = ["".join(rng.choices("abcdehrst", k=rng.randrange(2, 9))) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"_text": [" ".join(rng.choices(known, k=400)) for _ in range(1500)]})

    def measure(task) -> float:
        assert sum(len(out) for out in task([batch.slice(0, 1)])) == 1  # loads what every task needs
        tracemalloc.start()
        try:
            assert sum(len(out) for out in task([batch])) == len(batch)
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()
    return measure
