"""Round trips of pages through archives, read in ranges of any size."""

from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest

from tidewater.llm.warc import digest_of, read_archives, write_archives


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(4)
    bodies = ["", "<p>é</p>", "\x1f\x08 binary-like \u008b", "x\r\n\r\nWARC/1.1\r\n"] + [
        "".join(rng.choices("abc<>\n", k=rng.choice([50, 9000]))) for _ in range(30)]
    return [(i, rng.choice([None, "http://a/b", "http://c/\nd"]), rng.choice(bodies + [None])) for i in range(200)]


@pytest.mark.parametrize("range_bytes", [700, 10_000, 1 << 25])
def test_round_trip(spark, scratch_dir, pages, range_bytes):
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    files = write_archives(df, f"file://{scratch_dir}/warc")
    got = read_archives(files, f"file://{scratch_dir}/warc", range_bytes=range_bytes).collect()
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    assert len(got) == len(pages)
    for r in got:
        i = int(r.record_id[10:-1])
        body = (pages[i][2] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), digest_of(body))
        own = first[body.decode()]
        assert (r.record_type, r.refers_to) == (("response", None) if own == i else ("revisit", f"<urn:page:{own}>"))
        assert r.payload == (body if own == i else None)


def test_archives_are_plain_gzip_and_small_payloads_do_not_revisit(spark, scratch_dir):
    df = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, None, None)], "page_id bigint, url string, html string")
    files = write_archives(df, scratch_dir, min_bytes=2)
    text = b"".join(gzip.decompress((Path(scratch_dir) / r.file).read_bytes()) for r in files.collect())
    assert text.count(b"WARC-Type: response") == 3 and b"revisit" not in text
    assert read_archives(write_archives(df.limit(0), scratch_dir), scratch_dir).count() == 0
