"""Removing login secrets from stored API responses."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECRET_KEYS = ("password", "salt", "md5", "sha1", "sha256")


def _no_number(text: str):
    raise ValueError(f"not a JSON number: {text}")


def scrub_body(body: str | None) -> tuple[str | None, int | None]:
    """``body`` without the secrets of any user's login, and how many keys were removed.

    Everything else keeps its value; numbers keep their digits.  A body that is
    not one valid JSON object may hide secrets anywhere, so it gives (None, None).
    A key that an object repeats counts once, with its last value.
    """
    mark = uuid.uuid4().hex
    number = lambda text: mark + text
    try:
        found = json.loads(body or "", parse_float=number, parse_int=number, parse_constant=_no_number)
        if not isinstance(found, dict):
            return None, None
        removed = 0
        results = found.get("results")
        for user in results if isinstance(results, list) else []:
            login = user.get("login") if isinstance(user, dict) else None
            for key in SECRET_KEYS if isinstance(login, dict) else ():
                if key in login:
                    del login[key]
                    removed += 1
        return re.sub(f'"{mark}([^"]*)"', r"\1", json.dumps(found)), removed
    except (ValueError, RecursionError):
        return None, None


def scrub_responses(responses: DataFrame) -> DataFrame:
    """Every response with its ``body`` scrubbed and the number of keys ``removed``."""
    kept = [c for c in responses.columns if c not in ("body", "removed")]

    @F.pandas_udf("body string, removed int")
    def scrubbed(bodies: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in bodies:
            cleaned = [scrub_body(body) for body in batch]
            yield pd.DataFrame({"body": [body for body, _ in cleaned],
                                "removed": pd.array([removed for _, removed in cleaned], dtype="Int32")})

    return responses.withColumn("_scrubbed", scrubbed("body")).select(*kept, "_scrubbed.body", "_scrubbed.removed")
