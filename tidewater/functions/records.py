"""JSON records: parsing API response bodies and encoding rows as JSON.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``
(NULL for text that is not JSON), and fields are read by path from the
binary value, so the whole job stays inside the JVM with no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

import json
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

#: Columns of the users table and the path of each under the first result.
USER_FIELDS = [
    ("firstname", "$.name.first"),
    ("lastname", "$.name.last"),
    ("country", "$.location.country"),
    ("username", "$.login.username"),
    ("password", "$.login.password"),
    ("email", "$.email"),
]
USER_COLUMNS = [name for name, _ in USER_FIELDS]
USERS_SCHEMA = ", ".join(f"{c} string" for c in USER_COLUMNS)

#: Rejection reasons, in the order they are tested.
REASONS = ("status", "malformed", "no_results", "missing_field")

_JSON_WS = "[ \\t\\n\\r]*"


class _Number(str):
    """A JSON number as it is written."""


@F.pandas_udf(ArrayType(StringType()))
def number_texts(bodies: pd.Series) -> pd.Series:
    """For each user field of a body the number as written, or None if it is no number."""
    def texts(body):
        if body is None:
            return None
        user = json.loads(body, parse_int=_Number, parse_float=_Number)["results"][0]
        found = []
        for _, path in USER_FIELDS:
            value = user
            for key in path.split(".")[1:]:
                value = value.get(key) if isinstance(value, dict) else None
            found.append(str(value) if isinstance(value, _Number) else None)
        return found
    return bodies.map(texts, na_action=None)


def parse_user_responses(df: DataFrame, body: str = "body", status: str = "status",
                         ok_status: int = 200, exact_numbers: bool = False) -> DataFrame:
    """Add the parsed first user of every response and why it would be refused.

    Adds the six user columns (a missing or null field gives NULL; a number
    gives its JSON text), ``has_user`` (status OK and the body a JSON object
    with a non-empty ``results`` array) and ``reason`` (NULL when the
    response is accepted, else the first of ``REASONS`` that applies;
    ``missing_field`` covers a field that is missing, null or not a string).
    Of a repeated key the last value counts.  A number is given in Spark's
    notation unless ``exact_numbers`` asks for the text as sent, which reads
    the bodies that have one in Python.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(body)
    # Parsed as the first of two elements, the second a mark that no body can hold, so that text after the object is noticed.
    mark = uuid.uuid4().hex
    doc = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]')))
    is_object = ((F.size(F.try_variant_get(doc, "$", "array<variant>")) == 2)
                 & F.coalesce(F.try_variant_get(doc, "$[1]", "string") == mark, F.lit(False))
                 & text.rlike("^" + _JSON_WS + "\\{"))
    results = F.try_variant_get(doc, "$[0].results", "array<variant>")
    first = F.try_variant_get(doc, "$[0].results[0]", "variant")
    staged = df.withColumns({
        "_ok": F.col(status).eqNullSafe(ok_status),
        "_object": F.coalesce(is_object, F.lit(False)),
        "_first": first,
        "_n_results": F.size(results),
    })
    has_user = F.col("_ok") & F.col("_object") & F.coalesce(F.col("_n_results") > 0, F.lit(False))
    values = {}
    all_strings, numeric = F.lit(True), F.lit(False)
    for name, path in USER_FIELDS:
        raw = F.try_variant_get(F.col("_first"), path, "variant")
        values[name] = F.when(has_user, F.try_variant_get(F.col("_first"), path, "string"))
        kind = F.coalesce(F.schema_of_variant(raw), F.lit(""))
        all_strings = all_strings & (kind == F.lit("STRING"))
        numeric = numeric | kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    reason = (F.when(~F.col("_ok"), F.lit("status"))
              .when(~F.col("_object"), F.lit("malformed"))
              .when(~has_user, F.lit("no_results"))
              .when(~all_strings, F.lit("missing_field")))
    if exact_numbers:
        staged = staged.withColumn("_numbers", number_texts(F.when(has_user & numeric, text)))
        values = {name: F.coalesce(F.get("_numbers", F.lit(i)), value) for i, (name, value) in enumerate(values.items())}
    return (staged.withColumns(values)
            .withColumn("has_user", has_user)
            .withColumn("reason", reason)
            .drop("_ok", "_object", "_first", "_n_results", "_numbers"))


def accepted_users(parsed: DataFrame) -> DataFrame:
    """The six user columns of every accepted response."""
    return parsed.where(F.col("reason").isNull()).select(*USER_COLUMNS)


def json_document(columns: Sequence[str]) -> Column:
    """One JSON object text per row with the given columns as keys; NULL
    values are written as JSON null rather than dropped."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
