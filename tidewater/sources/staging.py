"""Staging intermediate tables between job steps, passed by reference.

A step writes its table under ``<base>/<run id>/<step id>/data_<uuid>.<fmt>``
on shared storage and hands the next step a small reference holding the
location and the schema, instead of the data.  CSV keeps a header and no
index column; JSON keeps NULL fields.  Reading back applies the recorded
schema, so types survive the text formats.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.sinks.csv import read_csv, write_csv

FORMATS = ("csv", "json")


@dataclass(frozen=True)
class StagedRef:
    """Where a staged table lives and what its schema is."""

    uri: str
    schema_json: str

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def fmt(self) -> str:
        return "csv" if self.uri.endswith("csv") else "json"


def stage(df: DataFrame, base: str, run_id: str, step_id: str, fmt: str = "csv") -> StagedRef:
    """Write ``df`` under a key unique to this call and return its reference."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    uri = f"{base.rstrip('/')}/{run_id}/{step_id}/data_{uuid.uuid4()}.{fmt}"
    if fmt == "csv":
        write_csv(df, uri, header=True, mode="errorifexists")
    else:
        df.write.mode("errorifexists").option("ignoreNullFields", "false").json(uri)
    return StagedRef(uri, df.schema.json())


def read_staged(spark: SparkSession, ref: StagedRef) -> DataFrame:
    """Read a staged table back with its recorded schema: CSV when the key
    ends in ``csv``, otherwise JSON."""
    if ref.fmt == "csv":
        return read_csv(spark, ref.uri, ref.schema, header=True)
    return spark.read.schema(ref.schema).option("mode", "FAILFAST").json(ref.uri)
