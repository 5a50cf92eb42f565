"""CSV text that round-trips every string exactly and can be read in parts.

Spark's CSV defaults trim outer spaces on write, read an empty field as
NULL and split values that hold a line break.  These options keep outer
spaces, write quotes doubled and mark NULL as ``\\N``, so an empty string
stays an empty string.  Inside values a line feed is written as ``\\n``, a
carriage return as ``\\r`` and a backslash as ``\\b``: every line of a file is
one row, so several tasks share a large file, and no value looks like NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

ROUNDTRIP_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


#: Characters of a value and what stands for them in a file; a backslash comes first on write and last on read.
CODES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _replace(column, pairs):
    for old, new in pairs:
        column = F.replace(column, F.lit(old), F.lit(new))
    return column


#: Characters of a value and what stands for them in a file; a backslash comes first on write and last on read.
CODES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))


def _replace(column, pairs):
    for old, new in pairs:
        column = F.replace(column, F.lit(old), F.lit(new))
    return column


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV part files under ``path``; returns ``path``."""
    # Readers skip blank lines, which a single unquoted column could produce.
    (_texts(df, lambda c: _replace(c, CODES)).write.mode(mode).options(**ROUNDTRIP_OPTIONS)
     .option("quoteAll", str(len(df.columns) == 1).lower())
     .option("header", str(header).lower()).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
             failfast: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv`, assigning ``schema`` by column
    position; a malformed line fails the whole read when ``failfast``."""
    rows = (spark.read.options(**ROUNDTRIP_OPTIONS)
            .option("header", str(header).lower())
            .option("mode", "FAILFAST" if failfast else "PERMISSIVE")
            .schema(schema).csv(path))
    return _texts(rows, lambda c: _replace(c, [(code, char) for char, code in reversed(CODES)]))
