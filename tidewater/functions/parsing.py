"""Strict parsing of text fields as they arrive in landed CSV files.

Each function maps a string column to a typed column, giving NULL where the
text does not parse, so that callers can both convert and count faults in
one pass without raising in the middle of a distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A whole number as text: optional minus sign, then digits only.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
#: A month-first date as text: one- or two-digit month and day, four-digit year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
#: Spark datetime pattern matching US_DATE_PATTERN.
US_DATE_FORMAT = "M/d/yyyy"


def blank_to_null(c: Column) -> Column:
    """Empty text counts as missing."""
    return F.when(c != "", c)


def whole_number(c: Column) -> Column:
    """The text as a bigint when it is a whole number that fits, else NULL."""
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def us_date(c: Column, fmt: str = US_DATE_FORMAT, pattern: str = US_DATE_PATTERN) -> Column:
    """The text as a date when it is a real calendar date in ``M/d/yyyy`` form, else NULL."""
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def fails(text: Column, parsed: Column) -> Column:
    """True where text is present but did not parse."""
    return text.isNotNull() & parsed.isNull()
