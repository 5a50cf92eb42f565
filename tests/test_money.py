"""Exact means: rounded once, half away from zero, from the exact sum and count."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.money import mean_half_away

CENTS = st.integers(min_value=-10 ** 14, max_value=10 ** 14)
COUNTS = st.integers(min_value=0, max_value=10 ** 9)


def expected(total: Decimal, n: int, scale: int):
    if n == 0:
        return None
    q = Decimal(1).scaleb(-scale)
    # ROUND_HALF_UP on Decimal rounds halves away from zero.
    return (total / Decimal(n)).quantize(q, rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(CENTS, COUNTS), min_size=1, max_size=20))
def test_mean_matches_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(c).scaleb(-2), n) for c, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(28,2), n long")
    got = df.select("total", "n", mean_half_away(F.col("total"), F.col("n"), 6, "decimal(22,6)").alias("m6"),
                    mean_half_away(F.col("total"), F.col("n"), 0, "decimal(38,0)").alias("m0")).collect()
    for r in got:
        assert r["m6"] == expected(r["total"], r["n"], 6)
        assert r["m0"] == expected(r["total"], r["n"], 0)


def test_a_large_group_just_below_a_half_rounds_down(spark):
    # 30,001 amounts whose exact mean is 250.49999...; rounding to six places first would give 250.500000 and then 251.
    n = 30001
    total = Decimal(250) * n + Decimal("0.5") * n - Decimal("0.01")
    df = spark.createDataFrame([(total, n)], "total decimal(28,2), n long")
    row = df.select(mean_half_away(F.col("total"), F.col("n"), 0, "decimal(38,0)").alias("m")).first()
    assert row["m"] == Decimal(250)
