"""Distributed algorithms against brute force on the same rows."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerstar.functions.numeric import div_half_up
from ledgerstar.operators.running import running_totals


def test_half_up_division_matches_decimal_arithmetic(spark):
    cases = [(1, 3), (2, 3), (5, 8), (-5, 8), (1, 6), (200, 3), (12345678901, 7), (7, -2), (0, 5), (3, 0)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(div_half_up("n", "d", 4)).collect()]
    want = [None if d == 0 else (Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) for n, d in cases]
    assert got == want


def _half_up_cents(value):
    return Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _ranks(values):
    return sorted(values)


def test_grouped_running_totals_when_groups_span_partitions(spark):
    rows = [(g, v, (v * 7 + g) % 5 + 1) for g in (1, 2) for v in range(400)]
    df = spark.createDataFrame(rows, "g int, v int, n long")
    got = running_totals(df, F.col("v"), "v", ["n"], partitions=7, group=["g"]).toPandas()
    want = pd.DataFrame(rows, columns=["g", "v", "n"]).sort_values(["g", "v"])
    want["n_running"] = want.groupby("g")["n"].cumsum()
    want["n_total"] = want.groupby("g")["n"].transform("sum")
    merged = got.merge(want, on=["g", "v"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["n_running"] == merged["n_running_want"]).all()
    assert (merged["n_total"] == merged["n_total_want"]).all()
