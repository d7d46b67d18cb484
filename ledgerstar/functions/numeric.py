"""Exact decimal ratios with half-up rounding.

Spark's decimal division keeps a limited number of fraction digits and then
``round`` rounds a second time, which can move a value that sits just below a
half-way point.  These helpers divide whole numbers with integer division, so the
single rounding step is exact however large the counts grow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def div_half_up_sql(numerator: str, denominator: str, places: int, numerator_scale: int = 0) -> str:
    """SQL text for ``numerator / denominator`` rounded half away from zero.

    Both arguments are SQL expressions.  ``numerator`` may carry
    ``numerator_scale`` fraction digits (money has 2); ``denominator`` must be a
    whole number.  NULL when the denominator is 0 or NULL; type ``decimal(38, places)``.
    """
    num = f"CAST(({numerator}) * {10**numerator_scale} AS DECIMAL(38,0))"
    den = f"CAST(({denominator}) AS DECIMAL(38,0))"
    shift = places - numerator_scale
    if shift >= 0:
        top = f"abs({num}) * {2 * 10**shift} + abs({den})"
        bottom = f"abs({den}) * 2"
    else:
        top = f"abs({num}) * 2 + abs({den}) * {10 ** (-shift)}"
        bottom = f"abs({den}) * {2 * 10 ** (-shift)}"
    quotient = f"CAST((({top}) div ({bottom})) AS DECIMAL(38,0))"
    signed = f"CASE WHEN signum({num}) * signum({den}) < 0 THEN -{quotient} ELSE {quotient} END"
    return f"CASE WHEN {den} <> 0 THEN CAST(({signed}) / {10**places} AS DECIMAL(38,{places})) END"


def div_half_up(numerator: str, denominator: str, places: int, numerator_scale: int = 0) -> Column:
    """``numerator / denominator`` (SQL expressions) rounded half away from zero."""
    return F.expr(div_half_up_sql(numerator, denominator, places, numerator_scale))


def pct_half_up(part: str, whole: str, places: int) -> Column:
    """``100 * part / whole`` for whole-number counts, rounded half-up, as a decimal."""
    return div_half_up(f"({part}) * 100", whole, places)


def pct_or_null(part: str, whole: str, places: int) -> Column:
    """``pct_half_up`` as a double, NULL on a zero or NULL denominator."""
    return F.expr(f"CAST({div_half_up_sql(f'({part}) * 100', whole, places)} AS DOUBLE)")
