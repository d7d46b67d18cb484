"""Cleaning of delivered codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(code) -> Column:
    """Leading and trailing white space removed, then upper-cased; NULL stays NULL."""
    code = F.col(code) if isinstance(code, str) else code
    return F.upper(F.btrim(code, F.lit(" \t\n\v\f\r")))
