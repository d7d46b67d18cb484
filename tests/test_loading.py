"""Loading by column name: case, order, extra columns, defaults and failures."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import delivery, raw_frame
from ledgerstar.schemas import RAW_TRANSACTIONS
from ledgerstar.sources.warehouse import conform_by_name, spec_from_schema

LOAD = "2024-03-01 00:00:00"


def test_reordered_upper_case_columns_give_the_same_rows(spark):
    raw = raw_frame(spark, [delivery(1), delivery(2, type_code=None)])
    shuffled = raw.select(*[F.col(c).alias(c.upper()) for c in reversed(raw.columns)], F.lit("x").alias("EXTRA_NOTE"))
    conformed = conform_by_name(shuffled, spec_from_schema("raw_transactions", RAW_TRANSACTIONS))
    assert conformed.columns == raw.columns
    assert sorted(conformed.collect()) == sorted(raw.collect())


def test_names_differing_only_by_case_fail(spark):
    rows = spark.createDataFrame([(1, 2)], "x int, y int").toDF("STEP", "step")
    with pytest.raises(ValueError, match="differ only by case"):
        conform_by_name(rows, spec_from_schema("raw_transactions", RAW_TRANSACTIONS))
