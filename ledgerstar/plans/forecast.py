"""Forecasts of merchants' daily revenue.

Every forecast is the same quantile of the merchant's own recent days, those without
payments included.  Quantiles near the middle keep the absolute error small; among them,
the one is taken whose forecasts add up to the revenue that the merchants had before, so
that totals are right as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import calendar_date_of_step
from ledgerstar.plans.behaviour import merchant_payments
from ledgerstar.session import stored

FIRST_FORECAST_DAY = "2024-01-24"
FORECAST_DAYS = 7
#: Days before the first forecast day that are learnt from.
RECENT_DAYS = 28
#: Quantiles to choose from.
LEVELS = tuple(n / 20 for n in range(10, 20))


def merchant_forecasts(valid: DataFrame, first_day: str = FIRST_FORECAST_DAY) -> DataFrame:
    """``merchant_id, calendar_date, forecast_revenue, actual_revenue`` for every merchant
    with a payment before ``first_day`` and each of the ``FORECAST_DAYS`` from then on.

    A merchant's days count from its first payment.  One that had none in the recent days
    gets 0.  Payments from ``first_day`` on influence no forecast.
    """
    start = F.lit(first_day).cast("date")
    days = stored(
        merchant_payments(valid)
        .groupBy(F.col("dest_account_id").alias("merchant_id"), calendar_date_of_step("step").alias("calendar_date"))
        .agg(F.sum("amount").cast("decimal(28,2)").alias("revenue")),
        "merchant_days",
    )
    recent = F.col("calendar_date") >= F.date_sub(start, RECENT_DAYS)
    # at most RECENT_DAYS values a merchant
    known = days.where(F.col("calendar_date") < start).groupBy("merchant_id").agg(
        F.array_sort(F.collect_list(F.when(recent, F.col("revenue")))).alias("paid"),
        F.least(F.date_diff(start, F.min("calendar_date")), F.lit(RECENT_DAYS)).alias("days"),
    )

    def quantile(level: float):
        # days without payments come first
        place = F.ceil(F.col("days") * level) - F.col("days") + F.size("paid")
        return F.when(place > 0, F.get("paid", place.cast("int") - 1)).otherwise(0).cast("double")

    mean = F.aggregate("paid", F.lit(0.0), lambda total, paid: total + paid) / F.col("days")
    levels = stored(known.select("merchant_id", mean.alias("mean"), F.array(*[quantile(x) for x in LEVELS]).alias("levels")), "merchant_levels")
    before, *totals = levels.agg(F.sum("mean"), *[F.sum(F.get("levels", F.lit(i))) for i in range(len(LEVELS))]).first()
    chosen = min(range(len(LEVELS)), key=lambda i: abs(totals[i] - before)) if before else 0
    ahead = F.sequence(start, F.date_add(start, FORECAST_DAYS - 1))
    wanted = levels.select("merchant_id", F.explode(ahead).alias("calendar_date"), F.get("levels", F.lit(chosen)).alias("forecast_revenue"))
    actual = days.where(F.col("calendar_date") >= start)
    return wanted.join(actual, ["merchant_id", "calendar_date"], "left").select(
        "merchant_id", "calendar_date", "forecast_revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("actual_revenue")
    )
