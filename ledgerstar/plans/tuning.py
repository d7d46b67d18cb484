"""Learning scorecard parameters from the fraud labels.

``tune_high_value_threshold`` scans every candidate amount: the valid fraud-capable
rows are counted per distinct amount, running totals in descending amount order
give flagged rows and true positives at each cut, and the best F1 is picked with a
distributed top-1.  No step holds all amounts in one task.

``fit_scorecard_weights`` reduces the ledger to the 16 signal combinations with
their row and fraud counts, fits a weighted logistic regression on those rows with
Spark ML, turns the coefficients into integer weights summing to 100, and picks the
tier floors from precision and recall of the refitted scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.numeric import pct_or_null
from ledgerstar.operators.dimensions import RISK_SIGNALS
from ledgerstar.operators.facts import SIGNAL_COLUMNS
from ledgerstar.operators.running import running_totals
from ledgerstar.session import checkpoint_dir


def tune_high_value_threshold(valid: DataFrame) -> DataFrame:
    """The amount threshold that maximises F1 on fraud-capable transactions."""
    training = valid.where(F.col("is_fraud_capable"))
    checkpoint_dir(valid.sparkSession)
    # one row per distinct amount, stored once; the fraud total comes from it
    per_amount = (
        training.groupBy("amount")
        .agg(F.count("*").alias("rows"), F.count_if("is_fraud").alias("frauds"))
        .checkpoint(eager=True)
    )
    frauds = per_amount.select(F.coalesce(F.sum("frauds"), F.lit(0))).scalar()
    cumulative = running_totals(per_amount, F.desc("amount"), "amount", ["rows", "frauds"])
    scored = cumulative.select(
        F.col("amount").alias("threshold"),
        F.col("rows_running").alias("flagged"),
        F.col("frauds_running").alias("true_positives"),
        F.coalesce(
            (F.lit(2.0) * F.col("frauds_running")) / (F.col("rows_running") + frauds), F.lit(0.0)
        ).alias("f1"),
    )
    best = scored.orderBy(F.desc("f1"), F.asc("threshold")).limit(1).withColumn("_frauds", frauds)
    return best.select(
        F.col("threshold").cast("decimal(18,2)").alias("threshold"),
        F.col("flagged").cast("long").alias("flagged"),
        F.col("true_positives").cast("long").alias("true_positives"),
        pct_or_null("true_positives", "flagged", 2).alias("precision_pct"),
        pct_or_null("true_positives", "_frauds", 2).alias("recall_pct"),
        "f1",
    )


def _combination_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy(*SIGNAL_COLUMNS).agg(
        F.count("*").alias("rows"), F.count_if("is_fraud").alias("frauds")
    )


def fit_scorecard_weights(scored: DataFrame, total_weight: int = 100, max_iter: int = 100) -> DataFrame:
    """Fitted signal weights and tier floors, one row per parameter.

    Columns: ``parameter`` (weight or tier_floor), ``name`` (signal code or tier),
    ``value`` (integer weight or score floor) and ``evidence`` (the fitted
    coefficient for a weight, the precision in percent at the floor for a tier).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    checkpoint_dir(scored.sparkSession)
    # 16 rows at most; stored so the fit and the tier floors read the ledger once
    combos = _combination_counts(scored).checkpoint(eager=True)
    features = [F.col(c).cast("double").alias(c) for c in SIGNAL_COLUMNS]
    labelled = combos.select(*features, F.lit(1.0).alias("label"), F.col("frauds").cast("double").alias("weight")).unionByName(
        combos.select(*features, F.lit(0.0).alias("label"), (F.col("rows") - F.col("frauds")).cast("double").alias("weight"))
    ).where(F.col("weight") > 0)
    assembled = VectorAssembler(inputCols=list(SIGNAL_COLUMNS), outputCol="features").transform(labelled)
    model = LogisticRegression(weightCol="weight", maxIter=max_iter, regParam=0.0).fit(assembled)
    coefficients = [float(c) for c in model.coefficients]
    positive = [max(c, 0.0) for c in coefficients]
    scale = sum(positive)
    weights = [round(total_weight * p / scale) if scale > 0 else total_weight // len(positive) for p in positive]

    spark = scored.sparkSession
    weight_rows = spark.createDataFrame(
        [(code, int(w), c) for (code, _, _), w, c in zip(RISK_SIGNALS, weights, coefficients)],
        "name string, weight int, coefficient double",
    )
    score = sum((F.when(F.col(col), F.lit(w)).otherwise(F.lit(0)) for col, w in zip(SIGNAL_COLUMNS, weights)), F.lit(0))
    per_score = combos.groupBy(score.alias("score")).agg(F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"))
    at_or_above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    curve = per_score.select(
        "score",
        F.sum("rows").over(at_or_above).alias("flagged"),
        F.sum("frauds").over(at_or_above).alias("caught"),
        F.sum("frauds").over(everything).alias("all_frauds"),
    ).where(F.col("score") > 0)

    def f_beta(beta: float):
        b2 = beta * beta
        return ((1 + b2) * F.col("caught")) / (F.col("flagged") + b2 * F.col("all_frauds"))

    def floor_of(name: str, metric):
        best = curve.withColumn("_m", metric).orderBy(F.desc("_m"), F.desc("score")).limit(1)
        return best.select(
            F.lit("tier_floor").alias("parameter"),
            F.lit(name).alias("name"),
            F.col("score").cast("int").alias("value"),
            pct_or_null("caught", "flagged", 2).alias("evidence"),
        )

    low = curve.orderBy("score").limit(1).select(
        F.lit("tier_floor").alias("parameter"),
        F.lit("LOW").alias("name"),
        F.col("score").cast("int").alias("value"),
        pct_or_null("caught", "flagged", 2).alias("evidence"),
    )
    return (
        weight_rows.select(
            F.lit("weight").alias("parameter"), "name", F.col("weight").alias("value"), F.col("coefficient").alias("evidence")
        )
        .unionByName(low)
        .unionByName(floor_of("MEDIUM", f_beta(2.0)))
        .unionByName(floor_of("HIGH", f_beta(1.0)))
    )
