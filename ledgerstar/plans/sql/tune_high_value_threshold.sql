-- tune_high_value_threshold: appended to star_views.sql
, training AS (SELECT amount, is_fraud FROM v WHERE is_fraud_capable)
, per_amount AS (SELECT amount, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS f FROM training GROUP BY amount)
, totals AS (SELECT count(*) FILTER (WHERE is_fraud) AS frauds FROM training)
, curve AS (
    SELECT amount AS threshold, sum(n) OVER w AS flagged, sum(f) OVER w AS true_positives
    FROM per_amount WINDOW w AS (ORDER BY amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
, scored_cuts AS (
    SELECT c.*, t.frauds, coalesce(2.0 * true_positives / (flagged + t.frauds), 0.0) AS f1 FROM curve c, totals t)
SELECT CAST(threshold AS DECIMAL(18,2)) AS threshold, CAST(flagged AS BIGINT) AS flagged, CAST(true_positives AS BIGINT) AS true_positives,
       CAST((20000 * (true_positives) + (flagged)) // NULLIF(2 * (flagged), 0) AS DOUBLE) / 100 AS precision_pct, CAST((20000 * (true_positives) + (frauds)) // NULLIF(2 * (frauds), 0) AS DOUBLE) / 100 AS recall_pct, CAST(f1 AS DOUBLE) AS f1
FROM scored_cuts ORDER BY f1 DESC, threshold ASC LIMIT 1
