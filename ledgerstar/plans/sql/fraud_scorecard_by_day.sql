-- fraud_scorecard_by_day: appended to star_views.sql
, scored_rows AS (SELECT d.calendar_date, s.is_fraud, s.is_flagged_fraud, r.signal_count
                  FROM scored s JOIN risk_dim r USING (risk_signal_key) JOIN date_dim d USING (date_key))
, counts AS (
    SELECT calendar_date, count(*) FILTER (WHERE is_fraud) AS frauds,
           count(*) FILTER (WHERE is_flagged_fraud AND is_fraud) AS tp0, count(*) FILTER (WHERE is_flagged_fraud) AS pred0,
           count(*) FILTER (WHERE signal_count >= 1 AND is_fraud) AS tp1, count(*) FILTER (WHERE signal_count >= 1) AS pred1
    FROM scored_rows GROUP BY calendar_date)
SELECT calendar_date, 'baseline_control' AS model, tp0 AS true_positives, frauds AS total_frauds,
       CAST((20000 * (tp0) + (frauds)) // NULLIF(2 * (frauds), 0) AS DOUBLE) / 100 AS recall_pct, CAST((20000 * (tp0) + (pred0)) // NULLIF(2 * (pred0), 0) AS DOUBLE) / 100 AS precision_pct FROM counts
UNION ALL
SELECT calendar_date, 'four_signal_scorecard', tp1, frauds, CAST((20000 * (tp1) + (frauds)) // NULLIF(2 * (frauds), 0) AS DOUBLE) / 100, CAST((20000 * (tp1) + (pred1)) // NULLIF(2 * (pred1), 0) AS DOUBLE) / 100 FROM counts
