-- signal_hit_counts: appended to star_views.sql
, per_signal AS (SELECT 'LEDGER_GAP' AS signal, count(*) FILTER (WHERE r.has_receiver_ledger_gap) AS fired,
       count(*) FILTER (WHERE r.has_receiver_ledger_gap AND s.is_fraud) AS fired_frauds,
       count(*) FILTER (WHERE s.is_fraud) AS frauds
FROM scored s JOIN risk_dim r USING (risk_signal_key)
UNION ALL
SELECT 'EMPTIED' AS signal, count(*) FILTER (WHERE r.has_account_emptied) AS fired,
       count(*) FILTER (WHERE r.has_account_emptied AND s.is_fraud) AS fired_frauds,
       count(*) FILTER (WHERE s.is_fraud) AS frauds
FROM scored s JOIN risk_dim r USING (risk_signal_key)
UNION ALL
SELECT 'OFF_HOURS' AS signal, count(*) FILTER (WHERE r.is_off_hours) AS fired,
       count(*) FILTER (WHERE r.is_off_hours AND s.is_fraud) AS fired_frauds,
       count(*) FILTER (WHERE s.is_fraud) AS frauds
FROM scored s JOIN risk_dim r USING (risk_signal_key)
UNION ALL
SELECT 'HIGH_VALUE' AS signal, count(*) FILTER (WHERE r.is_high_value) AS fired,
       count(*) FILTER (WHERE r.is_high_value AND s.is_fraud) AS fired_frauds,
       count(*) FILTER (WHERE s.is_fraud) AS frauds
FROM scored s JOIN risk_dim r USING (risk_signal_key))
SELECT signal, fired, fired_frauds, CAST((20000 * (fired_frauds) + (fired)) // NULLIF(2 * (fired), 0) AS DOUBLE) / 100 AS precision_pct, CAST((20000 * (fired_frauds) + (frauds)) // NULLIF(2 * (frauds), 0) AS DOUBLE) / 100 AS recall_pct
FROM per_signal
